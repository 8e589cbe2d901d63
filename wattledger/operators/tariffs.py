"""Calculate energy costs from time-of-use tariffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null
from wattledger.functions import clock, exact
from wattledger.operators import usage
from wattledger.operators.billing import FLAT_RATES, Rates
from wattledger.scaling.lookup import join_lookup
from wattledger.sources.checkpoints import checkpoint

PRICE_COLUMNS = ("price_per_kwh", "peak_price_per_kwh", "offpeak_price_per_kwh")


def daily_prices(tariffs: DataFrame, building_months: DataFrame) -> DataFrame:
    """Return the effective prices per building and ``day`` for the requested ``building_months``.

    Overlapping periods are resolved by latest start date, then highest id. Tariffs are exploded into
    daily rows so that readings can use an equi-join regardless of overlaps. Only the requested months
    are exploded, so an open-ended or mistyped end date cannot inflate the row count. Tariffs that
    cover the same days of a month are deduplicated by the same precedence before exploding.
    """
    start_date = F.greatest("effective_from", "month_start")
    end_date = F.least("effective_to", F.last_day("month_start"))
    valid_tariffs = filter_not_null(tariffs, "building_id", "effective_from")
    latest_tariff = F.max(
        F.struct("effective_from", "tariff_id", *PRICE_COLUMNS)
    ).alias("tariff")
    return (
        join_lookup(
            valid_tariffs, building_months, ["building_id"], spread_by="tariff_id"
        )
        .filter(start_date <= end_date)
        .groupBy(
            "building_id",
            F.unix_date(start_date).alias("first"),
            F.unix_date(end_date).alias("last"),
        )
        .agg(latest_tariff)
        .withColumn("day", F.explode(F.sequence("first", "last")))
        .groupBy("building_id", F.date_from_unix_date("day").alias("day"))
        .agg(F.max("tariff").alias("tariff"))
        .select(
            "building_id",
            "day",
            *[f"tariff.{price_col}" for price_col in PRICE_COLUMNS],
        )
    )


def tariff_energy_cost(
    readings: DataFrame, tariffs: DataFrame, rates: Rates = FLAT_RATES
) -> DataFrame:
    """Calculate each building's monthly energy cost under its tariffs and at the flat rate.

    ``is_peak_flag`` selects the peak or off-peak price, falling back to the tariff's base price and
    then to the flat rate. ``default_priced`` counts the readings that fell back to the flat rate.
    """
    day = clock.calendar_date("reading_ts").alias("day")
    daily = checkpoint(
        usage.aggregate_by_building(
            filter_not_null(readings, "energy_kwh"), day, "is_peak_flag"
        )
        .select("building_id", "day", "is_peak_flag", "readings", "total_kwh")
        .withColumn("month_start", clock.month_start("day"))
    )
    prices = daily_prices(
        tariffs, daily.select("building_id", "month_start").distinct()
    )

    is_peak = F.col("is_peak_flag")
    price = F.coalesce(
        F.when(is_peak, F.col("peak_price_per_kwh")).when(
            ~is_peak, F.col("offpeak_price_per_kwh")
        ),
        "price_per_kwh",
    )
    cost = F.col("total_kwh") * F.coalesce(price, F.lit(rates.energy))
    return (
        daily.join(prices, ["building_id", "day"], "left")
        .groupBy("building_id", "month_start")
        .agg(
            exact.total("total_kwh").alias("total_kwh"),
            exact.round2(F.sum(cost)).alias("tariff_cost_eur"),
            rates.energy_cost(exact.total("total_kwh")).alias("flat_cost_eur"),
            F.sum(F.when(price.isNull(), F.col("readings")).otherwise(0)).alias(
                "default_priced"
            ),
        )
    )
