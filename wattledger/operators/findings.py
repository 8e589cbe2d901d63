"""Reports on anomalous readings and findings logged by staff.

``labelled_readings`` must have an ``is_anomaly`` column. The reports accept labels from either
the staff log (:func:`label_logged_anomalies`) or the anomaly detector.
"""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null, make_struct
from wattledger.functions import clock, exact
from wattledger.operators.billing import join_building_names
from wattledger.operators.extracts import latest_readings
from wattledger.scaling.lookup import join_lookup
from wattledger.scaling.ranking import top_n_per_group
from wattledger.scaling.spans import LagAccessor, merge_spans

# Planning factors for annualizing logged waste and extrapolating it to the whole portfolio.
ANNUALIZATION_FACTOR = Fraction(52, 2)
PORTFOLIO_SCALE_FACTOR = Fraction(50, 3)


def label_logged_anomalies(readings: DataFrame, findings: DataFrame) -> DataFrame:
    """Add ``is_anomaly``, which is true for readings referenced by a finding of any status."""
    logged_ids = (
        findings.select("reading_id").distinct().withColumn("is_anomaly", F.lit(True))
    )
    labelled_readings = readings.join(logged_ids, "reading_id", "left")
    return labelled_readings.withColumn("is_anomaly", F.col("is_anomaly").isNotNull())


def anomaly_rate(labelled_readings: DataFrame) -> DataFrame:
    """Compute reading counts and the anomaly rate per building, excluding unlabelled readings."""
    aggregations = F.count("*").alias("total_readings"), F.count_if("is_anomaly").alias(
        "count"
    )
    return _compute_anomaly_rates(
        filter_not_null(labelled_readings, "building_id", "is_anomaly")
        .groupBy("building_id")
        .agg(*aggregations)
    )


def anomaly_rate_from_totals(anomalies: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute :func:`anomaly_rate` from anomalous readings and each building's ``total_readings``."""
    return _compute_anomaly_rates(
        totals.join(anomalies.groupBy("building_id").count(), "building_id", "left")
    )


def _compute_anomaly_rates(counts: DataFrame) -> DataFrame:
    total_count = F.col("total_readings")
    anomaly_count = F.zeroifnull("count")
    return counts.select(
        "building_id",
        total_count,
        (total_count - anomaly_count).alias("normal_readings"),
        anomaly_count.alias("anomalous_readings"),
        exact.percent(anomaly_count, total_count).alias("anomaly_rate_pct"),
    )


def _filter_anomalous(labelled_readings: DataFrame) -> DataFrame:
    return filter_not_null(
        labelled_readings.filter("is_anomaly"), "building_id"
    ).select(
        "building_id",
        "reading_id",
        "reading_ts",
        "energy_kwh",
        F.hour("reading_ts").alias("hour"),
        F.weekday("reading_ts").alias("day_of_week"),
    )


def count_anomalies_by(
    labelled_readings: DataFrame, dimension: str, n: int | None = None
) -> DataFrame:
    """Count anomalous readings per building and ``hour`` or ``day_of_week``.

    If ``n`` is set, return only each building's first ``n`` hours or weekdays with anomalies.
    """
    counts = (
        _filter_anomalous(labelled_readings).groupBy("building_id", dimension).count()
    )
    return (
        counts
        if n is None
        else top_n_per_group(counts, ["building_id"], [dimension], n)
    )


def anomaly_timing(labelled_readings: DataFrame) -> DataFrame:
    """Count anomalous readings per building by hour of day and by weekday, in long format."""
    buckets = [
        make_struct(dimension=name, bucket=F.col(name))
        for name in ("hour", "day_of_week")
    ]
    return (
        _filter_anomalous(labelled_readings)
        .select("building_id", F.inline(F.array(*buckets)))
        .groupBy("building_id", "dimension", "bucket")
        .agg(F.count("*").alias("anomalous_readings"))
    )


def anomaly_sample(labelled_readings: DataFrame, n: int = 10) -> DataFrame:
    """Return each building's earliest ``n`` anomalous readings."""
    return top_n_per_group(
        _filter_anomalous(labelled_readings),
        ["building_id"],
        ["reading_ts", "reading_id"],
        n,
    )


def anomaly_overlay(
    readings: DataFrame, findings: DataFrame, n: int = 1_000
) -> DataFrame:
    """Return each building's latest ``n`` readings, flagged 1 if they have a finding and 0 otherwise."""
    recent_readings = latest_readings(readings, n)
    return label_logged_anomalies(recent_readings, findings).select(
        *recent_readings.columns, F.col("is_anomaly").cast("int")
    )


def waste_events(findings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Return findings for registered buildings, ordered by cost impact descending, nulls first."""
    building_names = buildings.select("building_id", "building_name")
    return (
        join_lookup(findings, building_names, ["building_id"], spread_by="anomaly_id")
        .select(
            "anomaly_id",
            "building_id",
            "building_name",
            "anomaly_type",
            "severity",
            "description",
            "cost_impact_eur",
            "status",
            "detected_at",
        )
        .orderBy(F.desc_nulls_first("cost_impact_eur"), "anomaly_id")
    )


def waste_cost_projection(
    findings: DataFrame,
    buildings: DataFrame,
    annualization_factor: Fraction = ANNUALIZATION_FACTOR,
    portfolio_factor: Fraction = PORTFOLIO_SCALE_FACTOR,
) -> DataFrame:
    """Sum each building's logged waste cost and project annual and portfolio-wide costs."""
    total_cost = exact.round2(F.sum("cost_impact_eur"))

    def scale_cost(factor: Fraction) -> Column:
        return exact.ratio2(
            total_cost * factor.numerator, F.lit(Decimal(factor.denominator))
        )

    projections = findings.groupBy("building_id").agg(
        F.count("*").alias("anomaly_count"),
        total_cost.alias("total_cost_2years"),
        scale_cost(annualization_factor).alias("annual_projection_eur"),
        scale_cost(annualization_factor * portfolio_factor).alias(
            "portfolio_projection_eur"
        ),
    )
    return join_building_names(projections, buildings)


def waste_episodes(
    readings: DataFrame, findings: DataFrame, max_gap_seconds: int = clock.HOUR
) -> DataFrame:
    """Sessionize each building's readings with findings, splitting on gaps over ``max_gap_seconds``.

    Readings are pre-aggregated into time buckets of that width, since a split cannot occur within
    one. This leaves at most one row per building and bucket, regardless of the number of meters.
    """
    findings_per_reading = findings.groupBy("reading_id").agg(
        F.count("*").alias("findings"), F.sum("cost_impact_eur").alias("cost_eur")
    )
    aggregations = [
        F.sum("readings").alias("readings"),
        F.sum("findings").alias("findings"),
        exact.total("total_kwh").alias("total_kwh"),
        exact.round2(F.sum("cost_eur")).alias("cost_eur"),
    ]
    bucket_totals = (
        filter_not_null(readings, "building_id")
        .join(findings_per_reading, "reading_id")
        .withColumns({"readings": F.lit(1), "total_kwh": F.col("energy_kwh")})
        .groupBy(
            "building_id",
            clock.time_bucket_index("reading_ts", max_gap_seconds).alias("slot"),
        )
        .agg(
            F.min("reading_ts").alias("first_ts"),
            F.max("reading_ts").alias("last_ts"),
            *aggregations,
        )
    )

    def is_within_max_gap(previous: LagAccessor) -> Column:
        return F.col("first_ts") <= previous("last_ts") + clock.seconds_interval(
            max_gap_seconds
        )

    episodes = merge_spans(
        bucket_totals, ["building_id"], is_within_max_gap, aggregations
    )
    return episodes.withColumnsRenamed({"first_ts": "start_ts", "last_ts": "end_ts"})
