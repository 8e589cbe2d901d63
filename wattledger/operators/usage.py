"""Usage totals: the one pass over the readings that rankings, KPIs and bills all start from.

Totals are reduced on the map side, so a dominant building costs no more than any other, and
totals of short periods :func:`combine` into those of longer ones without another scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null
from wattledger.functions import ColumnOrName, clock, exact


def aggregate_by_building(readings: DataFrame, *periods: ColumnOrName) -> DataFrame:
    """Totals per building, and per ``periods`` if given. Unused totals are never computed."""
    return (
        filter_not_null(readings, "building_id")
        .groupBy("building_id", *periods)
        .agg(
            F.count("*").alias("readings"),
            exact.total("energy_kwh").alias("total_kwh"),
            F.max("demand_kw").alias("max_kw"),
            exact.total("demand_kw").alias("demand_sum"),
            F.count("demand_kw").alias("demand_values"),
        )
    )


def aggregate_by_year(readings: DataFrame) -> DataFrame:
    """Totals per building and calendar ``year``."""
    return aggregate_by_building(readings, F.year("reading_ts").alias("year"))


def aggregate_by_month(readings: DataFrame) -> DataFrame:
    """Totals per building and calendar month, named by its first day in ``month_start``."""
    return aggregate_by_building(
        readings, clock.month_start("reading_ts").alias("month_start")
    )


def combine(totals: DataFrame, *periods: ColumnOrName) -> DataFrame:
    """Add up whichever totals ``totals`` holds, per building and ``periods``."""
    merges = {
        "readings": F.sum("readings"),
        "total_kwh": exact.total("total_kwh"),
        "max_kw": F.max("max_kw"),
        "demand_sum": exact.total("demand_sum"),
        "demand_values": F.sum("demand_values"),
    }
    present = [
        merge.alias(name) for name, merge in merges.items() if name in totals.columns
    ]
    return totals.groupBy("building_id", *periods).agg(*present)
