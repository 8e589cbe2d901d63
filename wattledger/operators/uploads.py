"""Parse raw meter lines into typed columns and validate them.

The line format is ``yyyy-MM-dd HH:mm:ss,energy,demand,temperature,humidity``. Fields may be padded
with spaces, and an empty measure is parsed as null.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.constraints import unknown_keys
from wattledger.scaling.lookup import join_lookup
from wattledger.sources.schemas import MEASURES, READINGS, UPLOADS

FIELDS = ("reading_ts", *MEASURES)

# Spark's casts are much more permissive than the line format, so match these patterns before casting.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
NUMBER_PATTERN = r"\A-?\d+(\.\d+)?\z"

QUARANTINE_SCHEMA = f"{UPLOADS.schema}, reason string"


def validate(uploads: DataFrame, buildings: DataFrame) -> DataFrame:
    """Deduplicate uploads by id, parse their fields and add a validation ``outcome``.

    The outcome is the first of 'bad_shape', 'bad_time', 'bad_number' and 'unknown_building' that
    applies, otherwise 'loaded'. The :data:`FIELDS` are null unless the outcome is 'loaded'.
    """
    # Limit the split to one extra token, which detects extra fields without fully splitting a very long line.
    tokens = F.split("payload", ",", len(FIELDS) + 1)
    raw_fields = {name: F.trim(F.get("_pieces", i)) for i, name in enumerate(FIELDS)}
    patterns = {"reading_ts": TIME_PATTERN} | dict.fromkeys(MEASURES, NUMBER_PATTERN)
    parsed_fields = {
        name: F.when(
            raw_fields[name].rlike(pattern),
            raw_fields[name].try_cast(READINGS.types[name]),
        )
        for name, pattern in patterns.items()
    }
    parse_failures = [F.isnull(name) & (raw_fields[name] != "") for name in MEASURES]
    outcome = (
        F.when(~F.array_size("_pieces").eqNullSafe(len(FIELDS)), "bad_shape")
        .when(F.isnull("reading_ts"), "bad_time")
        .when(reduce(operator.or_, parse_failures), "bad_number")
        .when(F.isnull("building_id") | F.col("_unknown"), "unknown_building")
        .otherwise("loaded")
    )

    unknown_buildings = unknown_keys(uploads, buildings, "building_id").withColumn(
        "_unknown", F.lit(True)
    )
    deduplicated = uploads.dropDuplicates(["upload_id"])
    validated = (
        join_lookup(
            deduplicated,
            unknown_buildings,
            ["building_id"],
            spread_by="upload_id",
            how="left",
        )
        .withColumn("_pieces", tokens)
        .withColumns(parsed_fields)
        .withColumn("outcome", outcome)
    )
    output_fields = [
        F.when(F.col("outcome") == "loaded", F.col(name)).alias(name) for name in FIELDS
    ]
    return validated.select(*UPLOADS.columns, "outcome", *output_fields)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the uploads that passed :func:`validate` and can be loaded."""
    return validated.filter(F.col("outcome") == "loaded")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the uploads that failed validation, with their original columns and a ``reason``, for quarantine."""
    rejected = validated.filter(F.col("outcome") != "loaded")
    return rejected.select(*UPLOADS.columns, F.col("outcome").alias("reason"))
