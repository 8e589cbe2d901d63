"""Upsert new, late-arriving and corrected uploads, keeping one reading per meter and timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions import clock
from wattledger.jobs.upload_ingest import get_quarantine_table
from wattledger.operators import uploads
from wattledger.scaling.ranking import get_latest_rows
from wattledger.sources.checkpoints import checkpoint
from wattledger.sources.commits import MergeTable
from wattledger.sources.schemas import MEASURES, METER_KEYS, READINGS
from wattledger.sources.tables import Tables

KEY = (*METER_KEYS, "reading_ts")
UPLOADED = (*KEY, *MEASURES, "created_at", "upload_id")


def current_readings(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table of current readings, partitioned by month.

    ``reading_id`` identifies the bulk-loaded row, if any, and ``upload_id`` identifies the upload
    that supplied the current measures, if any.
    """
    schema = f"{READINGS.schema}, upload_id bigint"
    path = f"{output_dir}/current_readings"
    return MergeTable(spark, path, schema, clock.month_start("reading_ts"), KEY)


def validate_uploads(
    raw_uploads: DataFrame, buildings: DataFrame, output_dir: str
) -> DataFrame:
    """Quarantine invalid uploads, and return the valid ones as changes for :func:`merge_uploads`."""
    validated = checkpoint(uploads.validate(raw_uploads, buildings))
    get_quarantine_table(raw_uploads.sparkSession, output_dir).append_new(
        uploads.filter_rejected(validated), "upload_id"
    )
    valid = uploads.filter_accepted(validated).withColumnRenamed(
        "received_at", "created_at"
    )
    return valid.select(*UPLOADED)


def merge_uploads(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Upsert uploads into rows of :func:`current_readings`.

    The highest upload id takes precedence, so replaying an upload or applying a stale one is a no-op.
    """
    return _upsert_latest(
        stored,
        get_latest_rows(uploaded.select(*UPLOADED), KEY, "upload_id"),
        "upload_id",
    )


def merge_readings(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Upsert bulk-loaded readings into rows of :func:`current_readings`, preserving uploaded values."""
    return _upsert_latest(
        stored, get_latest_rows(readings, KEY, "reading_id"), "reading_id"
    )


def _upsert_latest(
    stored: DataFrame, changes: DataFrame, version_col: str
) -> DataFrame:
    is_newer = F.coalesce(
        changes[version_col] > stored[version_col], changes[version_col].isNotNull()
    )

    def merge_column(name: str) -> Column:
        if name not in changes.columns:
            return stored[name]
        prefer_upload = version_col == "reading_id" and name in UPLOADED
        should_update = (
            is_newer & stored["upload_id"].isNull() if prefer_upload else is_newer
        )
        return F.when(should_update, changes[name]).otherwise(stored[name]).alias(name)

    join_condition = [stored[name].eqNullSafe(changes[name]) for name in KEY]
    return stored.join(changes, join_condition, "full").select(
        *map(merge_column, stored.columns)
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Merge the uploads into a copy of the readings, and return it.

    The first run creates the copy. Later runs add the readings with ids above the highest stored id.

    ``merge_action`` records whether a row is new from an upload ('inserted'), an unchanged stored
    reading ('kept') or a stored reading overwritten by an upload ('updated').
    """
    tables = Tables(spark, input_dir)
    target = current_readings(spark, output_dir)
    if target.commits():
        last_id = target.read().agg(F.max("reading_id")).first()[0]
        new_readings = (
            tables.readings
            if last_id is None
            else tables.readings.filter(F.col("reading_id") > last_id)
        )
        target.merge_by_key(new_readings, merge_readings, KEY)
    else:
        target.load(tables.readings, latest_by="reading_id")
    target.merge_by_key(
        validate_uploads(tables.uploads, tables.buildings, output_dir),
        merge_uploads,
        KEY,
    )
    merge_action = (
        F.when(F.isnull("upload_id"), "kept")
        .when(F.isnull("reading_id"), "inserted")
        .otherwise("updated")
    )
    return target.read().select(
        *KEY,
        *MEASURES,
        F.col("reading_id").alias("stored_reading_id"),
        merge_action.alias("merge_action"),
    )
