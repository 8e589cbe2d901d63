"""Helpers for running Python on executors with Arrow batches and broadcast models."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from wattledger.functions import ColumnOrName

# Number of rows materialized as Python objects at a time.
ROWS_PER_BATCH = 512

# Vectorised text processing uses tens of bytes of memory per input byte, so limit the chunk size.
TEXT_BYTES_PER_CHUNK = 4 << 20

# Keep Arrow batches small: a task holds several off-heap copies, and text batches reach this limit.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def make_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise function as an Arrow UDF. ``return_type`` is a DDL type string."""
    _limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*values) for values in _columns_to_rows(columns)], arrow_type
        )

    return F.arrow_udf(apply, data_type)


def map_rows(
    rows: DataFrame, transform: Callable[[Iterator], Iterable], schema: str
) -> DataFrame:
    """Stream each partition through ``transform``, which takes and yields tuples."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(transform(iter_batch_rows(batches)), ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*results)], schema=arrow_schema
            )

    return map_batches(rows, apply, schema)


def map_batches(
    rows: DataFrame, transform: Callable[[Iterator], Iterable], schema: str
) -> DataFrame:
    """Stream each partition through ``transform``, which takes and yields Arrow batches."""
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(transform, schema)


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from _columns_to_rows(batch.columns)


def chunk_text_rows(
    rows: Iterable[tuple], target_bytes: int = TEXT_BYTES_PER_CHUNK
) -> Iterator[tuple]:
    """Group rows into columnar chunks of about ``target_bytes``. The text must be each row's last field."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += len(row[-1]) + 8 * len(row)
        if chunk_bytes >= target_bytes:
            yield tuple(zip(*chunk))
            chunk, chunk_bytes = [], 0
    if chunk:
        yield tuple(zip(*chunk))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _columns_to_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    columns = list(columns)
    for start in range(0, len(columns[0]), ROWS_PER_BATCH):
        yield from zip(
            *(column.slice(start, ROWS_PER_BATCH).to_pylist() for column in columns)
        )
