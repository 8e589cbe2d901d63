"""DataFrame helpers for filtering rows and combining results into reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames that have at most one row each into a single row."""
    unioned = stack(dfs)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def aggregate_to_rows(df: DataFrame, structs: Iterable[Column]) -> DataFrame:
    """Evaluate structs of aggregates (see :func:`make_struct`) in one pass, returning one row each."""
    return df.agg(F.array(*structs).alias("records")).select(F.inline("records"))


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``keys``, even if they share lineage.

    Spark treats this as an ambiguous self-join unless one side's keys are re-aliased as new columns.
    """
    aliased_right = right.withColumns({key: F.col(key).alias(key) for key in keys})
    return left.groupBy(*keys).cogroup(aliased_right.groupBy(*keys))


def labels(spark: SparkSession, name: str, values: Sequence[object]) -> DataFrame:
    """Return one row per value, so reports can include labels that have no matching data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the DDL ``schema`` that the optimizer knows to be empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")
