"""Skew-resistant operators match their standard equivalents and distribute hot keys across partitions."""

import random
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan, settings
from wattledger.scaling import ranking
from wattledger.scaling.lookup import join_lookup
from wattledger.scaling.quantiles import exact_quantiles


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 6,000 rows, about half with key 0 and a sixth with a null key."""
    rng = random.Random(3)
    keys = [
        rng.choice([0, 0, 0, None, rng.randint(1, 40), rng.randint(1, 900)])
        for _ in range(6000)
    ]
    values = [
        rng.choice([7, rng.randint(-50, 50), rng.randint(0, 10**6)]) for _ in keys
    ]
    return spark.createDataFrame(
        pa.table({"id": range(len(keys)), "key": keys, "value": values})
    )


@pytest.fixture(scope="module")
def names(spark):
    """Return a lookup table with only even keys and a duplicate row for the hot key."""
    keys_df = spark.range(0, 900, 2).union(spark.range(1))
    return keys_df.select(
        F.col("id").alias("key"), F.repeat(F.lit("name"), 25).alias("name")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_large, skewed, names, how):
    joined_df = join_lookup(skewed, names, ["key"], spread_by="id", how=how)
    assert_same_rows(joined_df.toArrow(), skewed.join(names, "key", how).toArrow())


def test_salted_lookup_balances_hot_and_null_keys(as_if_large, skewed, names):
    joined_df = join_lookup(
        skewed, names.distinct(), ["key"], spread_by="id", how="left"
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 0.35 * 6000


def test_lookup_is_broadcast_based_on_measured_size(spark, skewed, names):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        wide_df = join_lookup(skewed, names, ["key"], spread_by="id", how="left")
        narrow_df = join_lookup(
            skewed, names.drop("name"), ["key"], spread_by="id", how="left"
        )
        assert "_lane" in get_physical_plan(wide_df)
        assert "BroadcastHashJoin" in get_physical_plan(
            narrow_df
        ) and "_lane" not in get_physical_plan(narrow_df)


@pytest.mark.parametrize("n", [1, 7, 1500])
def test_top_n_matches_window_with_and_without_prefilter(as_if_large, skewed, n):
    df = skewed.dropna()
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    expected = (
        df.withColumn("place", row_number)
        .where(F.col("place") <= n)
        .drop("place")
        .toArrow()
    )
    prefiltered_df = ranking.prefilter_top_n(
        df, ["key"], F.floor(F.col("value") / 10), n
    )
    for candidates_df in (df, prefiltered_df.drop("group_rows")):
        assert_same_rows(
            ranking.top_n_per_group(
                candidates_df, ["key"], ["value", "id"], n
            ).toArrow(),
            expected,
        )
    assert prefiltered_df.count() < df.count()


@pytest.mark.parametrize("n", [1, 3, 500, 7000])
def test_smallest_n_handles_extreme_key_values(spark, skewed, n):
    extremes_df = spark.sql(
        f"SELECT explode(array({-(2**63)}, -5, {2**40}, {2**63 - 1})) AS id"
    )
    df = skewed.select("id").union(extremes_df)
    assert ranking.smallest_n_by_key(df, "id", n).collect() == sorted(df.collect())[:n]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_are_consecutive_across_partitions(as_if_large, skewed, keys):
    df = skewed.dropna()
    order_by = [F.desc("value"), "id"]
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    numbered_df = ranking.add_row_numbers(df, keys, order_by, "number")
    assert_same_rows(
        numbered_df.toArrow(), df.withColumn("number", row_number).toArrow()
    )


def test_latest_row_preserves_nulls(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (NULL, 1, 'old'), (NULL, 2, NULL) t(key, version, text)"
    )
    assert ranking.get_latest_rows(df, ["key"], "version").collect() == [
        (None, 2, None)
    ]


@pytest.mark.parametrize("bucket_width", [1, 1000])
def test_quantiles_match_numpy(as_if_large, skewed, bucket_width):
    weighted_df = skewed.dropna().withColumn("frequency", F.col("id") % 3 + 1)
    probabilities = {f"p{p}": Decimal(p) / 100 for p in (0, 25, 50, 99, 100)}
    actual_pdf = (
        exact_quantiles(weighted_df, ["key"], probabilities, bucket_width)
        .toPandas()
        .set_index("key")
    )
    groups = weighted_df.toPandas().groupby("key")
    assert len(actual_pdf) == len(groups)
    for key, group in groups:
        expected = np.percentile(
            np.repeat(group.value, group.frequency), [0, 25, 50, 99, 100]
        )
        assert actual_pdf.loc[key].astype(float).tolist() == pytest.approx(expected)


@pytest.mark.parametrize(
    "value", ["id % 1000", "if(id < 2900, 0, id)"], ids=["spread", "mostly identical"]
)
def test_sequential_ids_are_gapless_and_preserve_all_rows(spark, as_if_large, value):
    df = spark.range(3000).selectExpr(f"{value} AS value")
    numbered_pdf = ranking.add_sequential_ids(df, "number").toPandas()
    assert sorted(numbered_pdf.number) == list(range(1, 3001))
    assert sorted(numbered_pdf.value) == sorted(df.toPandas().value)
