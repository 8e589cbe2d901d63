"""A merge shuffles the rows it changes and copies the rest without a shuffle."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    make_reading_series,
    count_shuffled_rows,
    stages_run,
    collect_tuples,
    write_tables,
)
from wattledger.jobs import readings_upsert
from wattledger.plans.loading import READINGS_UPSERT_SQL
from wattledger.scaling import sieve
from wattledger.sources.commits import MergeTable


def test_late_uploads_in_every_month_shuffle_readings_only_once(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "input",
        buildings=[{}],
        energy_readings=make_reading_series(1, range(10_000))
        + make_reading_series(1, [7] * 10),
        meter_uploads=[
            {"building_id": 1, "payload": f"2024-0{month}-01 00:15:00,1,,,"}
            for month in range(1, 6)
        ],
    )
    with stages_run(spark) as stages:
        merged_df = readings_upsert.run(spark, input_dir, str(tmp_path / "output"))
    assert 10_000 < count_shuffled_rows(stages) < 11_000
    assert_matches_sql(merged_df, READINGS_UPSERT_SQL, input_dir)


def test_merge_failure_after_copy_leaves_table_unchanged(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "id bigint", F.col("id") % 2, ["id"])
    table.load(spark.range(4))
    failing_predicate = F.raise_error("stopped").isNull()
    with pytest.raises(Exception, match="stopped"):
        table.merge_by_key(
            spark.range(3, 6),
            lambda existing_df, new_df: new_df.filter(failing_predicate),
            ["id"],
        )
    assert sorted(collect_tuples(table.read())) == [(n,) for n in range(4)]
    table.merge_by_key(
        spark.range(3, 6),
        lambda existing_df, new_df: existing_df.union(new_df).distinct(),
        ["id"],
    )
    assert sorted(collect_tuples(table.read())) == [(n,) for n in range(6)]


@pytest.mark.parametrize("max_words", [8, sieve.MAX_WORDS])
def test_bloom_filter_has_no_false_negatives_or_row_loss_even_when_saturated(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(5_000).withColumn("key", F.nullifzero("id"))
    bloom_filter = sieve.BloomFilter(df.filter("id < 300"), ["key"])
    candidate_ids, excluded_ids = (
        [row.id for row in filter_fn(df).collect()]
        for filter_fn in (bloom_filter.passed, bloom_filter.held_back)
    )
    assert set(range(300)) <= set(candidate_ids)
    assert sorted(candidate_ids + excluded_ids) == list(range(5_000))
