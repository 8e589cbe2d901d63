"""Check that profiling and lookup joins shuffle far fewer rows than they read."""

import pytest

from tests.helpers import (
    assert_matches_sql,
    make_reading_series,
    count_shuffled_rows,
    stages_run,
    collect_tuples,
    write_tables,
)
from wattledger.jobs import exploration
from wattledger.plans.quality import DUPLICATE_ROWS_SQL
from wattledger.scaling.lookup import join_lookup
from wattledger.sources.reports import read_report


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_large_lookup_join_shuffles_few_unmatched_rows(spark, as_if_large, how):
    with stages_run(spark) as stages:
        matched_rows = collect_tuples(
            join_lookup(
                spark.range(20_000), spark.range(100), ["id"], spread_by="id", how=how
            )
        )
    assert sorted(matched_rows) == [(n,) for n in range(100)]
    assert count_shuffled_rows(stages) < 2_000


def test_large_lookup_join_handles_mismatched_key_types(spark, as_if_large):
    lookup_df = spark.range(100).selectExpr("int(id) AS id")
    assert (
        join_lookup(spark.range(1_000), lookup_df, ["id"], spread_by="id").count()
        == 100
    )


def test_exploration_finds_duplicates_without_shuffling_all_readings(
    spark, as_if_large, tmp_path
):
    rows = [
        row
        for building_id in range(30)
        for row in make_reading_series(building_id, [1] * 700)
    ]
    rows += (
        make_reading_series(3, [1, 2])
        + make_reading_series(4, [1], "2024-01-01 00:00:01")
        + 2 * make_reading_series(None, [1])
    )
    data_dir = write_tables(tmp_path / "input", energy_readings=rows)
    with stages_run(spark) as stages:
        exploration.run(spark, data_dir, str(tmp_path))
    assert count_shuffled_rows(stages) < len(rows) / 5
    assert_matches_sql(
        read_report(spark, f"{tmp_path}/duplicate_rows"), DUPLICATE_ROWS_SQL, data_dir
    )
