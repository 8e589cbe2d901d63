"""Queries without reference SQL are deterministic regardless of input row order."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows
from wattledger.plans.catalog import QUERIES
from wattledger.session import run_concurrently


@pytest.fixture(scope="module")
def shuffled_dir(odd_dir, tmp_path_factory):
    """Write each edge-case table in random row order, split across three files."""
    folder = tmp_path_factory.mktemp("shuffled")
    for path in Path(odd_dir).iterdir():
        table = pq.read_table(path)
        table = table.take(random.Random(2).sample(range(len(table)), len(table)))
        max_rows = len(table) // 3 + 1
        pq.write_to_dataset(
            table,
            folder / path.name,
            max_rows_per_file=max_rows,
            row_group_size=max_rows,
        )
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "anomaly_detection",
        "balanced_readings_sample",
        "detected_waste",
        "detector_vs_findings",
        "forecast_backtest",
        "forecast_components",
        "forecast_fit",
        "forecast_records",
        "history_components",
        "load_shape_clusters",
        "stream_anomaly_scores",
    ],
)
def test_result_is_independent_of_row_order_and_file_layout(
    spark, odd_dir, shuffled_dir, name
):
    def run_query(input_dir):
        return QUERIES[name](spark, input_dir).toArrow()

    original, shuffled = run_concurrently(
        spark, lambda: run_query(odd_dir), lambda: run_query(shuffled_dir)
    )
    assert original.num_rows
    assert_same_rows(original, shuffled)
