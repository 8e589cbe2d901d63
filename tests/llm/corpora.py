"""Small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan

SYLLABLES = "ka lo mi ne su ta ve ri do pu an el or".split()
COMMON_WORDS = "the of and is in to".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "One two  THREE\n\n\nfour ",
    "it's 12,5%!  \n  Große Straße İstanbul ΟΔΥΣΣΕΥΣ 漢字かな 🙂🙂",
    "no\N{NO-BREAK SPACE}break \N{NO-BREAK SPACE} and\N{IDEOGRAPHIC SPACE} wide",
    "the \N{LOWER ONE EIGHTH BLOCK} mark",
    "before<|endoftext|> <s>after</s> <unk> <0x41>",
    "nul \x00 and \x1c controls \x85 ",
    "x" * 5000,
]

# Column names the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key range guest lines shard digest payload size score label match cut given row offset sequence_id "
    "node root group content repeat n_tokens ids signatures count"
).split()

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def prose(seed: int, num_words: int) -> str:
    """Generate ``num_words`` words of synthetic prose. Different seeds share almost no word sequences."""
    rng = random.Random(seed)

    def generate_word() -> str:
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(COMMON_WORDS) if rng.random() < 0.25 else rare_word

    return " ".join(
        generate_word() + rng.choice([""] * 10 + [",", "."]) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text``."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return document rows with edge-case and very long texts, a duplicate row and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000), prose(2, 40)], start=-3))
    return [*rows, rows[-1], (None, prose(3, 20))]


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame for table ``name``, with extra columns that collide with internal column names."""
    return spark.createDataFrame(make_arrow_table(name, rows)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, "documents", rows)


def write_corpus(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(SCHEMAS[name])
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def find_component_roots(edges) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components: dict[int, set] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def assert_equals_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(df.toArrow(), pa.table(connection.sql(statement)))


def find_plan_nodes(df: DataFrame, pattern: str) -> list[str]:
    """Return the names of the physical plan operators that match ``pattern``."""
    return re.findall(
        rf"^\(\d+\) (\w*(?:{pattern})\w*)", get_physical_plan(df), re.MULTILINE
    )


def holdout_recall_by_class(
    scores: DataFrame, data_dir: str, label_col: str
) -> tuple[float, float]:
    """Return the recall for class 0 and class 1 on held-out documents."""
    joined = (
        scores.where("held_out")
        .toPandas()
        .merge(pq.read_table(f"{data_dir}/labels.parquet").to_pandas())
    )
    return tuple(
        (joined.predicted == joined[label_col]).groupby(joined[label_col]).mean()
    )
