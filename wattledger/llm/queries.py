"""Queries that run each text operator with its production settings, given a SparkSession and an input directory.

The directory holds the ``documents``, ``pages``, ``labels`` and ``benchmark`` Parquet tables, and the
``TOKENIZER_DIR`` environment variable points to the tokenizer files. Queries that can be expressed in
plain SQL are followed by their DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm import packing, token_store, warc
from wattledger.llm.decontamination import find_contamination
from wattledger.llm.labelled import in_fold
from wattledger.llm.minhash import find_near_duplicates
from wattledger.llm.page_differencing import extract_main_text
from wattledger.llm.quality import fit_quality
from wattledger.llm.token_counts import count_tokens
from wattledger.llm.tokenization import tokenizer_path
from wattledger.llm.toxicity import fit_toxicity
from wattledger.sources.folders import create_scratch_folder

TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096
SEQUENCE_TOKENS = 1024
STORE_END_ID, SEQUENCE_END_ID = 0, 2

# Minimum score for a positive prediction.
DECISION_THRESHOLD = 0.3

# Per label: (fold held out from training, number of folds).
HOLDOUT_FOLDS = {"quality": (0, 5), "toxic": (2, 4)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` (aliased to ``label``), excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )
    return labels.filter(~in_fold(*HOLDOUT_FOLDS[label_col]))


def training_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks for sequence packing and add a CRC-32 of each chunk's token ids."""
    tokenizer_file = tokenizer_path(TRAINING_TOKENIZER)
    chunks = packing.split_documents(
        docs, tokenizer_file, capacity=SEQUENCE_TOKENS, end_id=SEQUENCE_END_ID
    )
    return chunks.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing template boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "shared_lines")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record metadata."""
    path = create_scratch_folder(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archive(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), marked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS original,
        payload_bytes >= 100 AND page_id > original AS repeats
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN repeats THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN repeats THEN original END AS refers_to
FROM marked
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality by its nearest labelled neighbours."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, training_labels(spark, data_dir, "quality"))
    return _predict_labels(docs, model.score("text"), "quality")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, after normalising leetspeak, spacing and repetition."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return _predict_labels(docs, model.score("text"), "toxic")


def _predict_labels(docs: DataFrame, score: Column, label_col: str) -> DataFrame:
    scored = docs.select(
        "doc_id",
        in_fold(*HOLDOUT_FOLDS[label_col]).alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to an entropy-coded token store, read them back and return their metadata."""
    path = create_scratch_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_token_store(
        docs, path, tokenizer_path(TRAINING_TOKENIZER), end_id=STORE_END_ID
    )
    stored = token_store.read_token_store(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's byte and token counts, and whether it exceeds the context limit."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document chunk a position in a packed training sequence."""
    chunks = training_chunks(read_table(spark, data_dir, "documents"))
    return packing.pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


_LOWER_CASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
            AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_NORMALISED_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), windows AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
            AS run
    FROM items WHERE width > 0
), worded AS (
    SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents
), placed AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 9 PRECEDING) AS recent
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
), runs AS (
    SELECT doc_id, width, place, array_to_string(recent[-width:], ' ') AS run
    FROM placed JOIN (SELECT DISTINCT width FROM items) ON width BETWEEN 1 AND place
), covered AS (
    SELECT doc_id, item_id, unnest(range(place - width, place)) AS word FROM runs JOIN windows USING (run)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
"""
