"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), using only built-in Spark functions.

Stopwords such as "the" are common in prose and rare in menus and adverts. A spot signature combines
one of these stopwords (the anchor) with the content words that follow it.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import ColumnOrName
from wattledger.llm.components import connected_components, with_roots
from wattledger.llm.storage import materialize, materialize_compact

# Articles, conjunctions, prepositions and auxiliaries of English, German, French and Spanish.
ANCHORS = (
    "a an the and of to in for on with that this it is are was be have has "
    "der die das den dem ein eine und zu von mit auf ist nicht "
    "le la les un une des du et de dans pour est que qui "
    "el los las una del y en con por para es se"
).split()

# Floating-point tolerance, so that rounding does not drop a similarity exactly at the threshold.
SLACK = 1e-9

# Classes are compared only within a bucket. Skewed buckets are salted into blocks of about BLOCK_CLASSES classes.
BUCKET = ["signature", "partition"]
BLOCK_CLASSES = 512


def spot_signatures(
    text: ColumnOrName,
    anchors: Sequence[str] = ANCHORS,
    chain: int = 2,
    distance: int = 1,
) -> Column:
    """Return the sorted, distinct 32-bit hashes of a text's spot signatures.

    Each signature is an anchor plus ``chain`` following content words, taking every ``distance``-th one;
    chains are truncated at the end of the text. Words are lowercased runs of letters and digits. If a text
    has no anchors, every word starts a chain. Null texts and texts without words have no signatures.
    """

    def is_anchor(word: Column) -> Column:
        return word.isin(*anchors)

    def hash_chain(anchor: Column, content: Column, offset: Column) -> Column:
        return F.hash(
            anchor,
            *[F.get(content, offset + step * distance) for step in range(1, chain + 1)],
        )

    def hash_anchored_chains(words: Column, content: Column) -> Column:
        anchor_positions = F.array_compact(
            F.transform(words, lambda word, pos: F.when(is_anchor(word), pos))
        )
        # The n-th anchor, at word index pos, is preceded by pos - n content words.
        return F.transform(
            anchor_positions,
            lambda pos, n: hash_chain(F.get(words, pos), content, pos - n - 1),
        )

    def extract_signatures(words: Column) -> Column:
        unanchored = F.transform(words, lambda word, pos: hash_chain(word, words, pos))
        return _let(
            F.filter(words, lambda word: ~is_anchor(word)),
            lambda content: F.when(
                F.size(content) < F.size(words), hash_anchored_chains(words, content)
            ).otherwise(unanchored),
        )

    all_words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.sort_array(F.array_distinct(_let(all_words, extract_signatures)))


def serialize_signatures(signatures: ColumnOrName) -> Column:
    """Serialize signatures as a string of space-separated hexadecimal values."""
    return F.array_join(
        F.transform(signatures, lambda x: F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF))),
        " ",
    )


def likeness(left: ColumnOrName, right: ColumnOrName, at_least: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Pairs whose sizes alone put them below ``at_least`` are pruned: they return 0 without being compared.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    jaccard = _let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return (
        F.when(max_size == 0, 1.0)
        .when(min_size < at_least * max_size - SLACK, 0.0)
        .otherwise(jaccard)
    )


def find_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, block: int = BLOCK_CLASSES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``group_id``, the smallest id in its connected component.

    Computes the components of :func:`find_similar_documents` without enumerating all pairs in a cluster of
    near-duplicates. Each class is first compared with the lowest-id class in each of its buckets, which
    connects most of a cluster. Only classes outside a bucket's largest component are then compared with
    the rest of the bucket.

    Returns one row per input row and ignores other columns. A document without signatures forms its own
    group. A row with a null id adds no edges and is assigned to the group that has its exact signatures.
    """
    members, classes = _build_equivalence_classes(docs, threshold)
    index = _build_prefix_index(classes, threshold)
    leaders = materialize(
        index.groupBy(BUCKET).agg(F.min("class_id").alias("leader")), "spot-leaders"
    )
    leader_pairs = (
        index.join(leaders, BUCKET)
        .select("class_id", "leader")
        .filter("class_id != leader")
    )
    roots = connected_components(
        _verified(leader_pairs, classes, threshold).drop("likeness")
    )

    index_with_roots = with_roots(index, roots, "class_id")
    component_sizes = index_with_roots.groupBy(*BUCKET, "root").count()
    largest_component = F.max(F.struct("count", "root"))
    bucket_stats = component_sizes.groupBy(BUCKET).agg(
        largest_component.alias("core"), F.count("*").alias("n")
    )
    unresolved = index_with_roots.join(
        materialize(bucket_stats.filter("n > 1"), "spot-cores"), BUCKET
    )
    unresolved = materialize(unresolved, "spot-divided")
    in_largest = F.col("root") == F.col("core.root")
    largest_entries = unresolved.filter(in_largest)
    other_entries = unresolved.filter(~in_largest)
    pairs = _find_candidate_pairs(other_entries, unresolved, threshold, block)
    pairs = pairs.union(
        _find_candidate_pairs(largest_entries, other_entries, threshold, block)
    )
    roots = connected_components(
        roots.union(_verified(pairs, classes, threshold).drop("likeness"))
    )
    return with_roots(members, roots, "class_id").select(
        "doc_id", F.col("root").alias("group_id")
    )


def find_similar_documents(
    docs: DataFrame, threshold: float = 0.75, block: int = BLOCK_CLASSES
) -> tuple[DataFrame, DataFrame]:
    """Find documents with a :func:`likeness` of at least ``threshold``, returning class membership and edges.

    Membership maps each row's ``doc_id`` to a ``class_id``, the smallest id among documents with identical
    signatures. Edges have the columns ``class_id``, a larger ``other_class_id`` and ``likeness``.
    Two classes are compared only if they fall in the same or adjacent size partitions and share one of
    their rarest signatures; neither filter has false negatives. Every pair of near-duplicate classes
    gets an edge, so prefer :func:`find_duplicate_groups` for deduplication.

    A document without signatures forms its own class. Duplicate rows are preserved in the membership,
    and a row with a null id is included but never supplies a ``class_id``.
    """
    members, classes = _build_equivalence_classes(docs, threshold)
    index = _build_prefix_index(classes, threshold).withColumn(
        "root", F.col("class_id")
    )
    return members, _verified(
        _find_candidate_pairs(index, index, threshold, block), classes, threshold
    )


def _build_equivalence_classes(
    docs: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Group documents by signature set, returning each row's ``class_id`` and each class's ``signatures``."""
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    fingerprints = docs.select("doc_id", spot_signatures("text").alias("signatures"))
    fingerprints = materialize(
        fingerprints.withColumn("digest", F.md5(serialize_signatures("signatures"))),
        "spot-signatures",
    )
    valid_fingerprints = fingerprints.filter(
        (F.size("signatures") > 0) & F.isnotnull("doc_id")
    )
    classes = valid_fingerprints.groupBy("digest").agg(
        F.min("doc_id"), F.first("signatures")
    )
    classes = materialize(
        classes.toDF("digest", "class_id", "signatures"), "spot-classes"
    )
    members = fingerprints.select("doc_id", "digest").join(
        classes.drop("signatures"), "digest", "left"
    )
    members = members.select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )
    return members, classes.drop("digest")


def _build_prefix_index(classes: DataFrame, threshold: float) -> DataFrame:
    """Index each class by its rarest signatures, in both its own size partition (``home``) and the next one.

    ``left`` counts the class's shared signatures from the indexed one onwards. It is an upper bound on
    the overlap of any pair whose first common signature is the indexed one.
    """
    postings = classes.select(
        "class_id", F.size("signatures").alias("size"), F.explode("signatures")
    )
    postings = postings.withColumnRenamed("col", "signature")
    shared_counts = materialize(
        postings.groupBy("signature").count().filter("count > 1"), "spot-counts"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "signature")))[
        "signature"
    ]
    ordered = (
        postings.join(shared_counts, "signature")
        .groupBy("class_id", "size")
        .agg(rarest_first.alias("shared"))
    )
    # Prefix filter: to reach the required overlap, a pair's first common signature must fall within this prefix.
    prefix_length = F.greatest(
        F.size("shared") - F.ceil(F.col("size") * threshold - SLACK) + 1, F.lit(0)
    )
    index = ordered.select(
        "class_id",
        "size",
        F.size("shared").alias("shared"),
        F.floor(F.log("size") / (SLACK - math.log(threshold))).alias("home"),
        F.posexplode(F.slice("shared", 1, prefix_length.cast("int"))).alias(
            "place", "signature"
        ),
    )
    max_overlap = (F.col("shared") - F.col("place")).alias("left")
    partition = F.explode(F.array("home", F.col("home") + 1)).alias("partition")
    return materialize(
        index.select("signature", partition, "home", "class_id", "size", max_overlap),
        "spot-seats",
    )


def _find_candidate_pairs(
    smaller: DataFrame, larger: DataFrame, threshold: float, block: int
) -> DataFrame:
    """Join index entries in ``smaller`` to larger classes in ``larger`` that could reach ``threshold``.

    Size ties are broken by ``class_id``, and pairs with the same ``root`` are skipped.
    """
    overlap_ratio = threshold / (1 + threshold)
    entry = F.struct("size", "class_id", "left", "root")
    a = smaller.filter(
        F.col("left") >= overlap_ratio * 2 * F.col("size") - SLACK
    ).select(*BUCKET, entry.alias("a"))
    b = larger.filter("partition = home").select(*BUCKET, entry.alias("b"))
    block_counts = [
        F.ceil(F.count(side) / block).alias(f"{side}_blocks") for side in "ab"
    ]
    skewed_buckets = (
        a.unionByName(b, allowMissingColumns=True).groupBy(BUCKET).agg(*block_counts)
    )
    skewed_buckets = materialize_compact(
        skewed_buckets.filter("a_blocks > 1 OR b_blocks > 1"), "spot-crowds"
    )

    def add_salt(entries: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            F.greatest(f"{side}_blocks", F.lit(1)) for side in (this_side, other_side)
        )
        return entries.join(skewed_buckets, BUCKET, "left").select(
            *BUCKET,
            this_side,
            F.pmod(F.xxhash64(f"{this_side}.class_id"), num_blocks).alias(
                f"{this_side}_block"
            ),
            F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        )

    return (
        add_salt(a, "a", "b")
        .join(add_salt(b, "b", "a"), [*BUCKET, "a_block", "b_block"])
        .filter("a < b AND a.root != b.root")
        .filter(
            F.least("a.left", "b.left")
            >= overlap_ratio * (F.col("a.size") + F.col("b.size")) - SLACK
        )
        .select(
            F.col("a.class_id").alias("smaller"), F.col("b.class_id").alias("larger")
        )
    )


def _verified(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Deduplicate candidate pairs of class ids and keep those whose similarity reaches ``threshold``."""
    ordered_pairs = pairs.select(F.least(*pairs.columns), F.greatest(*pairs.columns))
    return (
        ordered_pairs.toDF("class_id", "other_class_id")
        .distinct()
        .join(classes, "class_id")
        .join(classes.toDF("other_class_id", "theirs"), "other_class_id")
        .select(
            "class_id",
            "other_class_id",
            likeness("signatures", "theirs", threshold).alias("likeness"),
        )
        .filter(F.col("likeness") >= threshold - SLACK)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]
