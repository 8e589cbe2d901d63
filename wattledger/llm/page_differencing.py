"""Extract the main text of web pages by diffing each against the nearest URL on the same host.

Neighbouring pages share a template, so their longest common subsequence of lines is treated as
boilerplate and the remainder as the article.
"""

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.html_lines import extract_content_lines
from wattledger.llm.ranges import add_overlapping_ranges
from wattledger.llm.workers import make_udf, encode_utf8
from wattledger.sources.checkpoints import checkpoint

URL_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:(?=//))?(?://)?(?:[^/?#]*@)?([^/?#:]*)[^/?#]*([^#]*)"

# Two pages are near duplicates if at most this fraction of each page's characters is in unshared lines.
NEAR_DUPLICATE_DIFF_RATIO = 0.05

# Pages are serialized as newline-delimited strings, with each line prefixed by one of these markers.
DECLARED, UNDECLARED = "+", "?"

# For each side, the sort order that places that side's neighbours before the current page.
NEIGHBOUR_SORT_ORDERS = {"earlier": F.asc, "later": F.desc}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text``, and the number of ``shared_lines`` removed.

    Pages are sorted by host and path and range-partitioned so that large hosts are split. Each is diffed
    against the neighbour with the longest common path prefix. A run of exact or near duplicates of any
    length uses the pages before and after the run as neighbours. Markup handles the cases diffing cannot:
    ads and reader comments are removed even though they vary between pages, and paragraphs marked up
    as article content are kept even if the neighbour also contains them.

    Returns one row per input row, including duplicates. Null or empty HTML yields empty text. Pages with
    no host, or no neighbour that differs from them, are filtered by markup alone. Ties on URL are
    broken by ``page_id``. Other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, URL_PATTERN, 1))
    path = F.regexp_extract(url, URL_PATTERN, 2)
    sort_key = F.struct(host.alias("host"), path.alias("path"), "page_id")
    partitioned = add_overlapping_ranges(
        pages.select(sort_key.alias("key"), "url", "html"), "key"
    )
    paired = _resolve_cross_partition_runs(
        partitioned, _with_neighbours(partitioned).filter("guest = 0")
    )
    fallbacks = (
        F.when(F.col(f"{side}_is_copy"), F.col(f"{side}_beyond"))
        for side in NEIGHBOUR_SORT_ORDERS
    )
    remove_template_udf = make_udf(
        _remove_template_lines, "text string, shared_lines int"
    )
    extracted = remove_template_udf(
        "key.path", "lines", *NEIGHBOUR_SORT_ORDERS, *fallbacks
    )
    return paired.select("key.page_id", "url", extracted.alias("main")).select(
        "page_id", "url", "main.*"
    )


def _with_neighbours(partitioned: DataFrame) -> DataFrame:
    """Add ``lines`` and, per side, the adjacent page, a duplicate flag and the first page past the duplicates.

    Neighbours have ``path`` and ``lines``. Their ``lines`` is null at a host boundary or if markup leaves
    nothing to compare. The whole ``*_beyond`` struct is null if the duplicates continue into another range.
    """
    df = partitioned.withColumn(
        "lines", make_udf(_encode_lines, "string")(encode_utf8("html"))
    ).drop("html")
    has_undeclared = F.col("lines").startswith(UNDECLARED) | F.col("lines").contains(
        f"\n{UNDECLARED}"
    )
    for side, sort_order in NEIGHBOUR_SORT_ORDERS.items():
        window = Window.partitionBy("range").orderBy(
            *map(sort_order, ["guest", "key", "lines"])
        )
        neighbour_key = F.lag("key").over(window)
        same_host = (neighbour_key["host"] == F.col("key.host")) & (
            neighbour_key["host"] != ""
        )
        is_ordered = (
            neighbour_key <= F.col("key")
            if side == "earlier"
            else neighbour_key >= F.col("key")
        )
        neighbour_lines = F.when(
            has_undeclared & same_host & is_ordered, F.lag("lines").over(window)
        )
        df = df.withColumn(
            side,
            F.struct(
                neighbour_key["path"].alias("path"), neighbour_lines.alias("lines")
            ),
        )
        df = df.withColumn(
            f"{side}_is_copy",
            _are_near_duplicates(F.col("lines"), F.col(f"{side}.lines")),
        )
        is_run_boundary = F.col(f"{side}.path").isNotNull() & ~F.col(f"{side}_is_copy")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        fallback = F.last(F.when(is_run_boundary, F.col(side)), ignorenulls=True).over(
            running_window
        )
        df = df.withColumn(f"{side}_beyond", fallback)
    return df


def _are_near_duplicates(lines: Column, other_lines: Column) -> Column:
    def has_small_diff(left: Column, right: Column) -> Column:
        unique_lines = F.array_except(F.split(left, "\n"), F.split(right, "\n"))
        num_chars = F.length(left) - 2 * F.size(F.split(left, "\n")) + 1
        return (
            F.length(F.array_join(unique_lines, "")) - F.size(unique_lines)
            <= NEAR_DUPLICATE_DIFF_RATIO * num_chars
        )

    return (
        other_lines.isNotNull()
        & has_small_diff(lines, other_lines)
        & has_small_diff(other_lines, lines)
    )


def _resolve_cross_partition_runs(
    partitioned: DataFrame, paired: DataFrame
) -> DataFrame:
    """Fill the ``*_beyond`` columns for runs of duplicates that end in another range.

    The two pages at each boundary determine whether a run crosses it. Only ranges next to those boundaries
    are rescanned, and each propagates one page per side, so a long run is never shuffled into one task.
    """
    boundary_id = F.col("range") + (F.col("guest") == 1).cast("int")
    boundary_pages = _with_neighbours(
        partitioned.filter("guest != 0").withColumn("range", boundary_id)
    )
    crossings = (
        boundary_pages.filter("earlier_is_copy OR later_is_copy")
        .select("range")
        .distinct()
        .collect()
    )
    if not crossings:
        return paired
    affected = partitioned.filter(
        F.col("range").isin(
            sorted({n - offset for (n,) in crossings for offset in (0, 1)})
        )
    )
    sort_key = F.struct("key", "lines")
    range_ends = (
        _with_neighbours(affected)
        .filter("guest = 0")
        .groupBy("range")
        .agg(
            F.max_by("earlier_beyond", sort_key).alias("earlier"),
            F.min_by("later_beyond", sort_key).alias("later"),
        )
    )

    def propagate_neighbour(side: str) -> Column:
        window = Window.orderBy(NEIGHBOUR_SORT_ORDERS[side]("range")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.last(side, ignorenulls=True).over(window).alias(f"{side}_outside")

    propagated = checkpoint(
        range_ends.select("range", *map(propagate_neighbour, NEIGHBOUR_SORT_ORDERS))
    )
    filled_cols = {
        f"{side}_beyond": F.coalesce(f"{side}_beyond", f"{side}_outside")
        for side in NEIGHBOUR_SORT_ORDERS
    }
    return paired.join(propagated, "range", "left").withColumns(filled_cols)


def lcs_indices(lines: Sequence[str], other_lines: Sequence[str]) -> set[int]:
    """Return the indices in ``lines`` of a longest common subsequence with ``other_lines``.

    Uses Hirschberg's algorithm with bit-parallel rows to avoid storing the full dynamic programming table.
    """
    common = set(lines).intersection(other_lines)
    matched = set()
    stack = [
        (
            [i for i, line in enumerate(lines) if line in common],
            [x for x in other_lines if x in common],
        )
    ]
    while stack:
        indices, right = stack.pop()
        left = [lines[i] for i in indices]
        if left == right or (len(left) == 1 and left[0] in right):
            matched.update(indices)
        elif len(left) > 1 and right:
            mid = len(left) // 2
            forward = _lcs_lengths(left[:mid], right)
            backward = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            split = max(range(len(right) + 1), key=lambda i: forward[i] + backward[i])
            stack += [(indices[:mid], right[:split]), (indices[mid:], right[split:])]
    return matched


def _lcs_lengths(left: Sequence[str], right: Sequence[str]) -> list[int]:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    match_masks: dict[str, int] = {}
    for i, line in enumerate(right):
        match_masks[line] = match_masks.get(line, 0) | 1 << i
    row_bits = full_mask = (1 << len(right)) - 1
    for line in left:
        matches = row_bits & match_masks.get(line, 0)
        row_bits = (row_bits + matches | row_bits - matches) & full_mask
    lengths = [0]
    for bit in reversed(f"{row_bits:0{len(right)}b}"):
        lengths.append(lengths[-1] + (bit == "0"))
    return lengths


def _encode_lines(html: bytes) -> str:
    lines = extract_content_lines(html.decode(errors="replace"))
    return "\n".join(
        (DECLARED if declared else UNDECLARED) + text for text, declared in lines
    )


def _remove_template_lines(
    path: str, marked: str, *neighbours: dict | None
) -> tuple[str, int]:
    lines = _decode_lines(marked)
    undeclared = {
        i for i, line in enumerate(marked.split("\n")) if line.startswith(UNDECLARED)
    }
    candidates = [page for page in neighbours if page and page["lines"]]
    candidates.sort(key=lambda page: -len(commonprefix([path, page["path"]])))
    removed_indices = (
        _find_template_lines(
            lines, [_decode_lines(page["lines"]) for page in candidates]
        )
        & undeclared
    )
    return "\n".join(
        line for i, line in enumerate(lines) if i not in removed_indices
    ), len(removed_indices)


def _decode_lines(marked: str) -> list[str]:
    return [line[1:] for line in marked.split("\n")]


def _find_template_lines(
    lines: Sequence[str], neighbours: Sequence[Sequence[str]]
) -> set[int]:
    """Return the indices of the lines shared with the first neighbour that is not a near duplicate.

    If every diff is small, the remaining text counts as a short article only if a neighbour has its own
    article, or if that text is longer than every shared line (unlike a near duplicate's date or counter).
    """
    fallback_indices: set[int] = set()
    for neighbour in neighbours:
        shared_indices = lcs_indices(lines, neighbour)
        shared_lengths = [len(lines[i]) for i in shared_indices]
        page_len = sum(map(len, lines))
        other_len = sum(map(len, neighbour))
        diff_len = page_len - sum(shared_lengths)
        other_diff_len = other_len - sum(shared_lengths)
        if diff_len > NEAR_DUPLICATE_DIFF_RATIO * page_len:
            return shared_indices
        if diff_len and (
            other_diff_len > NEAR_DUPLICATE_DIFF_RATIO * other_len
            or diff_len > max(shared_lengths)
        ):
            fallback_indices = fallback_indices or shared_indices
    return fallback_indices
