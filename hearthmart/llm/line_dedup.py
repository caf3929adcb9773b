"""Deduplicate sequences of lines across the corpus, keeping the first occurrence.

Every sliding window of three lines gets a 128-bit hash. The first occurrence of a hash is computed with `min`,
which is partially aggregated before the shuffle, so even a window shared by a third of all documents causes no
skew. Later occurrences mark line ranges for removal, and overlapping ranges are merged into spans.
"""

from pyspark.sql import DataFrame

from hearthmart.llm.rows import select_keyed_texts, let, unpack_rows, join_row_results
from hearthmart.operators.frames import aggregate, filter_barrier
from hearthmart.operators.lookup import LookupTable
from hearthmart.sources.scratch import materialize


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per window with `row_key`, `first_line`, `last_line` and the two halves of its hash."""
    numbered_lines = rf"transform(split(text, '\n'), (line, i) -> struct(i + 1 AS number, btrim(line, ' \t\r') AS content))"
    lines_df = select_keyed_texts(docs).selectExpr(
        "row_key", f"filter({numbered_lines}, line -> line.content <> '') AS lines"
    )
    starts_df = filter_barrier(lines_df, "row_key", "lines").selectExpr(
        "*",
        f"explode(if(size(lines) >= {width}, sequence(0, size(lines) - {width}), array())) AS start",
    )
    contents = ", ".join(f"lines[start + {offset}].content" for offset in range(width))
    return starts_df.selectExpr(
        "row_key",
        "lines[start].number AS first_line",
        f"lines[start + {width - 1}].number AS last_line",
        f"xxhash64(1, {contents}) AS high",
        f"xxhash64(2, {contents}) AS low",
    )


def find_repeated_spans(docs: DataFrame, width: int = 3) -> DataFrame:
    """Return the merged `spans` of duplicate lines for each `row_key` that repeats an earlier window."""
    if width < 1:
        raise ValueError("a window needs at least one line")
    windows_df = materialize(_hash_line_windows(docs, width))
    first_seen_sql = "min(struct(row_key, first_line)) AS origin"
    first_seen_df = aggregate(
        windows_df, ["high", "low"], first_seen_sql, "count(*) AS occurrences"
    )
    duplicate_lookup = LookupTable(
        first_seen_df.filter("occurrences > 1").drop("occurrences"), ["high", "low"]
    )
    duplicates_df = duplicate_lookup.attach_to(windows_df).filter(
        "struct(row_key, first_line) <> origin"
    )
    ranges_df = aggregate(
        duplicates_df,
        ["row_key"],
        "sort_array(collect_set(struct(first_line, last_line))) AS covers",
    )
    span_starts = "filter(covers, (cover, i) -> (cover.first_line > get(covers, i - 1).last_line + 1) IS NOT FALSE)"
    span_ends = "filter(covers, (cover, i) -> (get(covers, i + 1).first_line > cover.last_line + 1) IS NOT FALSE)"
    span = "struct(opener.first_line AS first_line, closer.last_line AS last_line)"
    return ranges_df.selectExpr(
        "row_key",
        f"zip_with({span_starts}, {span_ends}, (opener, closer) -> {span}) AS spans",
    )


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove from `text` every window of `width` lines that also occurs earlier, ordered by id and then by line.

    Adds `removed_spans` (1-based line numbers in the original text) and the `removed_lines` count.
    Lines are trimmed before comparison. Blank lines do not count towards a window and are removed only
    when they fall inside one. Windows come from the original texts, so lines that become adjacent after
    a removal are not checked again.

    Every row is returned. Null and empty texts, and those with too few lines, are unchanged; a text with all
    its lines removed becomes empty. Null ids sort last. Duplicate rows count as one document and get the
    same result. Processing time is linear in the length of a text.
    """
    gap_start = "coalesce(get(spans, gap - 1).last_line, 0) + 1"
    gap_end = "coalesce(get(spans, gap).first_line, size(lines) + 1)"
    gaps = f"transform(sequence(0, size(spans)), gap -> slice(lines, {gap_start}, {gap_end} - ({gap_start})))"
    deduplicated_text = let(
        "lines", r"split(row.text, '\n')", rf"array_join(flatten({gaps}), '\n')"
    )
    return unpack_rows(
        join_row_results(docs, find_repeated_spans(docs, width)),
        text=f"if(spans IS NULL, row.text, {deduplicated_text})",
        removed_spans="coalesce(spans, array())",
        removed_lines="coalesce(aggregate(spans, 0, (sum, span) -> sum + span.last_line - span.first_line + 1), 0)",
    )
