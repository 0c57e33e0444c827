"""Deduplicate runs of lines across the corpus by winnowing over line hashes.

In each window of ``window`` consecutive lines, the line with the minimum hash is a fingerprint, so
two identical runs of that length are guaranteed to share one. Positions are joined on fingerprint
and extended in both directions to full windows. Identical windows are a match, and all but the
earliest are marked as duplicates, which avoids enumerating pairs. Overlapping matches are merged
into longer runs. A long line (over 50 words) is always a fingerprint and can match on its own.

A line is removed if and only if it is part of ``window`` consecutive lines that also start at an
earlier position, in the same or an earlier document, or it is a long line that occurred earlier.
The first occurrence of every line is therefore kept, as is a short line that repeats in isolation,
such as a heading. Lines are split on ``\\n`` and compared by 64-bit hash. Blank lines are ignored
when matching, but are removed if they fall inside a duplicate run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_union,
    col,
    concat,
    count,
    flatten,
    inline,
    least,
    lit,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardwarden.llm.columns import (
    PASSAGE_WORDS,
    WORD_PATTERN,
    bind,
    document_key,
    indices,
    text_or_empty,
    unique_column_name,
)
from cardwarden.llm.spans import find_gaps, with_spans
from cardwarden.llm.tables import materialize, with_group_totals

WINDOW_LINES = 2


def _hash_lines() -> Column:
    def hash_line(line: Column, line_number: Column) -> Column:
        is_long = (regexp_count(line, lit(WORD_PATTERN)) >= PASSAGE_WORDS).alias(
            "is_long"
        )
        entry = struct(
            line_number.alias("number"), xxhash64(line).alias("hash"), is_long
        )
        return when(line.rlike(WORD_PATTERN), entry)

    return array_compact(transform(split(text_or_empty(), "\n"), hash_line))


def _winnow(lines: Column, window: int) -> Column:
    """Select window minima and long lines as fingerprints, each with its surrounding lines."""

    def find_min_index(start: Column) -> Column:
        hashes = F.slice(lines, start + 1, window)["hash"]
        return start + array_position(hashes, array_min(hashes)).cast("int") - 1

    def build_fingerprint(index: Column) -> Column:
        n_preceding = least(index, lit(window - 1))
        return struct(
            lines[index]["hash"].alias("fingerprint"),
            lines[index]["number"].alias("number"),
            lines[index]["is_long"].alias("is_long"),
            F.slice(lines, index - n_preceding + 1, n_preceding + window).alias(
                "around"
            ),
        )

    min_indices = transform(indices(size(lines) - window + 1), find_min_index)
    long_line_indices = F.filter(indices(size(lines)), lambda i: lines[i]["is_long"])
    return transform(array_union(min_indices, long_line_indices), build_fingerprint)


def _candidate_windows(window: int) -> Column:
    """Return the windows whose minimum hash is the fingerprint, plus the line itself if long."""
    runs = transform(
        indices(size("around") - window + 1),
        lambda start: F.slice("around", start + 1, window),
    )
    windows = transform(
        F.filter(runs, lambda run: array_min(run["hash"]) == col("fingerprint")),
        lambda run: struct(
            run["hash"].alias("hashes"),
            run[0]["number"].alias("start"),
            (run[window - 1]["number"] + 1).alias("end"),
        ),
    )
    single_line = struct(
        array("fingerprint").alias("hashes"),
        col("number").alias("start"),
        (col("number") + 1).alias("end"),
    )
    return when(col("is_long"), concat(windows, array(single_line))).otherwise(windows)


def with_repeated_runs(
    docs: DataFrame, output_col: str = "runs", window: int = WINDOW_LINES
) -> DataFrame:
    """Add a column of zero-based line ranges that duplicate an earlier run of lines or long line.

    Null and empty texts have no ranges. Rows with the same id and text share a position, so they
    do not count as duplicates of each other.
    """
    if window < 1:
        raise ValueError("a window has at least one line")
    winnowed = bind(_hash_lines(), lambda lines: _winnow(lines, window))
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    fingerprints = materialize(
        keyed_docs.select("doc", inline(winnowed)), "line-fingerprints"
    )

    is_repeated = count("*") > 1
    repeated_fingerprints = with_group_totals(
        fingerprints, ["fingerprint"], ["doc", "number"], is_repeated
    )
    candidates = repeated_fingerprints.select("doc", inline(_candidate_windows(window)))
    position = struct("doc", "start")
    matches = with_group_totals(
        candidates, ["hashes"], ["doc", "start"], is_repeated, first=F.min(position)
    )
    return with_spans(docs, matches.filter(position > col("first")), output_col)


def remove_line_ranges(text: Column, line_ranges: Column) -> Column:
    """Remove the given line ranges from a text, preserving nulls."""

    def slice_remaining_lines(lines: Column) -> Column:
        return transform(
            find_gaps(line_ranges, size(lines)),
            lambda gap: F.slice(lines, gap["start"] + 1, gap["end"] - gap["start"]),
        )

    remaining_text = array_join(
        flatten(bind(split(text, "\n"), slice_remaining_lines)), "\n"
    )
    return when(size(line_ranges) > 0, remaining_text).otherwise(text)


def remove_repeated_runs(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove previously seen runs of lines from ``text``, preserving all rows and columns."""
    runs_col = unique_column_name(docs, "runs")
    annotated = with_repeated_runs(docs, runs_col, window)
    return annotated.withColumn(
        "text", remove_line_ranges(col("text"), col(runs_col))
    ).drop(runs_col)
