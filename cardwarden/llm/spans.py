"""Half-open byte or line ranges in a document, stored as arrays of ``start``/``end`` structs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    collect_list,
    concat,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from cardwarden.llm.columns import bind
from cardwarden.llm.tables import join_document_column


def _zip_spans(starts: Column, ends: Column) -> Column:
    return zip_with(starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end")))


def _merge_sorted_bounds(bounds: Column) -> Column:
    """Merge independently sorted starts and ends into spans, splitting at each gap."""
    starts, ends = bounds["starts"], bounds["ends"]

    def has_gap_before(index: Column) -> Column:
        return coalesce(get(starts, index) > get(ends, index - 1), lit(True))

    return _zip_spans(
        F.filter(starts, lambda _, index: has_gap_before(index)),
        F.filter(ends, lambda _, index: has_gap_before(index + 1)),
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    bounds = struct(sort_array(starts).alias("starts"), sort_array(ends).alias("ends"))
    return bind(bounds, _merge_sorted_bounds)


def merge_spans_by_document(ranges: DataFrame, output_col: str) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` ranges into one span array per ``doc``."""
    merged_spans = _merge_spans(collect_list("start"), collect_list("end"))
    return ranges.groupBy("doc").agg(merged_spans.alias(output_col))


def with_spans(docs: DataFrame, ranges: DataFrame, output_col: str) -> DataFrame:
    """Add each document's merged spans, built from rows of ``doc``, ``start`` and ``end``."""
    doc_spans = merge_spans_by_document(ranges, output_col)
    return join_document_column(docs, doc_spans, output_col).withColumn(
        output_col, coalesce(output_col, array())
    )


def union_spans(left: Column, right: Column) -> Column:
    """Return the union of two span arrays, merging overlapping or adjacent spans."""
    return _merge_spans(
        concat(left["start"], right["start"]), concat(left["end"], right["end"])
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def find_gaps(spans: Column, size: Column) -> Column:
    """Return the non-empty ranges in ``[0, size)`` not covered by the sorted, disjoint spans."""
    gaps = _zip_spans(
        array_prepend(spans["end"], 0), array_append(spans["start"], size)
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])
