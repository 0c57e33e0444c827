"""Exact deduplication of long substrings by merging Burrows-Wheeler transforms (BWTs).

The BWT of a whole corpus would not fit in one task, so the corpus is first partitioned so that
identical windows of ``length`` bytes always land in the same bucket:

1. A window's *anchor* is its minimizer: the substring of a quarter of its length with the smallest
   hash. Consecutive windows with the same anchor form a *piece*. Only piece hashes and positions
   are shuffled. A piece with a unique anchor cannot contain a repeat, and identical pieces are
   counted and fetched once. They are identified by a 64-bit anchor hash and a 64-bit content hash.
2. Pieces are bucketed by anchor. A BWT is built for each shard of a bucket, and the shards are then
   merged (``bwt``). Intervals of rows with a long common prefix are the repeats.
3. A skewed anchor, one with too many distinct pieces, is extended, which splits its pieces into
   narrower ones with new anchors. In the limit an anchor is a whole window and has one piece, so
   bucket size does not grow with the corpus and nothing is skipped.

Every window in a piece contains its anchor, so the repeated windows cover a single byte range.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cardwarden.llm import bwt
from cardwarden.llm.columns import (
    apply_row_udf,
    bind,
    document_key,
    text_bytes,
    unique_column_name,
)
from cardwarden.llm.rolling import RollingHash, blocks, sliding_minimum
from cardwarden.llm.spans import find_gaps, with_spans
from cardwarden.llm.tables import salted_join, materialize, with_group_totals
from cardwarden.session import parallelism

MIN_REPEAT_BYTES = 400
PIECES_PER_ANCHOR = 1000

_PIECES_PER_BUCKET = 200
_SHARDS_PER_BUCKET = 2
_SPLIT_FACTOR = 20
_POSITION_MASK = np.uint64(2**24 - 1)

_PIECE_KEYS = ["anchor", "digest"]
_OCCURRENCES_SCHEMA = """array<struct<
    anchor long, digest long, start int, size int, lead int, copies long, last_start int
>>"""
_SHARD_SCHEMA = """
    bucket long, preceding binary, heads array<long>,
    anchor array<long>, digest array<long>, size array<long>, copies array<long>
"""


def _anchor_length(length: int) -> int:
    return max(length // 4, 1)


def _split_into_pieces(rolling: RollingHash, length: int, data: bytes) -> list[tuple]:
    """Split a text into pieces. ``lead`` is the byte offset of the anchor within its piece.

    Periodic text yields runs of identical pieces. Each run is collapsed into one entry with its
    number of ``copies``, which overlap from ``start`` to ``last_start``.
    """
    pieces, anchor_length = [], _anchor_length(length)
    for offset, block in blocks(data, length):
        hashes = rolling(block, anchor_length)
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = sliding_minimum(indexed_hashes, length - anchor_length + 1)
        run_starts = [
            0,
            *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist(),
        ]
        positions = minimizers[run_starts] & _POSITION_MASK
        anchors = hashes[positions].view(np.int64).tolist()
        run_ends = [*run_starts[1:], len(minimizers)]
        for anchor, position, run_start, run_end in zip(
            anchors, positions.tolist(), run_starts, run_ends
        ):
            start = offset + run_start
            size = run_end - run_start + length - 1
            digest = xxhash.xxh3_64_intdigest(data[start : start + size]) - 2**63
            if pieces and pieces[-1][:2] == (anchor, digest):
                *fields, copies, _ = pieces[-1]
                pieces[-1] = (*fields, copies + 1, start)
            else:
                pieces.append(
                    (anchor, digest, start, size, position - run_start, 1, start)
                )
    return pieces


def _deduplicate_pieces(occurrences: DataFrame, *payload_cols: str) -> DataFrame:
    """Return one row per piece that may contain a repeat. ``crowd`` counts its anchor's pieces."""
    pieces = occurrences.groupBy(*_PIECE_KEYS).agg(
        F.sum("copies").alias("copies"), F.min(struct(*payload_cols)).alias("one")
    )
    is_shared = F.sum("copies") > 1
    with_counts = with_group_totals(
        pieces, ["anchor"], ["digest"], is_shared, crowd=count("*")
    )
    return with_counts.select(*_PIECE_KEYS, "copies", "crowd", "one.*")


def _with_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    piece_cols = [*_PIECE_KEYS, "copies", "crowd", "lead"]
    pieces_by_doc = pieces.groupBy("doc").agg(
        collect_list(struct(*piece_cols, "start", "size")).alias("pieces")
    )

    def extract_bodies(data: Column) -> Column:
        return transform(
            "pieces",
            lambda p: p.withField("body", substring(data, p["start"] + 1, p["size"])),
        )

    sources = texts.join(pieces_by_doc, "doc").dropDuplicates(["doc"])
    return sources.select(inline(bind(col("data"), extract_bodies))).select(
        *piece_cols, "body"
    )


def _transform_shard(pieces: pa.Table) -> pa.Table:
    bodies = pieces["body"].to_pylist()
    shard = {"bucket": pieces["bucket"][0].as_py(), **bwt.transform(bodies)._asdict()}
    shard |= {name: pieces[name].to_numpy() for name in (*_PIECE_KEYS, "copies")}
    return pa.Table.from_pylist([shard | {"size": [len(body) for body in bodies]}])


def _merge_bucket(shards: pa.Table, length: int) -> pa.Table:
    bwt_shards = [
        bwt.BwtShard(preceding.as_py(), heads.values.to_numpy())
        for preceding, heads in zip(shards["preceding"], shards["heads"])
    ]
    anchor, digest, sizes, copies = (
        shards[name].combine_chunks().flatten().to_numpy()
        for name in (*_PIECE_KEYS, "size", "copies")
    )
    is_repeated = bwt.find_repeated_windows(
        bwt.merge_shards(bwt_shards, length), sizes, copies, length
    )
    first = is_repeated.argmax(axis=0)
    last = len(is_repeated) - 1 - is_repeated[::-1].argmax(axis=0)
    ranges = [anchor, digest, first.astype(np.int32), (last + length).astype(np.int32)]
    return pa.table(ranges, names=[*_PIECE_KEYS, "low", "high"]).filter(
        is_repeated.any(axis=0)
    )


def _build_and_merge_shards(
    pieces: DataFrame, num_pieces: int, length: int
) -> DataFrame:
    """Build a BWT for each shard, then merge each bucket's shards to find the repeated ranges.

    The partition count is explicit because these rows cost far more than their size suggests.
    """
    num_buckets = num_pieces // _PIECES_PER_BUCKET + 1
    num_partitions = min(num_buckets, parallelism(pieces.sparkSession))
    bucketed = pieces.select(
        pmod(xxhash64("anchor"), lit(num_buckets)).alias("bucket"),
        pmod("digest", lit(_SHARDS_PER_BUCKET)).alias("shard"),
        *_PIECE_KEYS,
        "copies",
        "body",
    )
    return (
        bucketed.repartition(num_partitions, "bucket", "shard")
        .groupBy("bucket", "shard")
        .applyInArrow(_transform_shard, _SHARD_SCHEMA)
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda shards: _merge_bucket(shards, length),
            "anchor long, digest long, low int, high int",
        )
    )


def _subdivide_pieces(pieces: DataFrame, length: int, max_windows: int) -> DataFrame:
    """Split pieces into parts of at most ``max_windows`` windows, at byte offset ``shift``.

    Windows are banded by their anchor offset, which is the same for identical windows. The new
    anchor is the substring shared by all windows in a band.
    """
    last_window = F.length("body") - length
    bands = sequence(
        floor((col("lead") - last_window) / max_windows),
        expr(f"lead div {max_windows}"),
    )
    anchor_start = (col("lead") - col("band") * max_windows).cast("int")
    shift = greatest(anchor_start - max_windows + 1, lit(0))
    body = substring(
        "body", shift + 1, least(anchor_start, last_window) - shift + length
    )
    return pieces.select("*", explode(bands).alias("band")).select(
        struct(*_PIECE_KEYS).alias("parent"),
        shift.alias("shift"),
        xxhash64(
            substring("body", anchor_start + 1, lit(length - max_windows + 1))
        ).alias("anchor"),
        xxhash64(body).alias("digest"),
        "copies",
        (anchor_start - shift).alias("lead"),
        body.alias("body"),
    )


def _find_repeated_ranges(
    pieces: DataFrame, length: int, max_windows: int, skew_threshold: int
) -> DataFrame:
    """Find repeated bytes (``low`` to ``high``) in pieces of at most ``max_windows`` windows."""
    pieces = materialize(pieces, "pieces")
    is_skewed = (col("crowd") > skew_threshold) & lit(max_windows > 1)
    num_unskewed, num_skewed = pieces.agg(
        count_if(~is_skewed), count_if(is_skewed)
    ).first()
    ranges = _build_and_merge_shards(pieces.filter(~is_skewed), num_unskewed, length)
    if not num_skewed:
        return ranges
    max_windows = -(-max_windows // _SPLIT_FACTOR)
    parts = _subdivide_pieces(pieces.filter(is_skewed), length, max_windows)
    part_ranges = _find_repeated_ranges(
        _deduplicate_pieces(parts, "lead", "body"), length, max_windows, skew_threshold
    )
    return ranges.union(
        salted_join(parts, part_ranges, _PIECE_KEYS, ["parent"])
        .groupBy("parent.anchor", "parent.digest")
        .agg(expr("min(shift + low)"), expr("max(shift + high)"))
    )


def find_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    pieces_per_anchor: int = PIECES_PER_ANCHOR,
) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` for all repeated substrings. Ranges may overlap."""
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    texts = docs.select(document_key().alias("doc"), text_bytes().alias("data"))
    piece_array = apply_row_udf(
        lambda: partial(_split_into_pieces, RollingHash(length), length),
        _OCCURRENCES_SCHEMA,
        col("data"),
    )
    all_occurrences = materialize(texts.select("doc", inline(piece_array)), "anchors")
    shared_anchors = with_group_totals(
        all_occurrences, ["anchor"], ["doc"], F.sum("copies") > 1
    )
    occurrences = materialize(shared_anchors, "shared-anchors")

    pieces = _with_piece_bytes(
        _deduplicate_pieces(occurrences, "doc", "start", "size", "lead"), texts
    )
    max_windows = length - _anchor_length(length) + 1
    repeated_ranges = _find_repeated_ranges(
        pieces, length, max_windows, pieces_per_anchor
    )
    return salted_join(occurrences, repeated_ranges, _PIECE_KEYS, ["doc"]).selectExpr(
        "doc", "start + low as start", "last_start + high as end"
    )


def with_repeated_spans(
    docs: DataFrame,
    name: str = "spans",
    length: int = MIN_REPEAT_BYTES,
    pieces_per_anchor: int = PIECES_PER_ANCHOR,
) -> DataFrame:
    """Add the merged UTF-8 byte ranges covered by repeated substrings of ``length`` bytes.

    A substring is repeated if it also occurs at any other position, even an overlapping one in the
    same document. Every occurrence counts, including the first, so duplicate rows are fully
    covered. Text that is null, empty or shorter than ``length`` has no spans. ``pieces_per_anchor``
    bounds task memory and does not affect the result.
    """
    return with_spans(docs, find_repeats(docs, length, pieces_per_anchor), name)


def _is_continuation_byte(data: Column, position: Column) -> Column:
    return substring(data, position + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))


def _find_character_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in the given direction."""
    candidates = [position + direction * distance for distance in range(4)]
    return coalesce(
        *(when(~_is_continuation_byte(data, pos), pos) for pos in candidates), position
    )


def remove_spans(data: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Remove the bytes in ``spans``, plus any partly covered characters if ``whole_characters``."""

    def concat_gaps(data: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            start, end = gap["start"], gap["end"]
            if whole_characters:
                start = _find_character_boundary(data, start, 1)
                end = _find_character_boundary(data, end, -1)
            return substring(data, start + 1, end - start).cast("string")

        return array_join(
            transform(find_gaps(spans, F.length(data)), extract_gap), ""
        ).cast("binary")

    return when(F.size(spans) > 0, bind(data, concat_gaps)).otherwise(data)


def remove_repeats(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove repeated substrings from ``text``, preserving valid UTF-8 and all rows and columns."""
    spans_col = unique_column_name(docs, "spans")
    deduplicated = remove_spans(
        col("text").cast("binary"), col(spans_col), whole_characters=True
    )
    docs_with_spans = with_repeated_spans(docs, spans_col, length)
    return docs_with_spans.withColumn("text", deduplicated.cast("string")).drop(
        spans_col
    )
