"""Remove passages of over 50 words shared between documents, regardless of byte length.

Every window of ``PASSAGE_WORDS`` words has an *anchor* (minimizer): the minimum hash of its n-grams,
where n is a quarter of the window size. Identical windows have the same anchor, so only windows
whose anchor occurs in multiple documents need to be compared. Consecutive windows with the same
anchor form a *piece*. A piece that occurs in multiple documents is flagged as ``copied`` and matches
in full, so only the remaining pieces are checked window by window. Pieces and windows are both
compared by 64-bit hashes of their words, ignoring the whitespace between them.
"""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    inline,
    struct,
    xxhash64,
)

from cardwarden.llm.columns import (
    PASSAGE_WORDS,
    apply_row_udf,
    document_key,
    text_bytes,
    unique_column_name,
)
from cardwarden.llm.rolling import WINDOWS_PER_BLOCK, RollingHash, sliding_minimum
from cardwarden.llm.spans import merge_spans_by_document, with_spans
from cardwarden.llm.substring_dedup import find_repeats, remove_spans
from cardwarden.llm.tables import (
    filter_groups,
    materialize,
    join_document_column,
    with_group_totals,
)

_ANCHOR_WORDS = PASSAGE_WORDS // 4
_WORD_BYTE_MASK = bytes(not bytes([value]).isspace() for value in range(256))
_PIECES_SCHEMA = "array<struct<anchor long, digest long, start int, end int>>"
_WINDOWS_SCHEMA = "array<struct<digest long, start int, end int, copied boolean>>"


def _hash_words(data: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, data.split()), np.uint64)


def _hash_ngrams(
    rolling: RollingHash, word_hashes: np.ndarray, width: int
) -> np.ndarray:
    offsets = range(0, len(word_hashes) - width + 1, WINDOWS_PER_BLOCK)
    hashes = [
        rolling(word_hashes[i : i + WINDOWS_PER_BLOCK + width - 1], width)
        for i in offsets
    ]
    return np.concatenate(hashes).view(np.int64)


def _window_anchors(rolling: RollingHash, word_hashes: np.ndarray) -> np.ndarray:
    ngram_hashes = _hash_ngrams(rolling, word_hashes, _ANCHOR_WORDS)
    return sliding_minimum(ngram_hashes, PASSAGE_WORDS - _ANCHOR_WORDS + 1)


def _window_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each window."""
    in_word = np.frombuffer(b"\0" + data.translate(_WORD_BYTE_MASK) + b"\0", bool)
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    return starts[: 1 - PASSAGE_WORDS], ends[PASSAGE_WORDS - 1 :]


def _pieces(rolling: RollingHash, data: bytes) -> list[tuple]:
    """Split a text into pieces and return the anchor, hash and byte range of each."""
    word_hashes = _hash_words(data)
    if len(word_hashes) < PASSAGE_WORDS:
        return []
    anchors, (starts, ends) = _window_anchors(rolling, word_hashes), _window_bounds(
        data
    )
    boundaries = np.flatnonzero(anchors[1:] != anchors[:-1])
    first_indices = [0, *(boundaries + 1).tolist()]
    last_indices = [*boundaries.tolist(), len(anchors) - 1]
    digests = [
        xxhash.xxh3_64_intdigest(word_hashes[first : last + PASSAGE_WORDS].tobytes())
        - 2**63
        for first, last in zip(first_indices, last_indices)
    ]
    bounds = starts[first_indices].tolist(), ends[last_indices].tolist()
    return list(zip(anchors[first_indices].tolist(), digests, *bounds))


def _hash_windows(rolling: RollingHash, data: bytes, pieces: list[dict]) -> list[tuple]:
    """Return the hash, byte range and ``copied`` flag of each window in the given pieces."""
    digests = _hash_ngrams(rolling, _hash_words(data), PASSAGE_WORDS)
    windows, (starts, ends) = [], _window_bounds(data)
    for piece in pieces:
        piece_slice = slice(
            starts.searchsorted(piece["start"]), ends.searchsorted(piece["end"]) + 1
        )
        fields = (field[piece_slice].tolist() for field in (digests, starts, ends))
        windows += zip(*fields, repeat(piece["copied"]))
    return windows


def find_shared_passages(docs: DataFrame) -> DataFrame:
    """Return possibly overlapping spans (``doc``, ``start``, ``end``) covering all shared windows.

    Every occurrence is included, even the first. Rows with the same id and text count as one
    document. Texts that are null, empty or shorter than one window produce no spans.
    """
    texts = docs.select(document_key().alias("doc"), text_bytes().alias("data"))
    in_multiple_docs = F.min(xxhash64("doc")) != F.max(xxhash64("doc"))
    has_unresolved_match = ~bool_and("copied") & (bool_or("copied") | in_multiple_docs)

    pieces_expr = apply_row_udf(
        lambda: partial(_pieces, RollingHash(PASSAGE_WORDS)),
        _PIECES_SCHEMA,
        col("data"),
    )
    all_pieces = materialize(texts.select("doc", inline(pieces_expr)), "word-anchors")
    candidates = materialize(
        filter_groups(all_pieces, "anchor", ["doc"], in_multiple_docs),
        "shared-word-anchors",
    )
    pieces = with_group_totals(
        candidates,
        ["anchor", "digest"],
        ["doc"],
        copied=in_multiple_docs,
        first=F.min("doc"),
    )
    pieces = materialize(
        pieces.withColumn("first", col("doc") == col("first")), "word-pieces"
    )

    # Compare only one representative document for each copied piece.
    pieces_to_compare = filter_groups(
        pieces.filter(col("first")), "anchor", ["doc"], has_unresolved_match
    )
    pieces_agg = collect_set(struct("start", "end", "copied")).alias("pieces")
    pieces_by_doc = materialize(
        pieces_to_compare.groupBy("doc").agg(pieces_agg), "wanted"
    )
    windows_expr = apply_row_udf(
        lambda: partial(_hash_windows, RollingHash(PASSAGE_WORDS)),
        _WINDOWS_SCHEMA,
        col("data"),
        col("pieces"),
    )
    windows = materialize(
        texts.join(pieces_by_doc, "doc").select("doc", inline(windows_expr)),
        "word-windows",
    )
    matched_windows = filter_groups(
        windows, "digest", ["doc", "start"], has_unresolved_match
    )
    span_cols = ["doc", "start", "end"]
    is_copied = col("copied")
    return (
        pieces.filter(is_copied)
        .select(span_cols)
        .union(matched_windows.filter(~is_copied).select(span_cols))
    )


def with_repeats_and_passages(docs: DataFrame, output_col: str = "spans") -> DataFrame:
    """Add a struct column of merged byte ranges for long ``repeats`` and shared ``passages``.

    Both are detected on the input texts, so they may overlap. Either array may be empty.
    """
    passages = materialize(
        merge_spans_by_document(find_shared_passages(docs), "passages"),
        "shared-passages",
    )
    spans_by_doc = merge_spans_by_document(find_repeats(docs), "repeats").join(
        passages, "doc", "full"
    )
    field_names = ["repeats", "passages"]
    annotated = join_document_column(
        docs, spans_by_doc.select("doc", struct(*field_names)), output_col
    )
    non_null_fields = [
        coalesce(col(output_col)[name], array()).alias(name) for name in field_names
    ]
    return annotated.withColumn(output_col, struct(*non_null_fields))


def remove_repeats_and_passages(docs: DataFrame) -> DataFrame:
    """Like ``substring_dedup.remove_repeats``, but also remove shared passages.

    Both are detected on the input texts, so removing one cannot shorten the other below its minimum
    match length.
    """
    passages = materialize(find_shared_passages(docs), "shared-passages")
    spans_col = unique_column_name(docs, "spans")
    deduped_bytes = remove_spans(
        col("text").cast("binary"), col(spans_col), whole_characters=True
    )
    annotated = with_spans(docs, find_repeats(docs).union(passages), spans_col)
    return annotated.withColumn("text", deduped_bytes.cast("string")).drop(spans_col)
