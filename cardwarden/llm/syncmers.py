"""Document fingerprinting and positional matching with closed syncmers (Edgar, 2021).

A k-mer is ``k`` consecutive UTF-8 bytes. It is a closed syncmer if its first or last s-mer
(substring of ``s`` bytes) has the smallest hash of all its s-mers. Selection depends only on the
k-mer itself, so a passage has the same anchors wherever it appears, and every window of
``2 * k - s - 1`` bytes contains at least one.

A fingerprint lists a text's anchors in order as (position, hash) pairs. Copied text produces
matching anchors with the same positional shift, which distinguishes it from chance matches.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline, struct

from cardwarden.llm.columns import apply_row_udf, document_key, text_or_empty
from cardwarden.llm.rolling import RollingHash, blocks, sliding_minimum
from cardwarden.llm.tables import materialize, with_group_totals

ANCHOR_DTYPE = np.dtype([("position", "<i4"), ("hash", "<i8")])


@dataclass(frozen=True)
class SyncmerScheme:
    """The k-mer and s-mer lengths. About two in every ``k - s + 1`` k-mers are selected."""

    k: int = 24
    s: int = 6

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("an inner substring must be shorter than a k-mer")


def find_anchors(
    rolling: RollingHash, scheme: SyncmerScheme, text: str | None
) -> np.ndarray:
    """Return a text's closed syncmers, or a single anchor for the whole text if it has none."""
    data = (text or "").encode()
    positions = []
    hashes = []
    for offset, block in blocks(data, scheme.k):
        smer_hashes = rolling(block, scheme.s)
        minima = sliding_minimum(smer_hashes, scheme.k - scheme.s + 1)
        syncmer_starts = np.flatnonzero(
            (minima == smer_hashes[: len(minima)])
            | (minima == smer_hashes[-len(minima) :])
        )
        positions.append(syncmer_starts + offset)
        hashes.append(rolling(block, scheme.k)[syncmer_starts].view(np.int64))
    if not sum(map(len, positions)):
        return np.array([(0, xxhash.xxh3_64_intdigest(data) >> 1)], ANCHOR_DTYPE)
    anchors = np.empty(sum(map(len, positions)), ANCHOR_DTYPE)
    anchors["position"], anchors["hash"] = np.concatenate(positions), np.concatenate(
        hashes
    )
    return anchors


def _match_occurrences(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices pairing each hash's n-th occurrence in ``left`` with its n-th in ``right``."""
    left_order = np.argsort(left, kind="stable")
    right_order = np.argsort(right, kind="stable")
    left, right = left[left_order], right[right_order]
    candidates = (
        right.searchsorted(left) + np.arange(len(left)) - left.searchsorted(left)
    )
    is_match = (candidates < len(right)) & (right.take(candidates, mode="clip") == left)
    right_idx = np.full(len(left), -1)
    right_idx[left_order[is_match]] = right_order[candidates[is_match]]
    left_idx = np.flatnonzero(right_idx >= 0)
    return left_idx, right_idx[left_idx]


def aligned_share(left: bytes | None, right: bytes | None) -> float | None:
    if left is None or right is None:
        return None
    left_anchors = np.frombuffer(left, ANCHOR_DTYPE)
    right_anchors = np.frombuffer(right, ANCHOR_DTYPE)
    left_idx, right_idx = _match_occurrences(
        left_anchors["hash"], right_anchors["hash"]
    )
    shifts = left_anchors["position"][left_idx] - right_anchors["position"][right_idx]
    unique_shifts, counts = np.unique(shifts, return_counts=True)
    return (
        2
        * int(counts[(counts > 1) | (unique_shifts == 0)].sum())
        / (len(left_anchors) + len(right_anchors))
    )


def fingerprint(text: Column, scheme: SyncmerScheme = SyncmerScheme()) -> Column:
    """Return a text's anchors, packed as ``ANCHOR_DTYPE`` records.

    Null is treated as empty. K-mers whose first or last s-mer ties for the minimum are selected.
    """

    def make_fingerprinter():
        rolling = RollingHash(scheme.k)
        return lambda text: find_anchors(rolling, scheme, text).tobytes()

    return apply_row_udf(make_fingerprinter, "binary", text)


def likeness(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints: the fraction of aligned anchors, from 0 to 1.

    A match is aligned if its shift is zero or is shared by another match. Identical texts score 1,
    including empty ones. The result is null if either fingerprint is null.
    """
    return apply_row_udf(lambda: aligned_share, "double", left, right)


def compare_texts(
    text: Column, *others: Column, scheme: SyncmerScheme = SyncmerScheme()
) -> Column:
    """Return each text's ``fingerprint`` and its ``likeness`` to the first text, in argument order.

    Equivalent to calling ``fingerprint`` and ``likeness``, but uses a single Python UDF pass.
    """

    def compare(rolling: RollingHash, *texts: str | None) -> list[tuple[bytes, float]]:
        first, *rest = (find_anchors(rolling, scheme, text).tobytes() for text in texts)
        return [(first, 1.0), *((other, aligned_share(first, other)) for other in rest)]

    return_type = "array<struct<fingerprint binary, likeness double>>"
    return apply_row_udf(
        lambda: partial(compare, RollingHash(scheme.k)), return_type, text, *others
    )


def trace_passages(
    docs: DataFrame, min_anchors: int = 8, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Trace copied passages to the first document that contains them.

    Each anchor is matched only with its first occurrence in the corpus, so copies are not paired
    with each other. Each row means that at least ``min_anchors`` anchors between bytes ``start``
    and ``end`` of ``doc_id`` appear with the same spacing in ``source_id``, starting at
    ``source_start``. Texts without a syncmer and duplicates of a row are not reported as copies.
    """

    def make_anchor_finder():
        rolling = RollingHash(scheme.k)
        return lambda text: find_anchors(rolling, scheme, text).tolist()

    anchor_array = apply_row_udf(
        make_anchor_finder, "array<struct<position int, hash long>>", text_or_empty()
    )
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    anchors = materialize(keyed_docs.select("doc", inline(anchor_array)), "syncmers")
    first_occurrence = F.min(struct("doc", "position"))
    is_repeated = count("*") > 1
    matches = with_group_totals(
        anchors, ["hash"], ["doc", "position"], is_repeated, first=first_occurrence
    )
    return (
        matches.filter("doc != first.doc")
        .selectExpr(
            "doc",
            "position",
            "first.doc as source",
            "position - first.position as shift",
        )
        .groupBy("doc", "source", "shift")
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + scheme.k).alias("end"),
            count_distinct("position").alias("n_anchors"),
        )
        .filter(col("n_anchors") >= max(min_anchors, 2))
        .selectExpr(
            "doc.doc_id",
            "start",
            "end",
            "source.doc_id as source_id",
            "start - shift as source_start",
            "n_anchors",
        )
    )
