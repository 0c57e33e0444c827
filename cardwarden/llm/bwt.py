"""Build and merge Burrows-Wheeler transforms (BWTs) of small string collections.

Each string ends in a unique sentinel that sorts before all bytes, so common prefixes never cross
string boundaries. Each BWT row represents a suffix, and rows are in sorted suffix order.

The merge follows Holt and McMillan (2014): each shard's rows are already sorted, so only their
interleave has to be computed, and it is refined iteratively. As in Egidi and Manzini (2017), rows
whose position is final are skipped, and longest common prefix (LCP) lengths are derived from the
passes. Here each pass doubles the sorted prefix length, whereas theirs extends it by one byte.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class BwtShard(NamedTuple):
    """The BWT of one shard: the byte preceding each suffix, and the row of each full string."""

    preceding: bytes
    heads: np.ndarray


class MergedBwt(NamedTuple):
    """The merged BWT of several shards. Rows keep their shard index, offset by all earlier shards.

    ``interleave`` lists the rows in merged order, and ``common`` holds each one's LCP length with
    its predecessor. ``following`` maps each row to the row of the next shorter suffix.
    """

    interleave: np.ndarray
    common: np.ndarray
    following: np.ndarray
    heads: np.ndarray


def _find_equal_key_runs(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each sorted key, return the start position of its run and whether it has duplicates."""
    is_run_start = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_run_start[1:-1])
    return np.maximum.accumulate(positions * is_run_start[:-1]), ~(
        is_run_start[:-1] & is_run_start[1:]
    )


def transform(strings: Sequence[bytes]) -> BwtShard:
    """Build the BWT of one shard, sorting its suffixes by prefix doubling."""
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    ends = np.cumsum([len(string) + 1 for string in strings]) - 1
    symbol_bits = (len(strings) + 255).bit_length()
    depth = 63 // symbol_bits
    symbols = np.pad(text, (0, depth)).astype(np.int64) + len(strings)
    symbols[ends] = np.arange(len(strings))
    keys = np.zeros(len(text), np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(text)]

    rank = np.empty(len(text), np.int64)
    tied = positions = np.arange(len(text))
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        rank[tied], is_tied = _find_equal_key_runs(keys[order], positions)
        tied = tied[is_tied]
        positions = positions[is_tied]
        keys = rank[tied] << 32 | rank[tied + depth]
        depth *= 2

    preceding = np.empty_like(text)
    preceding[rank] = np.roll(text, 1)
    return BwtShard(preceding.tobytes(), rank[np.r_[0, ends[:-1] + 1]])


def _invert_shards(
    shards: Sequence[BwtShard],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Recover each row's first symbol and successor row, and all head rows, from the BWTs alone."""
    num_sentinels = sum(len(shard.heads) for shard in shards)
    first_columns = []
    successors = []
    heads = []
    row_offset = 0
    string_offset = 0
    for shard in shards:
        symbols = np.frombuffer(shard.preceding, np.uint8).astype(np.uint16) + 1
        symbols[shard.heads] = 0
        following = np.argsort(symbols, kind="stable")
        first_column = symbols[following].astype(np.int64) + num_sentinels
        first_column[: len(shard.heads)] = string_offset + np.arange(len(shard.heads))
        first_columns.append(first_column)
        successors.append(following + row_offset)
        heads.append(shard.heads + row_offset)
        row_offset = row_offset + len(symbols)
        string_offset = string_offset + len(shard.heads)
    return (
        np.concatenate(first_columns),
        np.concatenate(successors),
        np.concatenate(heads),
    )


def merge_shards(shards: Sequence[BwtShard], limit: int) -> MergedBwt:
    """Merge shards by the first ``limit`` bytes of each row, capping LCP lengths at ``limit``."""
    keys, following, heads = _invert_shards(shards)
    tied = positions = np.arange(len(keys))
    interleave = np.empty_like(tied)
    rank = np.empty_like(tied)
    jump, depth, passes = following.copy(), 1, []
    while True:
        # Keys are sorted within each shard, so the stable sort only merges one run per shard.
        order = np.argsort(keys, kind="stable")
        interleave[positions] = merged = tied[order]
        rank[merged], is_tied = _find_equal_key_runs(keys[order], positions)
        passes.append((depth, rank.astype(np.int32), jump.astype(np.int32)))
        still_tied = np.empty_like(is_tied)
        still_tied[order] = is_tied
        tied = tied[still_tied]
        positions = positions[is_tied]
        if depth >= limit or not len(tied):
            break
        # Break ties on the first ``depth`` bytes using the rank of the suffix at that offset.
        jump_targets = jump[tied]
        keys = rank[tied] << 32 | rank[jump_targets]
        jump[tied] = jump[jump_targets]
        depth *= 2

    lcp = np.zeros(len(interleave), np.int32)
    left = interleave[:-1].copy()
    right = interleave[1:].copy()
    for depth, rank, jump in reversed(passes):
        matches = np.flatnonzero(rank[left] == rank[right])
        lcp[matches + 1] += depth
        left[matches], right[matches] = jump[left[matches]], jump[right[matches]]
    return MergedBwt(interleave, np.minimum(lcp, limit), following, heads)


def find_repeated_windows(
    merged: MergedBwt, sizes: np.ndarray, copy_counts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return an offsets-by-strings mask of the ``window_size``-byte windows that are repeated.

    Rows sharing a prefix of that length form an interval of the merged BWT. A window is repeated if
    its interval has at least two rows, with each row weighted by its string's copy count.
    """
    interval_by_row = np.empty_like(merged.interleave)
    interval_by_row[merged.interleave] = np.cumsum(merged.common < window_size)
    rows = [merged.heads]
    for _ in range(sizes.max() - window_size):
        rows.append(merged.following[rows[-1]])
    intervals = interval_by_row[np.array(rows)]
    in_bounds = np.arange(len(rows))[:, None] + window_size <= sizes
    occurrences = np.bincount(intervals.ravel(), (in_bounds * copy_counts).ravel())
    return in_bounds & (occurrences[intervals] > 1)
