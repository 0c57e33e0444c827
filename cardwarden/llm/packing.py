"""Hierarchical packing of documents into training sequences of several lengths.

Attention cost is quadratic in sequence length, so short documents should not be trained in long
context windows. Each document is routed to the shortest tier that fits it. Tiers are packed from
longest to shortest, filling any remaining space from shorter tiers. Each tier's sequences are then
grouped into steps in which every rank has the same token count and nearly the same attention cost.

Documents are hash-partitioned into pools of bounded size, which also mixes their sources. This is
the only shuffle, and the result does not depend on the input partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    inline,
    lit,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardwarden.llm.columns import slice_batch, text_bytes

ID_BYTES = 4

_SEQUENCE_SCHEMA = """
    sequence_id long, tier int, step_id long, rank int, ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>
"""

# Memory overhead per document, excluding its text or token ids.
_BYTES_PER_DOCUMENT = 200

# A pool only exceeds its target size by this factor if a row is heavily duplicated.
_OVERFLOW = 8

# Number of candidate pieces to check for an exact fit, which avoids a split.
_LOOKAHEAD = 32


@dataclass(frozen=True)
class PackingLayout:
    """The sequence lengths and the number of data-parallel ranks per step."""

    tiers: tuple[int, ...] = (512, 1024, 2048, 4096)
    ranks: int = 8

    def __post_init__(self):
        is_ascending = list(self.tiers) == sorted(set(self.tiers))
        if not is_ascending or any(
            tier < 1 or self.tiers[-1] % tier for tier in self.tiers
        ):
            raise ValueError("tiers must ascend and divide the longest")

    def sequences_per_step(self, tier: int) -> int:
        return self.ranks * self.tiers[-1] // tier


class Piece(NamedTuple):
    length: int
    row: int
    start: int


class TierQueues:
    """Per-tier queues of pending pieces, sorted by ascending length."""

    def __init__(self, tiers: tuple[int, ...], lengths: list[int]):
        self._tiers, max_length = tiers, tiers[-1]
        self.waiting: dict[int, list[Piece]] = {tier: [] for tier in tiers}
        self._lengths = Counter()
        pieces = [
            Piece(min(max_length, length - start), row, start)
            for row, length in enumerate(lengths)
            for start in range(0, length, max_length)
        ]
        for piece in sorted(pieces):
            self._route(piece)

    def __bool__(self) -> bool:
        return any(self.waiting.values())

    def _route(self, piece: Piece) -> None:
        insort(self.waiting[self._tiers[bisect_left(self._tiers, piece.length)]], piece)
        self._lengths[piece.length] += 1

    def _pop(self, queue: list[Piece], index: int) -> Piece:
        self._lengths[queue[index].length] -= 1
        return queue.pop(index)

    def _fitting(self, capacity: int) -> Iterator[tuple[list[Piece], int]]:
        """Yield the queue and index of each piece that fits in ``capacity``, longest first."""
        for queue in reversed(self.waiting.values()):
            for index in reversed(
                range(bisect_right(queue, capacity, key=attrgetter("length")))
            ):
                yield queue, index

    def _take(self, capacity: int) -> Piece:
        """Pop a long piece that fits, preferring an exact fit alone or with one other piece.

        If none fits, split the shortest piece and requeue the remainder.
        """
        candidates = list(islice(self._fitting(capacity), _LOOKAHEAD))
        for queue, index in candidates:
            remaining = capacity - queue[index].length
            if not remaining or self._lengths[remaining] > (2 * remaining == capacity):
                return self._pop(queue, index)
        if candidates:
            return self._pop(*candidates[0])
        piece = self._pop(next(filter(None, self.waiting.values())), 0)
        self._route(Piece(piece.length - capacity, piece.row, piece.start + capacity))
        return piece._replace(length=capacity)

    def fill(self, tier: int) -> list[Piece]:
        """Build one sequence from this tier's pieces while they fit, then from shorter tiers."""
        pieces, remaining = [], tier
        while remaining and self:
            pieces.append(self._take(remaining))
            remaining -= pieces[-1].length
        return pieces


def _attention_cost(sequence: list[Piece]) -> int:
    return sum(piece.length**2 for piece in sequence)


def plan_steps(
    lengths: list[int], layout: PackingLayout
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Yield the tier and sequences of each step, grouping sequences of similar attention cost."""
    queues = TierQueues(layout.tiers, lengths)
    for tier in reversed(layout.tiers):
        sequences = []
        batch_size = layout.sequences_per_step(tier)
        while queues.waiting[tier] or (len(sequences) % batch_size and queues):
            sequences.append(queues.fill(tier))
        sequences.sort(key=_attention_cost, reverse=True)
        for start in range(0, len(sequences), batch_size):
            yield tier, sequences[start : start + batch_size]


def _rank(position: int, n_ranks: int) -> int:
    """Assign ranks in snake order to balance attention cost across them."""
    round_index, offset = divmod(position, n_ranks)
    return n_ranks - 1 - offset if round_index % 2 else offset


def _group_batches(
    batches: Iterator[pa.RecordBatch], flush_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for chunk in (chunk for batch in batches for chunk in slice_batch(batch)):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes + _BYTES_PER_DOCUMENT * len(chunk)
        if buffered_bytes > flush_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _generate_step_rows(
    pools: Iterator[pa.Table], first_id: int, layout: PackingLayout
) -> Iterator[list[tuple]]:
    """Yield the output rows for each step."""
    sequence_ids = count(first_id)
    step_ids = count(first_id)
    for pool in pools:
        pool = pool.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        doc_ids, token_ids = pool["doc_id"].to_pylist(), pool["ids"].to_pylist()
        lengths = [len(data) // ID_BYTES for data in token_ids]
        for tier, sequences in plan_steps(lengths, layout):
            step_id, rows = next(step_ids), []
            for position, sequence in enumerate(sequences):
                offsets = accumulate((piece.length for piece in sequence), initial=0)
                pieces = [
                    (doc_ids[row], start, length, lengths[row], offset)
                    for (length, row, start), offset in zip(sequence, offsets)
                ]
                packed_ids = b"".join(
                    token_ids[row][start * ID_BYTES : (start + length) * ID_BYTES]
                    for length, row, start in sequence
                )
                rank = _rank(position, layout.ranks)
                rows.append(
                    (next(sequence_ids), tier, step_id, rank, packed_ids, pieces)
                )
            yield rows


def pack_documents(
    docs: DataFrame,
    token_ids: Column,
    eos_id: int,
    layout: PackingLayout = PackingLayout(),
    pool_bytes: int = 2**22,
) -> DataFrame:
    """Pack all documents into sequences and return one row per sequence.

    ``token_ids`` holds a document's tokens as little-endian 32-bit integers, and ``eos_id`` is
    appended to them. Each sequence has a ``tier``, ``step_id`` and ``rank``, its ``ids`` in the same
    format, and the document ``pieces`` it contains. All sequences and steps are full, except the
    last in each pool. A pool holds about ``pool_bytes`` of text.

    A null or empty text yields only ``eos_id``. A text longer than the longest tier is split. Every
    row is packed, including duplicates and rows with a null id. Ties in length are broken by id.
    """
    total_bytes = F.sum(F.length(text_bytes()).cast("long") + _BYTES_PER_DOCUMENT)
    n_pools = (docs.agg(total_bytes).first()[0] or 0) // pool_bytes + 1
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tables = _group_batches(batches, _OVERFLOW * pool_bytes)
        for rows in _generate_step_rows(tables, key[0].as_py() << 32, layout):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    eos_bytes = lit(eos_id.to_bytes(ID_BYTES, "little"))
    tokenized_docs = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(n_pools)).alias("pool"),
        col("doc_id").cast("long"),
        concat(coalesce(token_ids, lit(b"")), eos_bytes).alias("ids"),
    )
    return tokenized_docs.groupBy("pool").applyInArrow(pack_pool, schema)


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per document piece, with its position and slice of ``ids``."""
    piece_tokens = substring(
        "ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    return (
        sequences.select("*", inline("pieces"))
        .drop("pieces")
        .withColumn("ids", piece_tokens)
    )
