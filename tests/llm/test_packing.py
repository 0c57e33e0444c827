import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import repeat
from tokenizers import Tokenizer

from cardwarden.llm import jobs
from cardwarden.llm.packing import PackingLayout, pack_documents, plan_steps
from cardwarden.llm.vocabulary import get_tokenizer_path
from cardwarden.llm.word_tokens import WordEncoder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(jobs.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(library) -> WordEncoder:
    return WordEncoder(library.to_str())


def encode_token_ids(library: Tokenizer, text: str | None, *suffix_ids: int) -> bytes:
    ids = library.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


def fake_token_ids():
    return repeat("text", 4).cast("binary")


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text("aSsÉß '.,\n\x1c\x85 ́ İΣ1"))
def test_cached_word_encoder_matches_reference_tokenizer(encoder, library, text):
    assert encoder(pa.array([text, None])).to_pylist() == [
        encode_token_ids(library, text),
        b"",
    ]


@given(st.lists(st.integers(1, 100)))
def test_at_most_one_sequence_and_one_step_are_partial(lengths):
    layout = PackingLayout((8, 16, 32), ranks=2)
    steps = list(plan_steps(lengths, layout))
    sequences = [(tier, pieces) for tier, step in steps for pieces in step]
    tokens = [
        (p.row, p.start + n)
        for _, pieces in sequences
        for p in pieces
        for n in range(p.length)
    ]
    assert sorted(tokens) == [
        (row, n) for row, length in enumerate(lengths) for n in range(length)
    ]
    padding = [
        tier - sum(piece.length for piece in pieces) for tier, pieces in sequences
    ]
    assert min(padding, default=0) >= 0 and sum(map(bool, padding)) <= 1
    assert sum(len(step) < layout.sequences_per_step(tier) for tier, step in steps) <= 1


def test_fills_long_sequence_from_shorter_tier():
    steps = plan_steps([13, 3, 8, 4, 4], PackingLayout((8, 16), ranks=1))
    lengths = [
        (tier, [[p.length for p in pieces] for pieces in step]) for tier, step in steps
    ]
    assert lengths == [(16, [[13, 3]]), (8, [[8], [4, 4]])]


def test_packs_each_token_of_edge_case_documents_exactly_once(odd_docs, library):
    pieces = jobs.build_packing_manifest(odd_docs).collect()
    expected = Counter()
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = np.frombuffer(encode_token_ids(library, text, 2), "<u4").tolist()
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    actual, sequence_lengths = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *t) for t in enumerate(ids, piece.start)
        )
        assert (piece.length, piece.ids_crc32) == (len(ids), zlib.crc32(piece.ids))
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id]
            <= piece.tier - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected


def test_job_limits_padding_and_document_splits(
    spark, sample_dir, sample_docs, library
):
    ids_by_doc = {
        doc_id: encode_token_ids(library, text, 2) for doc_id, text in sample_docs
    }
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    sequence_lengths = Counter()
    for piece in pieces:
        expected_ids = ids_by_doc[piece.doc_id][
            4 * piece.start : 4 * (piece.start + piece.length)
        ]
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
        sequence_lengths[piece.sequence_id, piece.tier] += piece.length
    assert 4 * sequence_lengths.total() == sum(map(len, ids_by_doc.values()))
    assert sum(length != tier for (_, tier), length in sequence_lengths.items()) <= 1
    assert sum(p.start > 0 and p.doc_tokens <= 4096 for p in pieces) < 0.3 * len(
        ids_by_doc
    )


def test_balances_load_across_ranks_regardless_of_partitioning(spark):
    rng = random.Random(1)
    docs_df = documents(
        spark, [(n, "x" * int(rng.lognormvariate(3, 1))) for n in range(4_000)]
    )
    layout = PackingLayout((32, 64, 128), ranks=4)
    single_partition_rows, multi_partition_rows = (
        pack_documents(
            docs_df.repartition(num_partitions),
            fake_token_ids(),
            2,
            layout,
            pool_bytes=2**19,
        ).collect()
        for num_partitions in (1, 5)
    )
    assert sorted(single_partition_rows) == sorted(multi_partition_rows)
    costs = defaultdict(Counter)
    for sequence in single_partition_rows:
        costs[sequence.step_id][sequence.rank] += sum(
            p.length**2 for p in sequence.pieces
        )
    synchronized_cost = sum(
        layout.ranks * max(step.values()) for step in costs.values()
    )
    assert synchronized_cost < 1.05 * sum(step.total() for step in costs.values())


def test_packs_many_identical_rows_without_token_loss(spark):
    docs_df = documents(spark, [(None, "x" * 5_000)] * 300)
    sequences = pack_documents(docs_df, fake_token_ids(), 2, pool_bytes=2**12).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(len(row.ids) for row in sequences) == 4 * 300 * 5_001


def test_empty_input_returns_no_sequences(no_docs):
    assert jobs.build_packing_manifest(no_docs).collect() == []
