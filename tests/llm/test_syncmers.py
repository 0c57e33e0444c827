import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cardwarden.llm import syncmers
from cardwarden.llm.rolling import RollingHash
from cardwarden.llm.syncmers import SyncmerScheme, aligned_share
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text

_ROLLING_HASH = RollingHash(SyncmerScheme().k)


def anchors(text: str | None, scheme: SyncmerScheme = SyncmerScheme()) -> np.ndarray:
    return syncmers.find_anchors(_ROLLING_HASH, scheme, text)


def hash_single_window(data: bytes) -> int:
    return int(_ROLLING_HASH(np.frombuffer(data, np.uint8), len(data))[0])


@settings(deadline=None)
@given(st.text("abcé", min_size=12, max_size=80))
def test_kmer_selection_is_context_independent(text):
    data, expected = text.encode(), []
    for start in range(len(data) - 7):
        smer_hashes = [
            hash_single_window(data[n : n + 3]) for n in range(start, start + 6)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            expected.append((start, hash_single_window(data[start : start + 8])))
    assert [
        (pos, value % 2**64)
        for pos, value in anchors(text, SyncmerScheme(8, 3)).tolist()
    ] == expected


def test_anchors_are_dense_and_shift_invariant():
    text = generate_text(1, 20_000)
    standalone = anchors(text)
    embedded = anchors("x" * 1_001 + text + "y" * 50)
    assert (
        np.diff(standalone["position"]).max() <= SyncmerScheme().k - SyncmerScheme().s
    )
    assert {(pos + 1_001, value) for pos, value in standalone.tolist()} <= set(
        embedded.tolist()
    )


def test_similarity_is_fraction_of_aligned_text():
    base, half_overlap, disjoint = (
        anchors(f"{generate_text(a, 500)} {generate_text(b, 500)}").tobytes()
        for a, b in ((1, 2), (3, 1), (4, 5))
    )
    assert aligned_share(base, base) == 1 and aligned_share(base, disjoint) == 0
    assert (
        0.45
        < aligned_share(base, half_overlap)
        == aligned_share(half_overlap, base)
        < 0.55
    )


def test_similarity_ignores_misaligned_anchors():
    original = anchors(generate_text(1, 100))
    misaligned = original.copy()
    misaligned["position"] = 3 * original["position"] + 1
    assert aligned_share(original.tobytes(), misaligned.tobytes()) == 0


def test_self_similarity_is_one_for_edge_case_documents(odd_docs):
    text = col("text")
    result_df = odd_docs.select(text, syncmers.fingerprint(text).alias("print")).select(
        "*",
        syncmers.likeness(col("print"), col("print")),
        syncmers.compare_texts(text, text, lit("something else")),
    )
    assert len(rows := result_df.collect()) == len(EDGE_CASE_DOCUMENTS)
    for text, fingerprint, similarity, comparisons in rows:
        assert (
            fingerprint == comparisons[1].fingerprint == anchors(text or "").tobytes()
        )
        assert (similarity, comparisons[1].likeness, comparisons[2].likeness) == (
            1,
            1,
            0,
        )


def test_traces_passage_to_first_source_document(wide):
    passage = generate_text(1, 100)
    rows = [
        (n, f"{str(n) * 10 * n}{passage}{generate_text(n + 10, 30)}") for n in (1, 2, 3)
    ]
    matches = syncmers.trace_passages(
        documents(wide, [*rows, (4, None), (5, "")])
    ).collect()
    offsets = sorted(
        (row.doc_id, row.source_id, row.start - row.source_start) for row in matches
    )
    assert offsets == [(2, 1, 10), (3, 1, 20)]
    assert all(row.end - row.start > len(passage.encode()) - 2 * 18 for row in matches)


def test_empty_input_returns_no_passages(no_docs):
    assert syncmers.trace_passages(no_docs).collect() == []
