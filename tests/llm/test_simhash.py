import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cardwarden.llm import jobs
from cardwarden.llm.simhash import (
    drop_near_duplicates,
    find_similar_pairs,
    near_duplicate_groups,
    ring_probes,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    preserves_other_columns,
    generate_text,
    split_words,
)
from tests.support import to_multiset, create_df, get_physical_plan


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and distance(fingerprints[a], fingerprints[b]) <= 2:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    neg_min_ids = {
        g: n
        for n, g in sorted((-r[0], g) for r, g in zip(rows, labels) if r[0] is not None)
    }
    return [
        (r[0], fp, -neg_min_ids[g] if g in neg_min_ids else None)
        for r, fp, g in zip(rows, fingerprints, labels)
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_probes_cover_all_bit_differences_within_max_distance(max_distance):
    probes = ring_probes(-1, max_distance)
    for bits in combinations(range(64), max_distance):
        diff_mask = to_signed_int64(sum(1 << bit for bit in bits))
        assert any(
            not diff_mask & ~free_mask
            and all(
                distance(diff_mask & chain, 0) <= n for n, chain in enumerate(chains)
            )
            for free_mask, chains in probes
        )


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(0, 64), (2, 64), (2, 2), (4, 30)]
)
def test_finds_all_similar_pairs_in_dense_cluster(spark, max_distance, bucket_limit):
    rng = random.Random(max_distance)
    centre = rng.getrandbits(64)
    varying_bits = [63, *rng.sample(range(63), 15)]
    values = [
        to_signed_int64(centre ^ sum(1 << b for b in rng.sample(varying_bits, n % 7)))
        for n in range(400)
    ]
    expected = [
        p for p in combinations(sorted(set(values)), 2) if distance(*p) <= max_distance
    ]
    fingerprints_df = create_df(spark, "fingerprint bigint", zip(values))
    assert to_multiset(
        find_similar_pairs(fingerprints_df, max_distance, bucket_limit)
    ) == to_multiset(expected)


def test_groups_near_duplicates_transitively(wide):
    rows = [(50 - n, generate_text(1, 3_000 + 3 * n)) for n in range(50)]
    expected = brute_force_duplicate_groups(rows)
    assert any(
        a[2] == b[2] and distance(a[1], b[1]) > 2 for a, b in combinations(expected, 2)
    )
    groups_df = near_duplicate_groups(documents(wide, rows))
    assert to_multiset(groups_df) == to_multiset(
        (n, to_signed_int64(value), group) for n, value, group in expected
    )


def test_keeps_one_row_per_group_for_edge_case_documents(odd_docs):
    expected = brute_force_duplicate_groups(EDGE_CASE_DOCUMENTS)
    assert to_multiset(near_duplicate_groups(odd_docs)) == to_multiset(
        (n, to_signed_int64(v), g) for n, v, g in expected
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        (g,) for _, g in {row[1:] for row in expected}
    )
    assert preserves_other_columns(odd_docs, deduped_df)


def test_job_matches_brute_force_reference(compiled, sample_dir, sample_docs):
    expected = [
        (n, f"{value:016x}", group)
        for n, value, group in brute_force_duplicate_groups(sample_docs)
    ]
    assert to_multiset(jobs.simhash_groups(compiled, sample_dir)) == to_multiset(
        expected
    )


def test_empty_input_returns_no_groups(no_docs):
    assert (
        near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_window_adds_no_shuffle_after_join(wide):
    deduped_df = drop_near_duplicates(documents(wide, EDGE_CASE_DOCUMENTS[:5]))
    post_join_plan = get_physical_plan(deduped_df).split("SortMergeJoin")[0]
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan
