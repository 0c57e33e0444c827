import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm import bwt, jobs
from cardwarden.llm.substring_dedup import remove_repeats, with_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    preserves_other_columns,
    generate_text,
)
from tests.support import to_multiset

_BYTE_STRINGS = st.lists(st.sampled_from(b"\0a\xff"), max_size=30).map(bytes)


def reference_removal_masks(
    rows: list[tuple], length: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return (doc_id, bytes, removal mask) for each row by counting all byte windows."""
    texts = [(text or "").encode() for _, text in rows]
    hashes_by_row = [
        [hash(t[n : n + length]) for n in range(len(t) - length + 1)] for t in texts
    ]
    hash_counts = Counter(h for hashes in hashes_by_row for h in hashes)
    results = []
    for (doc_id, _), text, hashes in zip(rows, texts, hashes_by_row):
        mask = np.zeros(len(text), bool)
        for start in (start for start, h in enumerate(hashes) if hash_counts[h] > 1):
            mask[start : start + length] = True
        results.append((doc_id, np.frombuffer(text, np.uint8), mask))
    return results


def reference_passage_masks(rows: list[tuple]) -> list[np.ndarray]:
    """Return a byte mask per row for 51-word windows shared across documents, by brute force."""
    masks, window_index = [], defaultdict(list)
    for row in rows:
        data = (row[1] or "").encode()
        masks.append(np.zeros(len(data), bool))
        matches = list(re.finditer(rb"\S+", data))
        words = tuple(data.split())
        for n, (first, last) in enumerate(zip(matches, matches[50:])):
            window_index[words[n : n + 51]].append(
                (row, masks[-1], first.start(), last.end())
            )
    for occurrences in window_index.values():
        if len({row for row, *_ in occurrences}) > 1:
            for _, mask, start, end in occurrences:
                mask[start:end] = True
    return masks


def assert_spans_match_reference(
    spark, rows: list[tuple], length: int, **options
) -> None:
    expected = [
        (doc_id, *np.flatnonzero(np.diff(np.r_[0, mask, 0])).tolist())
        for doc_id, _, mask in reference_removal_masks(rows, length)
    ]
    actual = with_repeated_spans(
        documents(spark, rows), length=length, **options
    ).collect()
    assert to_multiset(
        (r.doc_id, *(n for span in r.spans for n in span)) for r in actual
    ) == to_multiset(expected)


@settings(deadline=None)
@given(
    st.lists(st.lists(_BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=3)
)
def test_merged_shards_match_global_suffix_sort(shards):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (s[n:], row, n) for row, s in enumerate(strings) for n in range(len(s) + 1)
    )
    transforms = [bwt.transform(shard) for shard in shards]
    merged = bwt.merge_shards(transforms, limit=40)
    preceding = b"".join(shard.preceding for shard in transforms)
    assert [preceding[row] for row in merged.interleave] == [
        strings[row][n - 1] if n else 0 for _, row, n in suffixes
    ]
    lcp = [
        0,
        *(len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])),
    ]
    assert merged.common.tolist() == lcp
    assert bwt.merge_shards(transforms, limit=3).common.tolist() == [
        min(n, 3) for n in lcp
    ]


def test_repeats_must_reach_min_length_within_document_boundaries(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"({passage[:400]})"),
        (3, f"<{passage[500:899]}>"),
        (4, f"({passage[500:899]})"),
        (5, passage[:200]),
        (6, passage[200:400]),
        (7, "z" * 400),
        (8, "y" * 401),
    ]
    expected = [(1, "<>"), (2, "()"), *rows[2:7], (8, "")]
    assert to_multiset(
        remove_repeats(documents(spark, rows)).select("doc_id", "text")
    ) == to_multiset(expected)


@pytest.mark.parametrize(("length", "limit"), [(1, 1), (13, 1_000), (13, 2)])
def test_random_binary_alphabet_texts_match_reference(wide, length, limit):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(120))) + chr(200 + n))
        for n in range(40)
    ]
    assert_spans_match_reference(wide, rows, length, pieces_per_anchor=limit)


def test_splits_skewed_anchors_into_single_windows(spark):
    rng = random.Random(2)
    passage = generate_text(2, 58)

    def make_noise() -> str:
        return "".join(rng.choices("ab", weights=(9, 1), k=rng.randrange(60)))

    rows = [
        (n, make_noise() + passage[: rng.choice((330, 999))] + make_noise())
        for n in range(120)
    ]
    assert_spans_match_reference(spark, rows, 400, pieces_per_anchor=3)


def test_edge_case_documents_remain_valid_utf8(odd_docs):
    deduped_df = remove_repeats(odd_docs)
    expected = [
        (doc_id, text and data[~mask].tobytes().decode(errors="ignore"))
        for (_, text), (doc_id, data, mask) in zip(
            EDGE_CASE_DOCUMENTS, reference_removal_masks(EDGE_CASE_DOCUMENTS, 400)
        )
    ]
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(expected)
    assert preserves_other_columns(odd_docs, deduped_df)


def test_removes_multibyte_characters_split_by_span_boundary(spark):
    rows = [(1, f"aé{generate_text(3, 90)}😀b"), (2, f"cĩ{generate_text(3, 90)}😁d")]
    deduped_df = remove_repeats(documents(spark, rows))
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(1, "ab"), (2, "cd")]
    )


def test_job_matches_brute_force_reference(compiled, sample_dir, sample_docs):
    expected = [
        (
            n,
            len(data),
            repeated.sum(),
            sum(g for g, _ in groupby(repeated)),
            sha256(data[~repeated]).hexdigest(),
        )
        + (data[~repeated & ~shared].tobytes().decode(errors="ignore"), shared.sum())
        for (n, data, repeated), shared in zip(
            reference_removal_masks(sample_docs, 400),
            reference_passage_masks(sample_docs),
        )
    ]
    assert to_multiset(jobs.removed_repeats(compiled, sample_dir)) == to_multiset(
        expected
    )


def test_job_removes_shared_passage_from_each_document(spark, tmp_path):
    passage = generate_text(3, 90)
    unique_text = generate_text(4, 90)
    rows = [(1, f"aé{passage}😀b"), (2, f"cĩ{passage}😁d"), (3, unique_text), (4, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    deduped_df = jobs.removed_repeats(spark, str(tmp_path)).select("doc_id", "text")
    assert to_multiset(deduped_df) == to_multiset(
        [(1, "ab"), (2, "cd"), (3, unique_text), (4, "")]
    )


def test_short_shared_passage_is_removed_but_not_counted_as_repeat(spark, tmp_path):
    passage, below_threshold = (
        " ".join(f"{c}{n}" for n in range(k)) for c, k in [("é", 51), ("w", 50)]
    )
    rows = [
        (1, f"a {passage} b"),
        (2, f"c {passage} d"),
        (3, f"e {below_threshold}"),
        (4, f"f {below_threshold}"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(jobs.removed_repeats(spark, str(tmp_path)).collect())
    assert [row.text for row in actual] == [
        "a  b",
        "c  d",
        f"e {below_threshold}",
        f"f {below_threshold}",
    ]
    assert [row.n_passage_bytes for row in actual] == [len(passage.encode())] * 2 + [
        0,
        0,
    ]
    assert [row[:5] for row in actual] == [
        (n, len(text.encode()), 0, 0, sha256(text.encode()).hexdigest())
        for n, text in rows
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeats(no_docs).collect() == []
