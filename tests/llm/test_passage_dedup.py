import random
import re
from collections import defaultdict

import numpy as np

from cardwarden.llm.passage_dedup import (
    find_shared_passages,
    remove_repeats_and_passages,
    with_repeats_and_passages,
)
from cardwarden.llm.rolling import WINDOWS_PER_BLOCK
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.llm.test_substring_dedup import (
    reference_passage_masks,
    reference_removal_masks,
)
from tests.support import to_multiset


def reference_passage_dedup(rows: list[tuple]) -> list[tuple]:
    """Remove repeated substrings and 51-word windows shared across documents, by brute force."""
    masked_rows = reference_removal_masks(rows, 400)
    window_index = defaultdict(list)
    for row, (_, data, mask) in zip(rows, masked_rows):
        matches = list(re.finditer(rb"\S+", data.tobytes()))
        words = tuple(match[0] for match in matches)
        for n, (first, last) in enumerate(zip(matches, matches[50:])):
            window_index[words[n : n + 51]].append(
                (row, mask, first.start(), last.end())
            )
    for occurrences in window_index.values():
        if len({row for row, *_ in occurrences}) > 1:
            for _, mask, start, end in occurrences:
                mask[start:end] = True
    return [
        (doc_id, text and data[~mask].tobytes().decode(errors="ignore"))
        for (doc_id, text), (_, data, mask) in zip(rows, masked_rows)
    ]


def test_shared_window_removal_matches_reference(wide):
    rng = random.Random(1)
    words = rng.choices("abcdé漢", k=WINDOWS_PER_BLOCK + 200)
    rows = [*EDGE_CASE_DOCUMENTS, (20, " ".join(words)), (21, "ho " * 60)]
    starts = [0, WINDOWS_PER_BLOCK - 25, len(words) - 51, *rng.sample(range(3_000), 40)]
    for n, start in enumerate(starts):
        passage = rng.choice([" ", "\n", " \t"]).join(
            words[start : start + 48 + (n + 3) % 8]
        )
        rows.append(
            (
                100 + n,
                f"{generate_text(n, n % 4)} {passage} {generate_text(50 + n, n % 3)}".strip(),
            )
        )
    deduped_df = remove_repeats_and_passages(documents(wide, rows))
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        reference_passage_dedup(rows)
    )


def test_distinguishes_repeats_from_passages_in_exact_and_near_duplicates(compiled):
    rng, rows = random.Random(2), list(EDGE_CASE_DOCUMENTS)
    for n in range(100, 200, 5):
        words = rng.choices("abcdé漢", k=300)
        start = rng.randrange(240)
        edit_index = rng.randrange(300)
        original = " ".join(words)
        excerpt = " ".join(words[start : start + rng.randint(50, 55)])
        edited = "\n".join([*words[:edit_index], "x", *words[edit_index + 1 :]])
        texts = [
            f"{original} y {excerpt} y {excerpt} y {excerpt}",
            original,
            original,
            edited,
            f"z {excerpt} z",
        ]
        rows += enumerate(texts[: rng.randint(1, 5)], n)

    def mask_to_boundaries(mask: np.ndarray) -> tuple:
        return tuple(np.flatnonzero(np.diff(np.r_[0, mask, 0])).tolist())

    expected = [
        (doc_id, mask_to_boundaries(repeated), mask_to_boundaries(shared))
        for (doc_id, _, repeated), shared in zip(
            reference_removal_masks(rows, 400), reference_passage_masks(rows)
        )
    ]
    actual = with_repeats_and_passages(documents(compiled, rows)).collect()
    assert to_multiset(
        (r.doc_id, *(sum(spans, ()) for spans in r.spans)) for r in actual
    ) == to_multiset(expected)


def test_exact_duplicates_do_not_produce_a_row_per_window(spark):
    duplicates_df = documents(spark, [(n, generate_text(1, 1_050)) for n in range(10)])
    assert 0 < find_shared_passages(duplicates_df).count() < 1_000
