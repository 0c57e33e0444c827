import random

import pytest

from cardwarden.llm import jobs
from cardwarden.llm.line_dedup import remove_repeated_runs
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    preserves_other_columns,
    generate_text,
    split_words,
)
from tests.support import to_multiset, run_query


def reference_line_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Deduplicate line runs and long lines, keeping the first occurrence in doc_id order."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [n for n, line in enumerate(lines) if split_words(line)]
        for indices in zip(*(non_blank[offset:] for offset in range(window))):
            if (run := tuple(lines[n] for n in indices)) in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        for n in (n for n in non_blank if len(split_words(lines[n])) > 50):
            if lines[n] in seen:
                removed.add(n)
            seen.add(lines[n])
        results[doc_id, text] = text and "\n".join(
            s for n, s in enumerate(lines) if n not in removed
        )
    return [(row[0], results[row]) for row in rows]


@pytest.mark.parametrize(("window", "third"), [(2, "other"), (3, "a\nb\nother\nd\ne")])
def test_extends_runs_in_both_directions_and_keeps_first_occurrence(
    spark, window, third
):
    rows = [
        (2, "own\na\nb\n\nc\nd\ne\nend"),
        (1, "a\nb\nc\nd\ne"),
        (3, "a\nb\nother\nd\ne"),
        (4, "x\nx\nx\nx\nx"),
    ]
    expected = [(2, "own\nend"), rows[1], (3, third), (4, "x")]
    deduped_df = remove_repeated_runs(documents(spark, rows), window)
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(expected)


def test_removes_duplicate_line_pairs_and_long_lines(spark):
    long_line = generate_text(1, 51)
    short_line = generate_text(2, 50)
    other_long_line = generate_text(3, 51)
    cases = [
        ("a\nb", "a\nb"),
        ("a\nb", ""),
        ("c\na\n\nb\nd", "c\nd"),
        (long_line, long_line),
        (long_line, ""),
        (f"e\n{long_line}\nf", "e\nf"),
        (f"{other_long_line}\ng\n{other_long_line}", f"{other_long_line}\ng"),
        (short_line, short_line),
        (f"h\n{short_line}\ni", f"h\n{short_line}\ni"),
    ]
    texts, expected = zip(*cases)
    deduped_df = remove_repeated_runs(documents(spark, enumerate(texts)))
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        enumerate(expected)
    )


def test_mixed_long_and_short_lines_match_reference(wide):
    rng = random.Random(0)
    lines = [*"abcdefghijkl", "", *(generate_text(n, 48 + n) for n in range(8))]
    rows = [(n, "\n".join(rng.choices(lines, k=n % 9))) for n in range(80)]
    deduped_df = remove_repeated_runs(documents(wide, rows))
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        reference_line_dedup(rows, 2)
    )


@pytest.mark.parametrize("window", [1, 3, 5])
def test_winnowing_finds_all_duplicate_runs(wide, window):
    rng = random.Random(window)
    rows = [(n, "\n".join(rng.choices([*"abcde", "", " "], k=n))) for n in range(60)]
    deduped_df = remove_repeated_runs(documents(wide, rows), window)
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        reference_line_dedup(rows, window)
    )


def test_edge_case_documents_match_reference(odd_docs):
    deduped_df = remove_repeated_runs(odd_docs)
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        reference_line_dedup(EDGE_CASE_DOCUMENTS, 2)
    )
    assert preserves_other_columns(odd_docs, deduped_df)


def test_job_matches_reference_sql(compiled, sample_dir):
    expected = run_query(sample_dir, jobs.DEDUPLICATED_LINES_SQL)
    assert sum(expected["n_removed_lines"].to_pylist()) > 0
    assert to_multiset(jobs.deduplicated_lines(compiled, sample_dir)) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_runs(no_docs).collect() == []
