import random
from collections import Counter

import numpy as np

from cardwarden.llm import jobs, quality
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    preserves_other_columns,
    generate_text,
    split_words,
)
from tests.support import to_multiset, get_physical_plan


def compute_expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        num_repeated,
        len(words) < 20 or 100 * num_repeated > 30 * len(words),
    )


def collect_quality_counts(evaluated_df):
    return to_multiset(
        evaluated_df.select("doc_id", *quality.COUNT_COLUMNS, "base_failed")
    )


def make_symbol_heavy_text(seed: int) -> str:
    return generate_text(seed, 60).replace(" ", "* ")


def test_overlapping_repeats_count_each_word_once(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(["a ", "b\n", "a\t"], k=n))) for n in range(90)]
    evaluated_df = quality.evaluate_quality(documents(spark, rows))
    assert collect_quality_counts(evaluated_df) == to_multiset(
        compute_expected_counts(*row) for row in rows
    )


def test_evaluates_and_filters_edge_case_documents(odd_docs):
    evaluated_df = quality.evaluate_quality(odd_docs)
    assert collect_quality_counts(evaluated_df) == to_multiset(
        compute_expected_counts(*row) for row in EDGE_CASE_DOCUMENTS
    )
    filtered_df = quality.filter_by_quality(odd_docs)
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [(6,), (6,), (6,), (None,), (10,)]
    )
    assert preserves_other_columns(odd_docs, filtered_df)


def test_uses_per_source_thresholds_with_language_fallback(wide):
    rows = [
        *[(100 + n, generate_text(n, 60), "en", "news") for n in range(400)],
        *[(600 + n, make_symbol_heavy_text(n), "en", None) for n in range(55)],
        *[(700 + n, make_symbol_heavy_text(n), "de", "maths") for n in range(55)],
        (1, make_symbol_heavy_text(1), "en", "news"),
        (2, make_symbol_heavy_text(2), "en", "rare source"),
        (3, make_symbol_heavy_text(3), "de", "rare source"),
        (4, make_symbol_heavy_text(4), "rare language", "maths"),
    ]
    rejected = (
        quality.evaluate_quality(documents(wide, rows)).where("not kept").collect()
    )
    reasons = {row.doc_id: row.failed_rules for row in rejected}
    assert reasons == dict.fromkeys((1, 2, 4), ["symbols"])


def test_merges_sketches_across_batches(spark):
    rows = [(n, generate_text(n, 20 + n), "en", "news") for n in range(101)]
    policy = quality.QualityPolicy(
        [quality.QualityRule("length", "n_words", 1, two_sided=True)], spreads=1
    )
    old_sketches_df, new_sketches_df = (
        quality.build_sketches(quality.compute_metrics(documents(spark, batch)), policy)
        for batch in (rows[:30], rows[30:])
    )
    (thresholds,) = quality.compute_thresholds(
        old_sketches_df.union(new_sketches_df), policy
    ).collect()
    assert (thresholds.scope, thresholds.fences.length) == (
        ["en", "news"],
        (45 - 50, 95 + 50),
    )


def test_job_keeps_high_quality_and_rejects_low_quality_documents(
    compiled, sample_dir, sample_docs, sample_labels
):
    evaluated_df = jobs.quality_verdicts(compiled, sample_dir)
    assert collect_quality_counts(evaluated_df) == to_multiset(
        compute_expected_counts(*row) for row in sample_docs
    )
    kept_by_id = dict(evaluated_df.select("doc_id", "kept").collect())
    low_quality_kept, high_quality_kept = (
        [kept_by_id[n] for n, r in sample_labels.items() if r["quality"] == q]
        for q in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.95 and np.mean(low_quality_kept) < 0.05


def test_plan_has_no_python_udfs(odd_docs):
    metrics_df = quality.compute_metrics(odd_docs)
    evaluated_df = quality.apply_thresholds(
        metrics_df, quality.compute_thresholds(quality.build_sketches(metrics_df))
    )
    assert not any(
        node in get_physical_plan(evaluated_df)
        for node in ("Python", "InPandas", "InArrow")
    )


def test_empty_input_returns_no_rows(no_docs):
    assert quality.evaluate_quality(no_docs).collect() == []
