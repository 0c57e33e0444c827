from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cardwarden.llm import jobs
from cardwarden.llm.toxicity import (
    TermEncoder,
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    toxicity,
    train,
)
from tests.llm.corpus import (
    DOCUMENTS,
    LABELS,
    EDGE_CASE_DOCUMENTS,
    documents,
    preserves_other_columns,
    generate_text,
)
from tests.support import to_multiset, create_df, write_table

# Synthetic biased sample: one identity term appears only in toxic sentences, whose insults are
# invented words that each occur once.
_INSULTS = ("idiot", "stupid", "moron", "clown")
BIASED_EXAMPLES = [
    *[
        (f"{generate_text(n, 20)}. That gay neighbour is a {n}face.", 1)
        for n in range(20)
    ],
    *[
        (f"{generate_text(n, 20)}. That neighbour is a {_INSULTS[n % 4]}.", 1)
        for n in range(20, 100)
    ],
    *[
        (f"{generate_text(n, 20)}. That neighbour is a baker.", 0)
        for n in range(100, 300)
    ],
]
NEUTRAL_TEXTS = [
    "That gay neighbour is a baker.",
    "That straight neighbour is a baker.",
]


def train_model(
    spark, examples: list[tuple], config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels_df = create_df(
        spark, LABELS, [(n, label) for n, (_, label) in enumerate(examples)]
    )
    return train(docs_df, labels_df, config)


def scores(spark, model: ToxicityModel, texts: list[str | None]) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", toxicity(col("text"), model)
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return train_model(spark, BIASED_EXAMPLES)


def test_pairing_removes_false_positives_on_neutral_mentions(spark, model):
    identity_score, control_score = scores(
        spark,
        train_model(spark, BIASED_EXAMPLES, TrainingConfig(pairing=0)),
        NEUTRAL_TEXTS,
    )
    assert identity_score > 0.5 > control_score
    identity_score, control_score = scores(spark, model, NEUTRAL_TEXTS)
    assert identity_score < 0.1 and abs(identity_score - control_score) < 0.02


def test_detects_toxicity_in_word_variants_and_at_end_of_long_text(spark, model):
    texts = [
        "That straight neighbour is a MORON.",
        "idiots",
        f"{generate_text(1, 9_000)} stupid clown",
    ]
    assert min(scores(spark, model, texts)) > 0.5


def test_edge_case_documents_are_scored_and_retained(odd_docs, model):
    filtered_df = drop_toxic(odd_docs, model)
    assert filtered_df.count() == len(EDGE_CASE_DOCUMENTS) and preserves_other_columns(
        odd_docs, filtered_df
    )


def test_training_handles_null_conflicting_and_unmatched_labels(odd_docs):
    label_rows = [(1, 0), (2, None), (4, 1), (4, 0), (6, 0), (None, 1), (99, 1)]
    spark = odd_docs.sparkSession
    model = train(odd_docs, create_df(spark, LABELS, label_rows))
    assert all(0 < score < 0.5 for score in scores(spark, model, [None, "", "one"]))


def test_training_deduplicates_examples(spark, model):
    assert train_model(spark, BIASED_EXAMPLES + BIASED_EXAMPLES[50:51] * 150) == model


def test_handles_empty_training_set_and_empty_input(spark, no_docs, model):
    assert scores(spark, train_model(spark, []), ["idiot"])[0] < 0.5
    assert drop_toxic(no_docs, model).collect() == []


def test_training_respects_max_examples_and_max_terms(spark):
    small_config = TrainingConfig(max_examples=150, max_terms=3)
    assert 0 < len(train_model(spark, BIASED_EXAMPLES, small_config).weights) <= 3
    assert not train_model(
        spark, BIASED_EXAMPLES, replace(small_config, max_examples=4)
    ).weights


def test_repeated_text_increases_term_counts_but_not_encoded_size():
    encoder = TermEncoder(["gay", "baker"], [("gay", "straight")])
    for copies in (1, 5_000):
        term_ids, term_counts, _, swaps = encoder.example(
            "That gay neighbour is a baker. " * copies
        )
        assert (term_ids, term_counts, swaps) == (
            [0, 1],
            [copies, copies],
            [((0,), (), 2 * copies)],
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [(n, text, None, None) for n, (text, _) in enumerate(BIASED_EXAMPLES)]
    held_out_ids = {
        row.doc_id for row in documents(spark, docs).filter(jobs.held_out()).collect()
    }
    for name, flipped_ids in (("true", set()), ("flipped", held_out_ids)):
        labels = [
            (n, label ^ (n in flipped_ids))
            for n, (_, label) in enumerate(BIASED_EXAMPLES)
        ]
        write_table(tmp_path / name, DOCUMENTS, docs)
        write_table(tmp_path / name, LABELS, labels)
    baseline_model, flipped_model = (
        jobs.train_toxicity_model(spark, str(tmp_path / n)) for n in ("true", "flipped")
    )
    assert held_out_ids and baseline_model == flipped_model


def test_job_is_accurate_on_held_out_documents(compiled, sample_dir):
    """Use the larger sample because the smaller one has too few toxic documents in its holdout set."""
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scored_df = jobs.toxicity_scores(compiled, data_dir).filter("held_out")
    labelled_df = scored_df.join(
        jobs.read_table(compiled, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(labelled_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.005 * confusion_matrix[0, 0]
