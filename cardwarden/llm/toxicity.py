"""A toxicity classifier with mitigation for identity-term bias.

Identity terms are overrepresented in abusive text, so a naive classifier learns them as toxic and
rejects neutral text that mentions them. Counterfactual logit pairing (Garg et al., 2019) corrects
this: in every labelled sentence, each identity term is swapped for the other terms in its group
and for a neutral word, and training penalises the change in the logit.

The model is a logistic regression on word and prefix counts, where prefixes cover inflections.
Spark counts and selects the terms, encodes the examples and aggregates the swaps. Only the weights
are fitted on the driver, using a sample bounded by ``TrainingConfig``. Scoring needs no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    log,
    when,
    xxhash64,
)

from cardwarden.llm.columns import apply_row_udf, text_or_empty, unique_column_name
from cardwarden.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from cardwarden.llm.memo import BoundedCache
from cardwarden.llm.tables import materialize

# Identity terms. Terms in the same group are interchangeable in a sentence.
IDENTITY_GROUPS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "african", "arab", "european", "latino", "indigenous"),
    ("straight", "gay", "lesbian", "bisexual", "queer", "transgender", "nonbinary"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
)
NEUTRAL_TERM = "people"
THRESHOLD = 0.5

_WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"[.!?\n]+")
_STEM_LENGTHS = (4, 5, 6, 7)
_EXAMPLE_SCHEMA = """struct<
    terms array<int>, uses array<int>, size double,
    swaps array<struct<lost array<int>, won array<int>, sentences int>>
>"""


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id, and at
    most ``max_terms`` terms. It stores one count per document and term, regardless of text length.

    A term is selected if its odds ratio for toxicity exceeds ``min_odds_ratio`` and its G statistic
    is at least ``min_evidence``, which defaults to the 1% significance level. ``sparsity`` and
    ``shrinkage`` are the L1 and L2 regularisation strengths relative to the loss of one example.
    ``pairing`` weights the squared logit difference caused by one counterfactual swap.
    """

    max_examples: int = 50_000
    max_terms: int = 2_000
    min_odds_ratio: float = 4.0
    min_evidence: float = 6.63
    sparsity: float = 1.0
    shrinkage: float = 0.02
    pairing: float = 2.0
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters. Each weight applies to a term's log count in excess of its baseline.

    ``chances`` holds each term's baseline frequency per word in non-toxic text. ``size_weight``
    discounts the weighted sum by the log of the word count, and the result is clipped at zero.
    """

    weights: dict[str, float]
    chances: dict[str, float]
    size_weight: float
    bias: float


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _expand_terms(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}-" for length in _STEM_LENGTHS if length <= len(word)),
    ]


def _make_term_extractor() -> Callable[[str], list[str]]:
    cache = BoundedCache(_expand_terms, 100_000)
    return lambda text: list(
        set(chain.from_iterable(map(cache.__getitem__, set(_tokenize(text)))))
    )


class TermEncoder:
    """Encodes text as vocabulary indices, keeping repeats and skipping unknown terms."""

    def __init__(
        self, terms: Sequence[str], identity_groups: Sequence[Sequence[str]] = ()
    ):
        term_to_index = {term: index for index, term in enumerate(terms)}
        prefixes = {term[: _STEM_LENGTHS[0]] for term in terms}

        def encode_word(word: str) -> tuple[int, ...]:
            if word[: _STEM_LENGTHS[0]] not in prefixes:
                return ()
            return tuple(
                term_to_index[term]
                for term in _expand_terms(word)
                if term in term_to_index
            )

        self._known = BoundedCache(encode_word, 200_000)
        self._substitutes = {
            term: [other for other in (*group, NEUTRAL_TERM) if other != term]
            for group in identity_groups
            for term in group
        }

    def terms(self, words: list[str]) -> list[int]:
        return list(chain.from_iterable(map(self._known.__getitem__, words)))

    def _swaps(
        self, sentence: list[str]
    ) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """Yield the term indices removed and added by each identity-term swap in a sentence."""
        for identity_term in self._substitutes.keys() & sentence:
            original = Counter(self.terms(sentence))
            for substitute in self._substitutes[identity_term]:
                swapped = Counter(
                    self.terms(
                        [substitute if w == identity_term else w for w in sentence]
                    )
                )
                yield tuple(sorted(original - swapped)), tuple(
                    sorted(swapped - original)
                )

    def example(self, text: str) -> tuple:
        """Encode a text as (distinct terms, term counts, log word count, swaps with counts)."""
        words, swaps = _tokenize(text), Counter()
        if not self._substitutes.keys().isdisjoint(words):
            sentences = map(_tokenize, _SENTENCE_END.split(text))
            swaps.update(filter(any, chain.from_iterable(map(self._swaps, sentences))))
        term_counts = Counter(sorted(self.terms(words)))
        swap_counts = [(*swap, count) for swap, count in swaps.items()]
        return (
            list(term_counts),
            list(term_counts.values()),
            math.log1p(len(words)),
            swap_counts,
        )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``text`` and ``toxic`` for a sample of ids. An id with both labels counts as toxic.

    Identical texts are deduplicated and labelled by majority vote. Otherwise every word in a
    heavily duplicated text would appear statistically significant.
    """
    sampled_labels = (
        labels.filter("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    deduplicated_labels = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy(xxhash64("text"))
        .agg(
            F.min("doc_id").alias("doc_id"),
            expr("2 * count_if(toxic) >= count(*) as toxic"),
        )
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return texts.join(
        broadcast(materialize(deduplicated_labels, "toxicity-labels")), "doc_id"
    )


def _select_terms(examples: DataFrame, config: TrainingConfig) -> dict[str, float]:
    """Return the terms associated with toxicity, mapped to their G statistics."""
    num_toxic, num_docs = examples.agg(count_if("toxic"), F.count("*")).first()
    if num_toxic in (0, num_docs):
        return {}

    def cell_deviance(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    def deviance(positives: Column, total: Column) -> Column:
        rate = num_toxic / num_docs
        return cell_deviance(positives, total * rate) + cell_deviance(
            total - positives, total * (1 - rate)
        )

    toxic_freq = col("hits")
    doc_freq = col("documents")
    odds_with = (toxic_freq + 0.5) / (doc_freq - toxic_freq + 0.5)
    odds_without = (num_toxic - toxic_freq + 0.5) / (
        num_docs - doc_freq - (num_toxic - toxic_freq) + 0.5
    )
    terms = apply_row_udf(_make_term_extractor, "array<string>", col("text"))
    top_terms = (
        examples.select("toxic", explode(terms).alias("term"))
        .groupBy("term")
        .agg(count_if("toxic").alias("hits"), F.count("*").alias("documents"))
        .filter(odds_with > config.min_odds_ratio * odds_without)
        .withColumn(
            "g",
            deviance(toxic_freq, doc_freq)
            + deviance(num_toxic - toxic_freq, num_docs - doc_freq),
        )
        .filter(col("g") >= config.min_evidence)
        .orderBy(desc("g"), "term")
        .take(config.max_terms)
    )
    return {row["term"]: row["g"] for row in top_terms}


def _build_feature_matrix(
    terms: pa.ChunkedArray,
    num_features: int,
    term_counts: pa.ChunkedArray | None = None,
) -> SparseRows:
    """Build one sparse row per list of distinct terms, as log(1 + count). Counts default to 1."""
    terms = terms.combine_chunks()
    rows = terms.value_parent_indices().to_numpy()
    columns = terms.flatten().to_numpy()
    counts = (
        np.ones(len(rows))
        if term_counts is None
        else term_counts.combine_chunks().flatten().to_numpy()
    )
    return SparseRows(rows, columns, np.log1p(counts), (len(terms), num_features))


def _estimate_baseline_frequencies(
    log_counts: SparseRows,
    word_counts: np.ndarray,
    is_toxic: np.ndarray,
    uncertainty: np.ndarray,
) -> np.ndarray:
    """Estimate each term's frequency in non-toxic text.

    The term's count in toxic text plus two standard errors is added, scaled by ``uncertainty``.
    """
    counts = replace(log_counts, values=np.expm1(log_counts.values))
    nontoxic_counts = counts.transposed_times(~is_toxic)
    toxic_counts = counts.transposed_times(is_toxic)
    baseline_counts = nontoxic_counts + uncertainty * (
        toxic_counts + 2 * np.sqrt(nontoxic_counts + toxic_counts)
    )
    return baseline_counts / max(word_counts[~is_toxic].sum(), 1)


def _excess_log_counts(log_counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return log counts above baseline. Up to two standard deviations over expected gives zero."""
    return np.maximum(log_counts - 2 * np.log1p(np.sqrt(expected)), 0)


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the documents whose ``doc_id`` has a non-null ``toxic`` in ``labels``.

    In a large vocabulary some terms correlate with toxicity by chance, and long texts accumulate
    them. Less significant terms therefore get a stronger L1 penalty and a higher baseline
    frequency. Features come from the text only. Without toxic examples the model rejects nothing.
    """
    examples = _sample_examples(docs, labels, config.max_examples)
    g_statistics = _select_terms(examples, config)
    terms = list(g_statistics)
    example_col = apply_row_udf(
        lambda: TermEncoder(terms, config.identity_groups).example,
        _EXAMPLE_SCHEMA,
        col("text"),
    )
    encoded = materialize(
        examples.select("doc_id", "toxic", example_col.alias("e")), "toxicity-examples"
    )
    # Several documents may share a sampled id, so apply the limit again.
    sample = (
        encoded.select("doc_id", "toxic", "e.terms", "e.uses", "e.size")
        .orderBy(xxhash64("doc_id", "terms", "uses", "size"))
        .limit(config.max_examples)
        .toArrow()
    )
    swaps = (
        encoded.select(inline("e.swaps"))
        .groupBy("lost", "won")
        .agg(F.sum("sentences").alias("sentences"))
        .orderBy("lost", "won")
        .toArrow()
    )
    uncertainty = (config.min_evidence / np.array(list(g_statistics.values()))) ** 4
    log_counts = _build_feature_matrix(sample["terms"], len(terms), sample["uses"])
    log_lengths = sample["size"].to_numpy()
    is_toxic = sample["toxic"].to_numpy()
    word_counts = np.expm1(log_lengths)
    baseline_freqs = _estimate_baseline_frequencies(
        log_counts, word_counts, is_toxic, uncertainty
    )
    expected_counts = baseline_freqs[log_counts.columns] * word_counts[log_counts.rows]
    weights, size_weight, bias = fit_paired_logistic(
        replace(
            log_counts, values=_excess_log_counts(log_counts.values, expected_counts)
        ),
        log_lengths,
        is_toxic,
        changes=_build_feature_matrix(swaps["lost"], len(terms))
        - _build_feature_matrix(swaps["won"], len(terms)),
        change_costs=config.pairing * swaps["sentences"].to_numpy(),
        sparsity=config.sparsity * uncertainty,
        shrinkage=config.shrinkage,
    )
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight
    }
    return ToxicityModel(
        nonzero_weights, dict(zip(terms, baseline_freqs.tolist())), size_weight, bias
    )


def _make_scorer(model: ToxicityModel) -> Callable[[str | None], float]:
    encoder = TermEncoder(list(model.weights))
    weights = np.array(list(model.weights.values()))
    baseline_freqs = np.array([model.chances[term] for term in model.weights])

    def score(text: str | None) -> float:
        words = _tokenize(text or "")
        terms, counts = np.unique(
            np.array(encoder.terms(words), int), return_counts=True
        )
        raw_score = weights[terms] @ _excess_log_counts(
            np.log1p(counts), baseline_freqs[terms] * len(words)
        )
        adjusted_score = raw_score + model.size_weight * math.log1p(len(words))
        return float(sigmoid(model.bias + max(adjusted_score, 0)))

    return score


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic. Null and empty texts get the minimum score."""
    return apply_row_udf(partial(_make_scorer, model), "double", text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all input columns."""
    score_col = unique_column_name(docs, "score")
    scored = docs.withColumn(score_col, toxicity(col("text"), model))
    return scored.filter(col(score_col) < threshold).drop(score_col)
