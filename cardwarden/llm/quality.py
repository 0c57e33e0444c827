"""Quality rules whose thresholds adapt to each language and source. Built-in functions only.

What is a normal word length or share of symbols differs between languages and sources, so no fixed
cutoff suits all. Each signal is summarised per group in a KLL quantile sketch, and a document fails
a rule if it lies far outside its group's quartiles. A group with few documents takes the merged
sketches of its language, or of the whole corpus. Sketch tables of separate deliveries can be stored
and united, so thresholds follow a growing corpus without reading it again.

Fences around the quartiles reject nothing in a clean group, which cutting a fixed tail would.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardwarden.llm.columns import (
    WORD_PATTERN,
    bind,
    document_key,
    indices,
    text_or_empty,
    unique_column_name,
)
from cardwarden.llm.tables import salted_join, materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# The characters that count as symbols.
_SYMBOL_PATTERN = "[#*$%&|<>]"

_REPEAT_NGRAM_SIZE = 8
_BASE_RULE = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """A signal, as SQL over ``COUNTS``, that must not be unusually high, or low either.

    ``least_spread`` stands in for a smaller interquartile range. Without it, a signal that is zero
    in most documents would reject every other one.
    """

    name: str
    signal: str
    least_spread: float
    two_sided: bool = False


@dataclass(frozen=True)
class QualityPolicy:
    """The rules, the columns that form groups from coarse to fine, and how thresholds are set.

    A fence stands ``spreads`` interquartile ranges beyond a quartile. Sketches are exact up to
    ``sketch_size`` documents. Beyond that they compact at random, and the default size then keeps a
    quartile within about 0.2 percentiles.
    """

    rules: Sequence[QualityRule] = (
        QualityRule("word_length", "word_chars / n_words", 0.6, two_sided=True),
        QualityRule("symbols", "n_symbols / n_words", 0.04),
        QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.1),
        QualityRule("repeated_words", "n_repeat_words / n_words", 0.08),
    )
    group_by: Sequence[str] = ("lang", "source")
    spreads: float = 3.0
    min_documents: int = 50
    sketch_size: int = 2048


def _count_repeated_ngram_words(words: Column) -> Column:
    """Sort the windows, note those that equal a neighbour, and count the words that they cover."""

    def window(first: Column) -> Column:
        phrase = array_join(F.slice(words, first + 1, _REPEAT_NGRAM_SIZE), " ")
        return struct(phrase.alias("phrase"), first.alias("first"))

    def repeated_starts(windows: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["phrase"].isin(
                *(get(windows, at + n)["phrase"] for n in (-1, 1))
            )

        return sort_array(F.filter(windows, has_twin)["first"])

    def covered(starts: Column) -> Column:
        def added(start: Column, at: Column) -> Column:
            return least(start - get(starts, at - 1), lit(_REPEAT_NGRAM_SIZE))

        return aggregate(transform(starts, added), lit(0), lambda total, n: total + n)

    def window_hashes(hashes: Column) -> Column:
        return transform(
            firsts, lambda at: xxhash64(F.slice(hashes, at + 1, _REPEAT_NGRAM_SIZE))
        )

    firsts = indices(size(words) - _REPEAT_NGRAM_SIZE + 1)
    exact = bind(bind(sort_array(transform(firsts, window)), repeated_starts), covered)
    # Most texts repeat nothing, and distinct hashes prove that without building the phrases.
    hashed = bind(transform(words, lambda word: xxhash64(word)), window_hashes)
    return when(size(array_distinct(hashed)) < size(firsts), exact).otherwise(0)


def text_counts(text: Column) -> Column:
    """A struct of the ``COUNTS`` of a text. Lines count only if they have a word."""

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            size(lines),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_ngram_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(struct(words.alias("words"), lines.alias("lines")), counts)


def _group_key(policy: QualityPolicy) -> Column:
    return array(*(col(name).cast("string") for name in policy.group_by)).cast(
        "array<string>"
    )


def compute_metrics(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """The key ``doc``, the ``group`` and the ``COUNTS`` of every row."""
    keyed = docs.select(
        document_key().alias("doc"), _group_key(policy).alias("group"), "text"
    )
    return keyed.select("doc", "group", inline(array(text_counts(text_or_empty()))))


def build_sketches(
    measured: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Per ``group``: the number of ``documents`` with words, and a sketch for each rule."""
    sketches = [
        kll_sketch_agg_double(expr(f"double({rule.signal})"), policy.sketch_size).alias(
            rule.name
        )
        for rule in policy.rules
    ]
    with_words = measured.filter("n_words > 0")
    return with_words.groupBy("group").agg(count("*").alias("documents"), *sketches)


def _compute_iqr_bounds(rule: QualityRule, policy: QualityPolicy) -> Column:
    merged = kll_merge_agg_double(rule.name, policy.sketch_size)
    lower, upper = (
        kll_sketch_get_quantile_double(merged, lit(q)) for q in (0.25, 0.75)
    )
    margin = policy.spreads * greatest(upper - lower, lit(rule.least_spread))
    low = lower - margin if rule.two_sided else lit(float("-inf"))
    return struct(low.alias("low"), (upper + margin).alias("high")).alias(rule.name)


def compute_thresholds(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Per ``group``: the ``fences`` of each rule, and the ``scope`` whose sketches set them.

    That is the longest prefix of the group with ``min_documents``, or else the empty one. A group
    may have several rows of sketches.
    """
    prefixes = [F.slice("group", 1, depth) for depth in range(len(policy.group_by) + 1)]
    scoped = sketches.withColumn("scope", explode(array(*prefixes)))
    fences = struct(*(_compute_iqr_bounds(rule, policy) for rule in policy.rules))
    scopes = (
        scoped.groupBy("scope")
        .agg(F.sum("documents").alias("documents"), fences.alias("fences"))
        .filter((col("documents") >= policy.min_documents) | (size("scope") == 0))
    )
    return (
        salted_join(scoped.select("group", "scope"), scopes, ["scope"], ["group"])
        .groupBy("group")
        .agg(*(max_by(name, size("scope")).alias(name) for name in ("scope", "fences")))
    )


def apply_thresholds(
    measured: DataFrame, limits: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept``. An unknown group fails no rule."""

    def broken(rule: QualityRule) -> Column:
        fence = col("fences")[rule.name]
        return when(~expr(rule.signal).between(fence["low"], fence["high"]), rule.name)

    failed = array_compact(array(*map(broken, policy.rules)))
    return (
        salted_join(
            measured, limits.select("group", "fences"), ["group"], ["doc"], "left"
        )
        .withColumn("base_failed", expr(_BASE_RULE))
        .withColumn("failed_rules", when(col("n_words") > 0, failed).otherwise(array()))
        .withColumn("kept", expr("not base_failed and size(failed_rules) = 0"))
        .drop("fences")
    )


def _evaluate_policy(docs: DataFrame, policy: QualityPolicy) -> DataFrame:
    measured = materialize(compute_metrics(docs, policy), "quality-counts")
    limits = materialize(
        compute_thresholds(build_sketches(measured, policy), policy),
        "quality-thresholds",
    )
    return apply_thresholds(measured, limits, policy)


def evaluate_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """For each row: ``doc_id``, the ``COUNTS``, ``base_failed``, ``failed_rules`` and ``kept``.

    The base rule holds in every group: at least 20 words, and at most 30 % of them in 8-word
    windows that occur twice. Null and empty texts fail it. A null language or source is a group
    like any other, a repeated row counts each time, and a value on a fence passes.
    """
    verdict = ("base_failed", "failed_rules", "kept")
    return _evaluate_policy(docs, policy).select("doc.doc_id", *COUNT_COLUMNS, *verdict)


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns."""
    key = unique_column_name(docs, "key")
    good = (
        _evaluate_policy(docs, policy)
        .filter("kept")
        .select(struct("doc", "group").alias(key))
    )
    own = struct(document_key().alias("doc"), _group_key(policy).alias("group"))
    return docs.withColumn(key, own).join(good, key, "left_semi").drop(key)
