"""Quality rules whose thresholds adapt to each language and source.

Values that are normal for one source, such as a symbol-heavy forum or a language with long words, indicate low
quality in another. Each signal therefore gets a quantile sketch per language and source, and a document fails a
rule when it lies outside its group's Tukey outer fences (quartiles -/+ three interquartile ranges). Evaluation
reads the texts once without shuffling them, and everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import map_literal
from cohortlab.llm import quantile_sketch
from cohortlab.llm.expressions import WORD_PATTERN, bind, count_matches, words
from cohortlab.llm.joins import (
    broadcast_if_small,
    content_key,
    join_lookup,
    document_join_condition,
)
from cohortlab.llm.tables import checkpoint_to_parquet, select_texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 50
THRESHOLD_LEVELS = ("source", "language", "corpus")


@dataclass(frozen=True)
class QualityRule:
    """Rejects documents whose ``signal`` is unusually high.

    ``signal`` is a SQL expression over the columns of ``compute_quality_metrics``. ``min_spread`` is a floor on
    the interquartile range: most documents have no symbols at all, and a single one must not make an outlier.
    A ``two_sided`` rule also rejects unusually low values.
    """

    name: str
    signal: str
    min_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", 0.6, two_sided=True),
    QualityRule("symbols", "n_symbols / n_words", 0.04),
    QualityRule("capitals", "n_capitals / word_chars", 0.08),
    QualityRule("non_letters", "n_non_letters / word_chars", 0.07),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", 0.15),
    QualityRule("repeated_words", "n_repeat_words / n_words", 0.15),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_group_size: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Evaluate each row of ``docs`` (doc_id, text, lang, source) against thresholds learned from ``docs``.

    Returns the columns of ``compute_quality_metrics``, ``failed_rules`` (names) and ``kept``. A null or empty text
    has zero counts and fails the base rule. A null language or source forms its own group. A value equal to a
    threshold passes. Duplicate rows and rows with a null id are each counted and evaluated. Empty input gives an
    empty result. Texts are never truncated; other columns are ignored.
    """
    metrics = checkpoint_to_parquet(compute_quality_metrics(docs), "quality-measures")
    return apply_thresholds(
        metrics, learn_thresholds(metrics, rules, min_group_size), rules
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_group_size: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with all their columns."""
    evaluated = evaluate_quality(docs, rules, min_group_size)
    rejected = checkpoint_to_parquet(
        evaluated.filter(~F.col("kept")).select("doc_id", "content_key").distinct(),
        "quality-rejects",
    )
    return docs.join(
        broadcast_if_small(rejected),
        document_join_condition(docs, rejected, "lang", "source"),
        "left_anti",
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute per-document counts and ``base_failed``, which flags texts too short or too repetitive to evaluate.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts the words
    in trigrams that occur more than once in the text. Characters are counted as code points.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = select_texts(docs, "lang", "source").withColumns(
        {"words": words(text), "lines": lines}
    )
    tokenized = tokenized.withColumn("window_keys", _build_window_keys(F.col("words")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches(text, r"[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind(
            F.struct("words", "window_keys"),
            lambda doc: _count_repeated_words(doc.words, doc.window_keys),
        ),
        "n_lines": F.size("lines"),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_non_letters": count_matches(text, r"[^\p{L}\p{M}\x20\x09-\x0D]"),
    }
    metrics = tokenized.select(
        "doc_id",
        "lang",
        "source",
        content_key(text, F.col("lang"), F.col("source")).alias("content_key"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def learn_thresholds(
    metrics: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_group_size: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Learn thresholds (lang, source, rule, basis, low, high) from the documents that pass the base rule.

    A group with fewer than ``min_group_size`` such documents falls back to the merged sketch of its language,
    then to that of the corpus; ``basis`` records the level used. ``low`` is null for a one-sided rule.
    """
    signals = F.create_map(
        *(expr for rule in rules for expr in (F.lit(rule.name), _compute_signal(rule)))
    )
    values = metrics.filter(~F.col("base_failed")).select(
        "lang", "source", F.explode(signals).alias("rule", "value")
    )
    sketches = quantile_sketch.build_sketch(values, ["lang", "source", "rule"], "value")

    scopes = F.array(_group_key(), F.xxhash64("lang"), F.lit(0))
    scoped = sketches.select("*", F.posexplode(scopes).alias("level", "scope"))
    scope_keys = ["level", "scope", "rule"]
    quartiles = quantile_sketch.quantiles(
        quantile_sketch.merge(scoped, scope_keys), scope_keys, lower=0.25, upper=0.75
    )
    eligible = quartiles.filter(
        (F.col("n") >= min_group_size) | (F.col("level") == len(THRESHOLD_LEVELS) - 1)
    )
    candidates = (
        scoped.select("lang", "source", *scope_keys)
        .distinct()
        .join(eligible, scope_keys)
    )
    most_specific = candidates.groupBy("lang", "source", "rule").agg(
        F.min(F.struct("level", "lower", "upper")).alias("own")
    )

    min_spread = map_literal(
        {rule.name: rule.min_spread for rule in rules}, "string", "double"
    )[F.col("rule")]
    margin = IQR_MULTIPLIER * F.greatest(
        F.col("own.upper") - F.col("own.lower"), min_spread
    )
    is_two_sided = F.col("rule").isin([rule.name for rule in rules if rule.two_sided])
    return most_specific.select(
        "lang",
        "source",
        "rule",
        F.lit(list(THRESHOLD_LEVELS))[F.col("own.level")].alias("basis"),
        F.when(is_two_sided, F.col("own.lower") - margin).alias("low"),
        (F.col("own.upper") + margin).alias("high"),
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Groups without thresholds are checked against the base rule only."""
    limits = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    ).alias("limits")
    group_limits = checkpoint_to_parquet(
        thresholds.groupBy(_group_key().alias("group")).agg(limits),
        "quality-thresholds",
    )
    joined = join_lookup(
        metrics.withColumn("group", _group_key()), group_limits, "group", "doc_id"
    )

    def check_rule(rule: QualityRule) -> Column:
        rule_limits = F.try_element_at("limits", F.lit(rule.name))
        signal = F.when(~F.col("base_failed"), _compute_signal(rule))
        return F.when(
            (signal < rule_limits.low) | (signal > rule_limits.high), rule.name
        )

    evaluated = joined.select(
        *metrics.columns,
        F.array_compact(F.array(*map(check_rule, rules))).alias("failed_rules"),
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def _compute_signal(rule: QualityRule) -> Column:
    return F.expr(rule.signal).cast("double")


def _group_key() -> Column:
    return F.xxhash64(F.isnull("lang"), "lang", "source")


def _build_window_keys(text_words: Column) -> Column:
    """Pack each window's 32-bit hash and position into a key, sorted so that equal hashes are adjacent."""

    def build_keys(bound_words: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(bound_words) - REPEAT_WINDOW)
        return F.transform(
            positions,
            lambda position: F.shiftleft(
                F.xxhash64(*_get_window_words(bound_words, position)), 32
            )
            + position,
        )

    return F.when(
        F.size(text_words) > REPEAT_WINDOW, F.sort_array(bind(text_words, build_keys))
    )


def _count_repeated_words(text_words: Column, keys: Column) -> Column:
    """Count the distinct word positions in duplicate windows, comparing their words to rule out hash collisions."""

    def decode_window(key: Column) -> Column:
        position = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *_get_window_words(text_words, position)).alias("words"),
            position.alias("place"),
        )

    def count_covered_positions(windows: Column) -> Column:
        duplicates = _filter_adjacent_duplicates(windows, lambda window: window.words)
        positions = F.transform(
            duplicates,
            lambda window: F.sequence(window.place, window.place + REPEAT_WINDOW - 1),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    candidates = _filter_adjacent_duplicates(keys, lambda key: F.shiftright(key, 32))
    return F.when(keys.isNull(), 0).otherwise(
        bind(
            F.sort_array(F.transform(candidates, decode_window)),
            count_covered_positions,
        )
    )


def _get_window_words(text_words: Column, position: Column) -> list[Column]:
    return [text_words[position + offset] for offset in range(REPEAT_WINDOW)]


def _filter_adjacent_duplicates(
    sorted_array: Column, key_fn: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(entry: Column, i: Column) -> Column:
        return (key_fn(entry) == key_fn(F.get(sorted_array, i - 1))) | (
            key_fn(entry) == key_fn(F.get(sorted_array, i + 1))
        )

    return F.filter(sorted_array, has_adjacent_duplicate)
