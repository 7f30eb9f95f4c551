"""Two interpolated Kneser-Ney bigram models, one per class, that back off through shared counts.

Bigrams back off to words, counted by their distinct predecessors, and words back off to their stems,
counted by their distinct suffixes. Both classes use the same discounted counts and differ in how each
count is split between them. An n-gram that is significantly associated with one class gets its own positive rate;
a rare or neutral one inherits the rate of its backoff n-gram. This cancels out sampling noise between the class
vocabularies, which would otherwise outweigh the few discriminative words in a long text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import (
    Words,
    lengths_to_offsets,
    owners,
    find_runs,
    mix_hash64,
    rebatch_by_bytes,
)
from cohortlab.llm.tables import checkpoint_to_parquet

STEM, WORD, PAIR = ORDERS = range(3)
STEM_LENGTH = 5
DISCOUNT = 0.75
# The probability of a specific unseen stem, and of a specific suffix given its stem.
UNSEEN_PSEUDOCOUNTS = {STEM: 1e-6, WORD: 1e-2, PAIR: 1.0}
MIN_DOCUMENTS = 2
MIN_ODDS_RATIO = 3.0
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…–—"


@dataclass(frozen=True)
class Tokens:
    """64-bit hashes of the words in a batch of texts, lower-cased and stripped of surrounding punctuation."""

    stems: np.ndarray
    words: np.ndarray
    previous: np.ndarray  # 0 at the start of a text
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        raw_words = Words.of(texts)
        normalised = pc.utf8_lower(pc.utf8_trim(raw_words.spellings, PUNCTUATION))
        is_token = pc.binary_length(normalised).to_numpy()[raw_words.codes] > 0
        codes = raw_words.codes[is_token]
        token_counts = np.bincount(
            owners(raw_words.per_text)[is_token], minlength=len(texts)
        )
        words = _hash_strings(normalised)[codes]
        previous = np.roll(words, 1)
        previous[lengths_to_offsets(token_counts)[:-1][token_counts > 0]] = 0
        return cls(
            _hash_strings(pc.utf8_slice_codeunits(normalised, 0, STEM_LENGTH))[codes],
            words,
            previous,
            token_counts,
        )

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's n-gram key, context key and backoff key for the given order."""
        if order == PAIR:
            return (
                mix_hash64(self.previous).view(np.int64) + self.words,
                self.previous,
                self.words,
            )
        zeros = np.zeros_like(self.words)
        return (
            (self.words, zeros, self.stems)
            if order == WORD
            else (self.stems, zeros, zeros)
        )


@dataclass(frozen=True)
class NgramLevel:
    """Parameters of both models for one n-gram order. The last entry of each array (index -1) is for unknown keys."""

    keys: pd.Index
    weights: np.ndarray  # discounted counts, by key and class
    contexts: pd.Index
    spare: np.ndarray  # backoff mass reserved for the lower order, by context
    totals: np.ndarray  # by context and class

    def interpolate(
        self, keys: np.ndarray, contexts: np.ndarray, backoff_probs: np.ndarray
    ) -> np.ndarray:
        context_positions = self.contexts.get_indexer(contexts)
        discounted_counts = self.weights.take(self.keys.get_indexer(keys), axis=0)
        return (
            discounted_counts + self.spare[context_positions, None] * backoff_probs
        ) / self.totals.take(context_positions, axis=0)


@dataclass(frozen=True)
class ClassLanguageModels:
    levels: tuple[NgramLevel, ...]

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return each token's probability given the previous token, under class 0 and class 1."""
        probs = np.ones((len(tokens.words), 2))
        for order, level in zip(ORDERS, self.levels, strict=True):
            keys, contexts, _ = tokens.grams(order)
            probs = level.interpolate(
                keys, contexts, UNSEEN_PSEUDOCOUNTS[order] * probs
            )
        return probs

    def mean_log_likelihoods(self, tokens: Tokens) -> np.ndarray:
        """Return the mean log-likelihood per token for each class and text, or 0 for texts with no tokens."""
        text_indices = owners(tokens.per_text)
        n_texts = len(tokens.per_text)
        sums = [
            np.bincount(text_indices, log_probs, n_texts)
            for log_probs in np.log(self.probabilities(tokens)).T
        ]
        return np.array(sums) / np.maximum(tokens.per_text, 1)


def fit_models(labelled: DataFrame, max_ngrams: int) -> ClassLanguageModels:
    """Fit both class models on ``labelled`` (text, label 0 or 1).

    N-grams are counted on the cluster, and at most ``max_ngrams`` of the most frequent are kept.
    """
    ngrams = checkpoint_to_parquet(_count_ngrams(labelled), "gram-counts")
    min_doc_frequency = _find_min_doc_frequency(ngrams, max_ngrams)
    frequent_ngrams = (
        ngrams.where(F.col("documents") >= min_doc_frequency).toArrow().sort_by("key")
    )
    contexts = ngrams.groupBy("order", "context").agg(
        F.sum("n").alias("n"), F.max("documents").alias("documents")
    )
    contexts = contexts.where(F.col("documents") >= min_doc_frequency).toArrow()
    positive, total = (
        ngrams.where(F.col("order") == WORD)
        .agg(F.sum("positive"), F.sum("documents"))
        .first()
    )
    prior = ((positive or 0) + 1) / ((total or 0) + 2)

    levels = []
    backoff_rates = np.array([prior])
    backoff_keys = pd.Index([], dtype=np.int64)
    for order in ORDERS:
        level_ngrams = _filter_by_order(frequent_ngrams, order)
        level_contexts = _filter_by_order(contexts, order)
        positive_rates = _estimate_positive_rate(
            level_ngrams["positive"],
            level_ngrams["documents"],
            backoff_rates[backoff_keys.get_indexer(level_ngrams["shorter"])],
        )
        weights = (level_ngrams["n"] - DISCOUNT)[:, None] * np.column_stack(
            [(1 - positive_rates) / (1 - prior), positive_rates / prior]
        )
        levels.append(_build_ngram_level(level_ngrams, weights, level_contexts))
        backoff_rates = np.append(positive_rates, prior)
        backoff_keys = levels[-1].keys
    return ClassLanguageModels(tuple(levels))


def _hash_strings(strings: pa.Array) -> np.ndarray:
    hashes = map(
        xxhash.xxh3_64_intdigest,
        strings.cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    return np.fromiter(hashes, np.uint64, len(strings)).view(np.int64)


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    """Compute each n-gram's document frequency ``documents``, ``positive`` document count and Kneser-Ney count ``n``.

    A stem sums the document counts of its words, so it can be discriminative even if each word alone is too rare.
    """
    columns = ["order", "key", "context", "shorter", "n", "documents", "positive"]
    partial_counts = labelled.mapInArrow(
        _count_partition_ngrams, ", ".join(f"`{name}` bigint" for name in columns)
    )
    occurrence_sum, *doc_count_sums = (F.sum(name).alias(name) for name in columns[4:])
    counts = checkpoint_to_parquet(
        partial_counts.groupBy(*columns[:4]).agg(occurrence_sum, *doc_count_sums),
        "grams",
    )
    bigrams, words = (counts.where(F.col("order") == order) for order in (PAIR, WORD))
    backoff_key = F.col("shorter").alias("key")
    continuation_count = F.count("*").alias("n")
    stems = (
        words.groupBy(backoff_key)
        .agg(continuation_count, *doc_count_sums)
        .withColumn("order", F.lit(STEM))
    )
    words = words.drop("n").join(
        bigrams.groupBy(backoff_key).agg(continuation_count), "key"
    )
    return (
        bigrams.unionByName(words)
        .unionByName(stems, allowMissingColumns=True)
        .fillna(0)
    )


def _count_partition_ngrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        tokens = Tokens.of(batch["text"])
        text_indices = owners(tokens.per_text)
        labels = batch["label"].to_numpy().astype(np.int64)
        for order in (WORD, PAIR):
            keys, contexts, backoff_keys = tokens.grams(order)
            sort_indices = np.argsort(keys, kind="stable")
            run_starts, occurrences = find_runs(keys[sort_indices])
            first_in_text = sort_indices[
                find_runs(keys[sort_indices], text_indices[sort_indices])[0]
            ]
            doc_run_starts, doc_counts = find_runs(keys[first_in_text])
            yield pa.record_batch(
                {
                    "order": np.full(len(run_starts), order),
                    "key": keys[sort_indices[run_starts]],
                    "context": contexts[sort_indices[run_starts]],
                    "shorter": backoff_keys[sort_indices[run_starts]],
                    "occurrences": occurrences,
                    "documents": doc_counts,
                    "positive": np.add.reduceat(
                        labels[text_indices[first_in_text]], doc_run_starts
                    ),
                }
            )


def _find_min_doc_frequency(ngrams: DataFrame, max_ngrams: int) -> int:
    """Return the lowest document frequency cutoff, at least ``MIN_DOCUMENTS``, that keeps at most ``max_ngrams``."""
    cumulative_count = 0
    for doc_frequency, ngram_count in sorted(
        ngrams.groupBy("documents").count().collect(), reverse=True
    ):
        cumulative_count += ngram_count
        if cumulative_count > max_ngrams:
            return max(doc_frequency + 1, MIN_DOCUMENTS)
    return MIN_DOCUMENTS


def _filter_by_order(table: pa.Table, order: int) -> dict[str, np.ndarray]:
    rows = table.filter(pc.field("order") == order)
    return {name: rows[name].to_numpy() for name in rows.column_names}


def _estimate_positive_rate(
    positive_counts: np.ndarray, doc_counts: np.ndarray, backoff_rates: np.ndarray
) -> np.ndarray:
    """Return each n-gram's smoothed positive rate, or its backoff rate if their odds do not differ significantly.

    Among n n-grams, chance alone yields G-statistics of up to about 2 ln n, so that is the significance threshold.
    """
    rates = (positive_counts + backoff_rates) / (doc_counts + 1)
    g_statistic = 2 * (
        positive_counts * np.log(rates / backoff_rates)
        + (doc_counts - positive_counts) * np.log((1 - rates) / (1 - backoff_rates))
    )
    log_odds_ratio = np.log(rates / (1 - rates)) - np.log(
        backoff_rates / (1 - backoff_rates)
    )
    is_significant = (g_statistic > 2 * np.log(len(rates) + 1)) & (
        np.abs(log_odds_ratio) >= np.log(MIN_ODDS_RATIO)
    )
    return np.where(is_significant, rates, backoff_rates)


def _build_ngram_level(
    ngrams: dict[str, np.ndarray], weights: np.ndarray, contexts: dict[str, np.ndarray]
) -> NgramLevel:
    """Build one n-gram level, renormalising each class.

    A context's backoff mass is the sum of its discounts and the counts of its pruned n-grams.
    """
    context_index = pd.Index(contexts["context"])
    context_positions = context_index.get_indexer(ngrams["context"])
    backoff_mass = contexts["n"] - np.bincount(
        context_positions, ngrams["n"] - DISCOUNT, len(context_index)
    )
    totals = np.column_stack(
        [
            backoff_mass + np.bincount(context_positions, column, len(context_index))
            for column in weights.T
        ]
    )
    return NgramLevel(
        pd.Index(ngrams["key"]),
        np.vstack([weights, [0, 0]]),
        context_index,
        np.append(backoff_mass, 1),
        np.vstack([totals, [1, 1]]),
    )
