"""Toxicity scoring based on the log-likelihood ratio of a toxic and a non-toxic language model.

The two ``kneser_ney`` models are fitted on a bounded sample of labelled documents. The difference between their
per-token log-likelihoods is then calibrated to a score, assuming equal class priors. Scoring is a single pass
over the texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import lengths_to_offsets, mix_hash64, rebatch_by_bytes
from cohortlab.llm.joins import broadcast_if_small
from cohortlab.llm.kneser_ney import (
    PAIR,
    ClassLanguageModels,
    NgramLevel,
    Tokens,
    fit_models,
)
from cohortlab.llm.tables import checkpoint_to_parquet, select_texts

MAX_DOCUMENTS_PER_CLASS = 5_000
MAX_NGRAMS = 1_000_000
NUM_MINHASHES = 4
# Per-token log-likelihood ratios beyond this are scaled logarithmically so that short texts do not dominate.
MARGIN_SCALE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    models: ClassLanguageModels
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_class: int = MAX_DOCUMENTS_PER_CLASS,
        max_grams: int = MAX_NGRAMS,
    ) -> ToxicityModel:
        """Fit the model on the full texts of at most ``max_per_class`` ids per class, sampled by hash.

        ``labels`` has columns doc_id and toxic (0 or 1). Other values and null ids are ignored, and an id with both
        labels is treated as toxic. Exact and near duplicates count once. The model stores at most ``max_grams``
        n-grams of 24 bytes each. If either class has no examples, every text with at least one token scores 0.5.
        """
        sample_df = _build_training_sample(docs, labels, max_per_class)
        model = cls(fit_models(sample_df, max_grams))
        scored = model._rate(sample_df).toArrow().sort_by("margin")
        slope, intercept = _calibrate(
            _compress_margins(scored["margin"].to_numpy()), scored["label"].to_numpy()
        )
        return replace(model, slope=slope, intercept=intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, margin and score for each row of ``docs`` (doc_id, text).

        The margin is the toxic to non-toxic log-likelihood ratio in nats per token. The score is in [0, 1] and
        depends only on the text, so identical texts score the same and duplicate rows or null ids have no effect.
        Null texts and texts with no tokens score 0. Empty input produces empty output.
        Texts are never truncated, and other columns are ignored.
        """
        return self._rate(select_texts(docs))

    def _rate(self, texts: DataFrame) -> DataFrame:
        broadcast_levels = texts.sparkSession.sparkContext.broadcast(
            [vars(level) for level in self.models.levels]
        )
        slope, intercept = self.slope, self.intercept

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            models = ClassLanguageModels(
                tuple(NgramLevel(**level) for level in broadcast_levels.value)
            )
            for batch in rebatch_by_bytes(batches, "text"):
                tokens = Tokens.of(batch["text"])
                non_toxic_loglik, toxic_loglik = models.mean_log_likelihoods(tokens)
                margin = toxic_loglik - non_toxic_loglik
                score = _logistic(slope * _compress_margins(margin) + intercept) * (
                    tokens.per_text > 0
                )
                passthrough = {
                    name: batch[name] for name in batch.column_names if name != "text"
                }
                yield pa.record_batch(
                    {
                        **passthrough,
                        "n_tokens": tokens.per_text,
                        "margin": margin,
                        "score": score,
                    }
                )

        passthrough_ddl = texts.drop("text").schema.toDDL()
        return texts.mapInArrow(
            score_batches,
            f"{passthrough_ddl}, n_tokens bigint, margin double, score double",
        )


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return a (text, label) sample, deduplicated by MinHash so heavily duplicated texts do not skew word counts."""
    label = F.col("toxic").cast("int")
    valid_labels = (
        labels.filter(F.isnotnull("doc_id") & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    non_toxic_ids, toxic_ids = (
        valid_labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for value in (0, 1)
    )
    labelled_df = select_texts(docs).join(
        broadcast_if_small(
            checkpoint_to_parquet(non_toxic_ids.union(toxic_ids), "sample-ids")
        ),
        "doc_id",
    )
    sample_df = checkpoint_to_parquet(
        labelled_df.select(
            "text", "label", F.xxhash64("text", "label").alias("key")
        ).distinct(),
        "sample",
    )

    signatures = sample_df.mapInArrow(
        _compute_minhashes, "key bigint, label int, signature bigint"
    )
    min_key_counts = (
        signatures.groupBy("label", "signature")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .count()
    )
    deduplicated_keys = checkpoint_to_parquet(
        min_key_counts.filter(F.col("count") == NUM_MINHASHES).select("key"),
        "sample-keys",
    )
    return sample_df.join(broadcast_if_small(deduplicated_keys), "key").select(
        "text", "label"
    )


def _compute_minhashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        tokens = Tokens.of(batch["text"])
        bigram_hashes, previous, _ = tokens.grams(PAIR)
        trigram_hashes = bigram_hashes + mix_hash64(
            np.where(previous != 0, np.roll(bigram_hashes, 1), 0)
        ).view(np.int64)
        has_tokens = tokens.per_text > 0
        for _ in range(NUM_MINHASHES):
            trigram_hashes = mix_hash64(trigram_hashes).view(np.int64)
            minhashes = np.minimum.reduceat(
                trigram_hashes, lengths_to_offsets(tokens.per_text)[:-1][has_tokens]
            )
            yield batch.select(["key", "label"]).filter(has_tokens).append_column(
                "signature", pa.array(minhashes)
            )


def _compress_margins(margins: np.ndarray) -> np.ndarray:
    return np.arcsinh(margins / MARGIN_SCALE)


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a class-balanced logistic regression and return its slope and intercept.

    Platt's smoothed targets keep the coefficients finite on separable data.
    """
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return 0.0, 0.0
    design_matrix = np.column_stack([values, np.ones(len(values))])
    weights = 1 / class_counts[labels]
    targets = (labels * class_counts[labels] + 1) / (class_counts[labels] + 2)
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _logistic(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * weights * predicted * (1 - predicted)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (weights * (targets - predicted))
        )
    return (
        (float(coefficients[0]), float(coefficients[1]))
        if coefficients[0] > 0
        else (0.0, 0.0)
    )
