"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

Tokens with the same form share a *type*, and features are defined per type. A token's emission score for a tag
is a sum over the types in its context window, so scoring takes only a few table lookups per token. Training and
decoding are both vectorized across all sequences in a batch, one time step at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cohortlab.llm.arrays import lengths_to_offsets, owners, ranges

CONTEXT_RADIUS = 3
CONTEXT_OFFSETS = range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
TRAINING_STEPS = 60
LEARNING_RATE = 0.3
L2_PENALTY = 0.3


@dataclass(frozen=True)
class PackedSequences:
    """Sequences packed in time-major order (all first tokens, then all second tokens, etc.), longest sequence first."""

    features: Sequence[
        Sequence[str]
    ]  # feature names per token type; every type has the same number
    tokens: np.ndarray  # the original index of each token
    windows: list[
        np.ndarray
    ]  # type IDs at each context offset; -1 is padding outside the sequence
    bounds: list[int]  # start offset of each time step

    @classmethod
    def of(
        cls,
        features: Sequence[Sequence[str]],
        type_ids: np.ndarray,
        lengths: np.ndarray,
    ) -> PackedSequences:
        """Pack sequences from their concatenated ``type_ids`` and ``lengths``. Sequences must be non-empty."""
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        sequence_ids = longest_first[ranges(0, batch_sizes)]
        tokens = lengths_to_offsets(lengths)[sequence_ids] + owners(batch_sizes)
        padded_idx = tokens + CONTEXT_RADIUS * (sequence_ids + 1)
        padded = np.full(len(type_ids) + CONTEXT_RADIUS * (len(lengths) + 1), -1)
        padded[padded_idx] = type_ids[tokens]
        return cls(
            features,
            tokens,
            [padded[padded_idx + offset] for offset in CONTEXT_OFFSETS],
            lengths_to_offsets(batch_sizes).tolist(),
        )

    def steps(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous, current) token slices for each time step after the first."""
        spans = pairwise(pairwise(self.bounds))
        return [
            (slice(prev, prev + end - start), slice(start, end))
            for (prev, _), (start, end) in spans
        ]


@dataclass(frozen=True)
class Crf:
    feature_ids: dict[
        str, int
    ]  # 0 is reserved for unknown features and 1 for sequence padding
    weights: np.ndarray  # indexed by (context offset, feature, tag)
    transitions: np.ndarray  # indexed by (previous tag, next tag)

    @classmethod
    def train(cls, sequences: PackedSequences, tags: np.ndarray, n_tags: int) -> Crf:
        """Maximise the L2-regularised conditional likelihood with Adam. ``tags`` must be in original token order."""
        feature_names = sorted(
            {name for features in sequences.features for name in features}
        )
        weights = np.zeros((len(CONTEXT_OFFSETS), len(feature_names) + 2, n_tags))
        model = cls(
            {name: i + 2 for i, name in enumerate(feature_names)},
            weights,
            np.zeros((n_tags, n_tags)),
        )
        if not len(tags):
            return model
        targets = np.eye(n_tags)[tags[sequences.tokens]]
        feature_ids = model.ids(sequences)
        adam_states = [
            (params, np.zeros_like(params), np.zeros_like(params))
            for params in (weights, model.transitions)
        ]
        for step in range(1, TRAINING_STEPS + 1):
            for (params, exp_avg, exp_avg_sq), grad in zip(
                adam_states,
                model.gradients(sequences, feature_ids, targets),
                strict=True,
            ):
                grad += L2_PENALTY * params
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.1 * (grad**2 - exp_avg_sq)
                step_size = (
                    LEARNING_RATE
                    * (1 - step / (TRAINING_STEPS + 1))
                    / np.sqrt(1 - 0.9**step)
                )
                params -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-2)
        return model

    def decode(self, sequences: PackedSequences) -> np.ndarray:
        """Return each sequence's most likely tags (Viterbi) in original token order. Ties resolve to the lower tag."""
        scores = np.ascontiguousarray(self.emissions(sequences).T)
        transitions = self.transitions.astype(np.float32)
        steps = sequences.steps()
        for prev, curr in steps:
            scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(
                axis=0
            )
        tags = scores.argmax(axis=0)
        for prev, curr in reversed(steps):
            tags[prev] = (scores[:, prev] + transitions[:, tags[curr]]).argmax(axis=0)
        unpacked_tags = np.empty_like(tags)
        unpacked_tags[sequences.tokens] = tags
        return unpacked_tags

    def emissions(
        self, sequences: PackedSequences, feature_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the emission score for each token and tag, excluding transition scores."""
        type_scores = self.weights[
            :, self.ids(sequences) if feature_ids is None else feature_ids
        ].sum(axis=2, dtype=np.float32)
        scores = np.zeros((len(sequences.tokens), len(self.transitions)), np.float32)
        for table, type_ids in zip(type_scores, sequences.windows, strict=True):
            scores += table.take(type_ids, axis=0)
        return scores

    def gradients(
        self, sequences: PackedSequences, feature_ids: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute feature and transition gradients (expected minus observed counts) using scaled forward-backward."""
        scores = self.emissions(sequences, feature_ids).astype(np.float64)
        likelihood = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = _normalise_rows(likelihood)
        backward = np.ones_like(likelihood)
        steps = sequences.steps()
        for prev, curr in steps:
            forward[curr] = _normalise_rows(
                forward[prev] @ exp_transitions * likelihood[curr]
            )
        transition_grad = np.zeros_like(exp_transitions)
        for prev, curr in reversed(steps):
            message = likelihood[curr] * backward[curr]
            message /= (forward[prev] @ exp_transitions * message).sum(
                axis=1, keepdims=True
            )
            backward[prev] = message @ exp_transitions.T
            transition_grad += (
                forward[prev].T @ message * exp_transitions
                - targets[prev].T @ targets[curr]
            )

        residuals = (_normalise_rows(forward * backward) - targets).T.copy()
        feature_grad = np.zeros_like(self.weights)
        for offset_grad, type_ids in zip(feature_grad, sequences.windows, strict=True):
            type_grad = np.column_stack(
                list(
                    _sum_by_group(
                        type_ids % len(feature_ids), residuals, len(feature_ids)
                    )
                )
            )
            np.add.at(offset_grad, feature_ids, type_grad[:, None])
        return feature_grad, transition_grad

    def ids(self, sequences: PackedSequences) -> np.ndarray:
        """Return one row of feature IDs per token type, plus a final row for sequence padding."""
        ids_by_type = [
            [self.feature_ids.get(name, 0) for name in features]
            for features in sequences.features
        ]
        return np.array(
            [*ids_by_type, [1] * len(ids_by_type[0]) if ids_by_type else [1]]
        )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _sum_by_group(
    group_ids: np.ndarray, columns: np.ndarray, n_groups: int
) -> Iterator[np.ndarray]:
    return (np.bincount(group_ids, column, n_groups) for column in columns)
