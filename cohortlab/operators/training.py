"""Training data containers and the learner and classifier protocols."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame

from cohortlab.functions.codes import VectorLayout

KEY = "_example_key"
PROBABILITY = "probability"


class TrainingDataCache(ExitStack):
    """Training data representations shared by concurrent learners. Each is built once and released on exit."""

    def __init__(self) -> None:
        super().__init__()
        self._made, self._lock = {}, threading.Lock()

    def get(self, key: Hashable, factory: Callable[[], AbstractContextManager]) -> Any:
        with self._lock:
            if key not in self._made:
                self._made[key] = self.enter_context(factory())
            return self._made[key]


@dataclass(frozen=True)
class Examples:
    """A cached DataFrame of ``rows`` records: a unique ``KEY``, encoded features, ``income_label`` and ``weight``."""

    frame: DataFrame
    rows: int
    layout: VectorLayout
    shared: TrainingDataCache | None = None

    def in_form(
        self, factory: Callable[..., AbstractContextManager], *args: Hashable
    ) -> AbstractContextManager:
        """Return the context manager ``factory(self, *args)``, entered only once for learners sharing a cache."""
        if self.shared is None:
            return factory(self, *args)
        return nullcontext(
            self.shared.get((factory, self.frame, args), lambda: factory(self, *args))
        )


class Classifier(Protocol):
    """A fitted model over feature vectors."""

    @property
    def importances(self) -> Sequence[float] | None:
        """Each feature's share of the impurity reduction, or ``None`` for models that are not tree-based."""

    def score(self, encoded_df: DataFrame, layout: VectorLayout) -> DataFrame:
        """Add the ``probability`` of class 1 to encoded records."""

    def save(self, path: str) -> dict:
        """Write any large model artifacts under ``path`` and return the parameters that ``load`` needs."""


class Learner(Protocol):
    """An estimator and its hyperparameters. If ``balanced`` is set, both classes get the same total weight."""

    name: str
    balanced: bool

    def fit(self, training_set: Examples) -> Classifier:
        """Fit a classifier on the weighted training set."""
