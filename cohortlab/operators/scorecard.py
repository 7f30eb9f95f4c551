"""A manually specified linear income model, evaluated as one expression so it needs no join and supports streaming."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import map_literal, quoted
from cohortlab.functions.numbers import logistic
from cohortlab.functions.text import strip
from cohortlab.operators.numeric import measured
from cohortlab.runtime.bounded import collect_at_most
from cohortlab.schema import SURVEY_ROLES, FeatureRoles

MAX_TERMS = 100_000


class NumericTerm(NamedTuple):
    """The combined terms of a numeric feature: its coefficient, and its contribution when the value is missing."""

    per_unit: float = 0.0
    if_missing: float = 0.0


@dataclass(frozen=True)
class Scorecard:
    """Coefficients for the log-odds of high income, with duplicate terms summed."""

    intercept: float
    numeric: Mapping[str, NumericTerm]
    categorical: Mapping[str, Mapping[str, float]]

    @classmethod
    def from_table(
        cls, terms_df: DataFrame, roles: FeatureRoles = SURVEY_ROLES
    ) -> Scorecard:
        """Build a scorecard from ``terms_df``, skipping terms with an unknown kind or field, or a non-finite value."""
        intercept = 0.0
        numeric: dict[str, NumericTerm] = defaultdict(NumericTerm)
        categorical: dict[str, dict[str, float]] = defaultdict(
            lambda: defaultdict(float)
        )
        for term in sorted(
            collect_at_most(terms_df, MAX_TERMS, "scorecard terms"),
            key=lambda term: term.term_id,
        ):
            coefficient = term.coefficient
            fill_value = term.fill_value or 0.0
            if not (math.isfinite(coefficient) and math.isfinite(fill_value)):
                continue
            if term.term_kind == "intercept":
                intercept += coefficient
            elif term.term_kind == "numeric" and term.field_name in roles.numeric:
                per_unit, if_missing = numeric[term.field_name]
                numeric[term.field_name] = NumericTerm(
                    per_unit + coefficient, if_missing + coefficient * fill_value
                )
            elif (
                term.term_kind == "category"
                and term.field_name in roles.categorical
                and term.category is not None
            ):
                categorical[term.field_name][term.category] += coefficient
        return cls(
            intercept,
            dict(numeric),
            {name: dict(coefficients) for name, coefficients in categorical.items()},
        )

    def log_odds(self) -> Column:
        numeric_terms = [
            F.ifnull(measured(name) * term.per_unit, F.lit(term.if_missing))
            for name, term in self.numeric.items()
        ]
        categorical_terms = [
            F.zeroifnull(
                F.try_element_at(
                    map_literal(coefficients, "string", "double"), strip(quoted(name))
                )
            )
            for name, coefficients in self.categorical.items()
        ]
        return sum([*numeric_terms, *categorical_terms], F.lit(self.intercept))

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns with ``log_odds``, ``probability`` and the ``predicted`` class."""
        log_odds = F.col("log_odds")
        return df.select(*keep, self.log_odds().alias("log_odds")).withColumns(
            {"probability": logistic(log_odds), "predicted": (log_odds > 0).cast("int")}
        )
