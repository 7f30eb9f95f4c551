"""Parse raw labels into binary income classes and sanitize survey weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.functions.numbers import finite_or_null
from cohortlab.functions.text import strip

# Maps each income label, with dots removed, to its class.
INCOME_CLASSES = {"- 50000": 0, "50000+": 1}

DECISION_THRESHOLD = 0.5


def remove_dots(label: Column | str) -> Column:
    """Remove all dots from the label, then trim whitespace."""
    return strip(F.replace(label, F.lit(".")))


def parse_income_label(
    label: Column | str, label_to_class: Mapping[str, int] = INCOME_CLASSES
) -> Column:
    """Map a raw label to its class, or to null if it is not recognized."""
    lookup = F.create_map(
        *(F.lit(item) for pair in label_to_class.items() for item in pair)
    )
    return F.try_element_at(lookup, remove_dots(label))


def predict_class(probability: Column) -> Column:
    """Return 1 if the probability of high income exceeds ``DECISION_THRESHOLD``, otherwise 0."""
    return (probability > DECISION_THRESHOLD).cast("int")


def sanitize_weight(weight: Column) -> Column:
    """Replace null, negative and non-finite weights with 1. Zero weights are preserved."""
    return F.when(finite_or_null(weight) >= 0, weight).otherwise(1.0)
