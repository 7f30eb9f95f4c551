"""Predefined queries and jobs over a directory of tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Those that
write results also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A module's companion ``<module>_sql.py`` holds the DuckDB reference SQL used to test its exact results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortlab.queries import (
    evaluation,
    features,
    profiling,
    sampling,
    segmentation,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (profiling, sampling, features, evaluation, segmentation, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
