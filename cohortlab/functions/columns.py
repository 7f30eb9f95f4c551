"""Column references and literals that are safe for arbitrary characters."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def field(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.expr(quoted(name))


def sql_string_literal(text: str) -> str:
    """Return ``text`` as a SQL literal, hex-encoded so that it needs no escaping under any Spark configuration."""
    return f"string(X'{text.encode().hex()}')"


def array_literal(values: Sequence[Any], element_type: str) -> Column:
    """Build an array literal of any length in one JVM call. It is constant-folded at planning time."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def map_literal(entries: Mapping[Any, Any], key_type: str, value_type: str) -> Column:
    """Build a map literal using ``array_literal``. Spark map lookups are linear scans, so keep the map small."""
    keys = array_literal(list(entries), key_type)
    values = array_literal(list(entries.values()), value_type)
    return F.map_from_arrays(keys, values)
