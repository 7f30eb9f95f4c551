"""Column expressions over texts and arrays that run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of an array of non-negative integers, by doubling: n log n steps, not n squared."""

    def double(partial: Column, step: Column) -> Column:
        reach = F.pow(2, step).cast("int")
        return F.transform(
            partial,
            lambda value, at: combine(
                value, F.coalesce(F.get(partial, at - reach), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")), array, double
        )

    return bind(values.cast("array<int>"), scan)


def format_spans(spans: Column) -> Column:
    """An array of spans as the text ``kind:start:end,kind:start:end,...``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """``text`` with ``[KIND]`` in place of each span, counted in code points. Overlapping spans share one mark."""

    def rebuild(parts: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(parts.letters, start + 1, end - start), "")

        def up_to(span: Column, at: Column) -> Column:
            covered = F.coalesce(F.get(parts.reach, at - 1), F.lit(0))
            mark = F.format_string("[%s]", F.upper(span.kind))
            return F.when(
                span.start >= covered, F.concat(between(covered, span.start), mark)
            )

        rest = between(F.array_max(parts.reach), F.size(parts.letters))
        return F.concat(F.array_join(F.transform(parts.ordered, up_to), ""), rest)

    ordered = F.sort_array(
        F.transform(spans, lambda span: F.struct(span.start, span.end, span.kind))
    )
    ordered = ordered.cast("array<struct<start:int,end:int,kind:string>>")
    reach = prefix_scan(ordered.end, F.greatest)
    parts = F.struct(
        F.split(text, "").alias("letters"),
        ordered.alias("ordered"),
        reach.alias("reach"),
    )
    return F.when(F.size(spans) > 0, bind(parts, rebuild)).otherwise(text)
