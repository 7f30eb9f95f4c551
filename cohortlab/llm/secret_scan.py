"""Detect and redact credentials, using a trigram index to select the rules to run against each text.

Rules whose pattern requires specific trigrams are verified only on candidates from the index; the others scan
every text. Indexing, search and verification all use built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.expressions import bind, redact_spans, prefix_scan
from cohortlab.llm.joins import broadcast_if_small
from cohortlab.llm.tables import checkpoint_to_parquet, select_texts
from cohortlab.llm.trigrams import (
    build_index,
    document_key,
    build_trigram_query,
    search_index,
)


@dataclass(frozen=True)
class SecretRule:
    """A rule for the leftmost non-overlapping ``pattern`` matches whose ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]{1,100}:[^\s:/@]{3,100}@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return doc_id and the detected secret ``spans`` (kind, start, end) for each row of ``docs`` (doc_id, text).

    Offsets are in code points, end exclusive. Spans are sorted by start, then by rule order; spans from different
    rules may overlap. Pass ``index`` to reuse a stored index from ``trigrams.build_index``. Null and empty texts
    have no spans. Duplicate rows and rows with a null id are each reported. Empty input produces empty output.
    Texts are never truncated; other columns are ignored.
    """
    return _with_spans(docs, rules, index).select(
        F.col("row.doc_id").cast("bigint").alias("doc_id"), "spans"
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Replace each secret with ``[KIND]``, preserving all rows and columns of ``docs``. Null text stays null."""
    redacted = bind(
        F.col("spans"),
        lambda spans: redact_spans(F.col("row.text").cast("string"), spans),
    )
    return _with_spans(docs, rules, index).select(
        F.inline(F.array(F.col("row").withField("text", redacted)))
    )


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each input row as a ``row`` struct along with its detected ``spans``."""
    if len({rule.kind for rule in rules}) != len(rules) or not rules:
        raise ValueError("Give one or more rules, each of a kind of its own.")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)).is_selective
    }
    keyed_docs = docs.select(
        F.struct("*").alias("row"), document_key(F.col("doc_id")).alias("key")
    )
    if queries:
        if index is None:
            index = build_index(
                select_texts(docs),
                {
                    trigram
                    for query in queries.values()
                    for trigram in query.vocabulary()
                },
            )
        keyed_docs = keyed_docs.join(
            broadcast_if_small(
                checkpoint_to_parquet(search_index(index, queries), "secret-candidates")
            ),
            "key",
            "left",
        )

    text = F.col("row.text").cast("string")
    rule_spans = []
    for rule_index, rule in enumerate(rules):
        is_candidate = (
            F.array_contains("names", rule.kind).eqNullSafe(True)
            if rule.kind in queries
            else F.lit(True)
        )
        rule_spans.append(
            F.when(
                is_candidate & text.rlike(rule.pattern),
                _find_verified_spans(text, rule, rule_index),
            )
        )
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans))))
    return keyed_docs.select(
        "row", F.transform(sorted_spans, lambda entry: entry.span).alias("spans")
    )


def _find_verified_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Compute match spans from a prefix sum of match and gap lengths, since Spark does not report match offsets."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def to_sortable_span(match: Column) -> Column:
        start = (match.end - match.length).alias("start")
        span = F.struct(F.lit(rule.kind).alias("kind"), start, match.end.alias("end"))
        return F.struct(start, F.lit(rule_index).alias("order"), span.alias("span"))

    match_lengths, group_lengths = (
        get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), group))
        for group in (0, rule.group)
    )
    deltas = F.zip_with(
        get_lengths(F.split(text, rule.pattern)),
        match_lengths,
        lambda gap, length: gap + length,
    )
    ends = prefix_scan(deltas, lambda current, previous: current + previous)
    matches = F.arrays_zip(
        ends.alias("end"), match_lengths.alias("length"), group_lengths.alias("value")
    )
    return F.transform(
        F.filter(matches, lambda match: match.value >= rule.min_length),
        to_sortable_span,
    )
