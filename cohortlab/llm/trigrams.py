"""A trigram inverted index and the translation of regular expressions into Boolean queries on it (Cox, 2012).

A text can match ``api_?key`` only if it contains (api, pik, ike and key) or (api, pi_, i_k, _ke and key). The
index is partitioned by document, so even the most frequent trigram's posting list is bounded by the shard size.
Trigrams are case-insensitive for ASCII letters.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.relational import get_shuffle_partitions

DOCUMENTS_PER_SHARD = 4096
MAX_EXPANSIONS = 64
MAX_CLASS_SIZE = 8
INITIALS_PER_BRANCH = 5


@dataclass(frozen=True)
class TrigramQuery:
    """Matches texts that contain all ``trigrams`` and satisfy at least one subquery in each group of ``choices``."""

    trigrams: frozenset[str] = frozenset()
    choices: tuple[tuple[TrigramQuery, ...], ...] = ()

    @property
    def is_selective(self) -> bool:
        return bool(self.trigrams or self.choices)

    def __and__(self, other: TrigramQuery) -> TrigramQuery:
        return TrigramQuery(
            self.trigrams | other.trigrams, self.choices + other.choices
        )

    def vocabulary(self) -> frozenset[str]:
        return self.trigrams.union(
            *(subquery.vocabulary() for choice in self.choices for subquery in choice)
        )

    def matches(self, postings: Column) -> Column:
        """Return the matching document keys from a shard's trigram-to-postings map. The query must be selective."""
        empty_postings = F.array().cast("array<bigint>")
        trigram_matches = [
            F.coalesce(F.try_element_at(postings, F.lit(trigram)), empty_postings)
            for trigram in sorted(self.trigrams)
        ]
        choice_matches = [
            reduce(F.array_union, (subquery.matches(postings) for subquery in choice))
            for choice in self.choices
        ]
        return reduce(F.array_intersect, trigram_matches + choice_matches)


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a prefilter query satisfied by every text that matches ``pattern``.

    The pattern must have the same semantics in Java and Python.
    """
    parsed = syntax.parse(pattern, re.ASCII)
    if not parsed.getwidth()[0]:
        raise ValueError(f"The pattern {pattern!r} matches empty text.")
    return _build_sequence_query(parsed)


def document_key(doc_id: Column) -> Column:
    """Hash ``doc_id`` to the key stored in posting lists.

    Rows that share a key become candidates together; verification removes the false positives.
    """
    return F.xxhash64(doc_id.cast("bigint"))


def build_index(
    texts: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build the index (shard, trigram, postings) of ``texts`` (doc_id, text), limited to ``vocabulary`` if given.

    A full index supports any future pattern; an index limited to known patterns is much smaller.
    """
    trigram_regex = (
        "(?s:...)" if vocabulary is None else _build_trigram_regex(sorted(vocabulary))
    )
    trigrams = F.array_distinct(
        F.regexp_extract_all("text", F.lit(f"(?=({trigram_regex}))"), 1)
    )
    n_shards = max(
        math.ceil(texts.count() / DOCUMENTS_PER_SHARD),
        4 * get_shuffle_partitions(texts),
    )
    entries_df = texts.select(
        document_key(F.col("doc_id")).alias("key"), F.explode(trigrams).alias("trigram")
    )
    grouped = entries_df.groupBy(
        F.pmod("key", n_shards).alias("shard"), F.lower("trigram").alias("trigram")
    )
    return grouped.agg(F.collect_set("key").alias("postings"))


def search_index(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return (key, names) for each matching document and the queries it satisfies. All queries must be selective."""
    vocabulary = sorted(
        frozenset().union(*(query.vocabulary() for query in queries.values()))
    )
    postings = F.map_from_entries(
        F.collect_list(F.struct("trigram", "postings"))
    ).alias("postings")
    shards_df = (
        index.filter(F.col("trigram").isin(vocabulary)).groupBy("shard").agg(postings)
    )
    query_results = [
        F.struct(
            F.lit(name).alias("name"), query.matches(F.col("postings")).alias("keys")
        )
        for name, query in queries.items()
    ]
    hits_df = shards_df.select(F.inline(F.array(*query_results))).select(
        "name", F.explode("keys").alias("key")
    )
    return hits_df.groupBy("key").agg(F.collect_set("name").alias("names"))


def _build_trigram_regex(sorted_trigrams: list[str]) -> str:
    """Build a regex matching any of the trigrams.

    The regex is evaluated at every position, so cheap character-class lookaheads prune most branches first.
    """
    if not sorted_trigrams:
        return "(?!)"
    prefilter = "".join(map(_build_character_class, zip(*sorted_trigrams, strict=True)))
    branches = (
        f"(?={_build_character_class(initials)}){_build_trie_regex([trigram for trigram in sorted_trigrams if trigram[0] in initials])}"
        for initials in batched(
            sorted({trigram[0] for trigram in sorted_trigrams}), INITIALS_PER_BRANCH
        )
    )
    return f"(?i:(?={prefilter})(?:{'|'.join(branches)}))"


def _build_trie_regex(sorted_strings: list[str]) -> str:
    """Build a regex matching any of the equal-length strings, testing each common prefix only once."""
    if sorted_strings == [""]:
        return ""
    branches = (
        _escape_character(initial) + _build_trie_regex([text[1:] for text in group])
        for initial, group in groupby(sorted_strings, key=lambda text: text[0])
    )
    return f"(?:{'|'.join(branches)})"


def _build_character_class(characters: Iterable[str]) -> str:
    return f"[{''.join(map(_escape_character, sorted(set(characters))))}]"


def _escape_character(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"


def _build_sequence_query(nodes: Iterable[tuple]) -> TrigramQuery:
    """Build a query by expanding runs of nodes into literals. Nodes that cannot be expanded add their own subquery."""
    query, literals = TrigramQuery(), {""}
    for node in nodes:
        expansions = _expand_node(node)
        if expansions and len(literals) * len(expansions) <= MAX_EXPANSIONS:
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
        else:
            query &= _contains_any(literals) & (
                TrigramQuery() if expansions else _build_node_query(node)
            )
            literals = expansions or {""}
    return query & _contains_any(literals)


def _build_node_query(node: tuple) -> TrigramQuery:
    match node:
        case syntax.SUBPATTERN, (*_, subpattern):
            return _build_sequence_query(subpattern)
        case syntax.BRANCH, (_, branches):
            return _any_of([_build_sequence_query(branch) for branch in branches])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_repeats,
            _,
            subpattern,
        ) if min_repeats:
            return _build_sequence_query(list(subpattern) * min(min_repeats, 3))
    return TrigramQuery()


def _expand_node(node: tuple) -> set[str] | None:
    """Return all strings the node can match, lowercased, or None if it does not expand to a small ASCII set."""
    match node:
        case syntax.LITERAL, codepoint if codepoint < 128:
            return {chr(codepoint).lower()}
        case syntax.RANGE, (first, last) if last < 128:
            return {chr(codepoint).lower() for codepoint in range(first, last + 1)}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
        case syntax.IN, members:
            return _bounded_union(
                [_expand_node(member) for member in members], MAX_CLASS_SIZE
            )
        case syntax.SUBPATTERN, (*_, subpattern):
            return _expand_sequence(subpattern)
        case syntax.BRANCH, (_, branches):
            return _bounded_union(
                [_expand_sequence(branch) for branch in branches], MAX_EXPANSIONS
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (
            min_repeats,
            max_repeats,
            subpattern,
        ) if (
            max_repeats <= 3
        ):
            return _bounded_union(
                [
                    _expand_sequence(list(subpattern) * n)
                    for n in range(min_repeats, max_repeats + 1)
                ],
                MAX_EXPANSIONS,
            )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    literals = {""}
    for suffixes in map(_expand_node, nodes):
        if not suffixes or len(literals) * len(suffixes) > MAX_EXPANSIONS:
            return None
        literals = {prefix + suffix for prefix in literals for suffix in suffixes}
    return literals


def _bounded_union(expansions: list[set[str] | None], max_size: int) -> set[str] | None:
    return (
        literals
        if all(expansions) and len(literals := set().union(*expansions)) <= max_size
        else None
    )


def _contains_any(literals: set[str]) -> TrigramQuery:
    minimal_literals = [
        text
        for text in sorted(literals)
        if not any(other in text for other in literals - {text})
    ]
    return _any_of(
        [
            TrigramQuery(frozenset(text[i : i + 3] for i in range(len(text) - 2)))
            for text in minimal_literals
        ]
    )


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    if not all(query.is_selective for query in queries):
        return TrigramQuery()
    return queries[0] if len(queries) == 1 else TrigramQuery(choices=(tuple(queries),))
