import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.llm import pii, queries
from cohortlab.llm.crf import CONTEXT_OFFSETS, PackedSequences, Crf
from cohortlab.llm.pii_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from cohortlab.runtime.bounded import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    write_documents,
)

# All names, addresses and numbers in this file are fake test data.
FRAGMENTS = [
    *"a@.-+ _(0é",
    "1.2",
    "256",
    "a@b.c",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+123456",
]


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(map(int, str(int(digit) << i % 2)))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.PiiTagger.train(generate_synthetic_examples(spark))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14))
def test_linear_time_patterns_match_reference_patterns(fragments):
    assert pii.pattern_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def test_report_includes_pattern_spans_and_does_not_flag_clean_documents(
    spark, medium_dir, tmp_path
):
    rows = load_sample_rows(medium_dir)
    report_df = queries.personal_data_findings(spark, write_documents(tmp_path, rows))
    findings_by_id = {row.doc_id: row for row in report_df.collect()}
    assert len(findings_by_id) == len(rows)
    for doc_id, text, *_ in rows:
        row, spans = findings_by_id[doc_id], find_reference_spans(text or "")
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in pii.PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in formatted_spans
        ] == formatted_spans
        assert bool(row.spans) == bool(spans or re.search(r"\b[0-9]{16}\b", text or ""))


def test_tagger_finds_spans_in_held_out_examples(spark, tagger):
    held_out = generate_synthetic_examples(spark, 600, seed=7).toArrow()
    predicted = {
        (i, *span)
        for i, spans in enumerate(tagger.tag(held_out["text"].combine_chunks()))
        for span in spans
    }
    expected = {
        (i, *span.values())
        for i, spans in enumerate(held_out["spans"].to_pylist())
        for span in spans
    }
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_redaction_handles_handwritten_and_edge_case_texts(spark, tagger):
    long_text = generate_text(1, 30_000).replace("\n", " ")
    clean_texts = [
        "In 1999 the New York office sold 1,200 units of version 2.1.",
        "a" * 200_000 + " @",
    ]
    cases = [
        (
            "😀 Ask Dr. Émile Varga, or write to emile@example.org.",
            "😀 Ask Dr. [NAME], or write to [EMAIL].",
        ),
        (
            "She lives at 41 Quince Street and\nanswers on (555) 010-4477.",
            "She lives at [ADDRESS] and\nanswers on [PHONE].",
        ),
        (
            "His number 078-05-1120 was sent from 10.0.0.7",
            "His number [NATIONAL_ID] was sent from [IP]",
        ),
        (f"{long_text} 555-010-4477", f"{long_text} [PHONE]"),
        *((text, text) for text in clean_texts),
        *((text, text or "") for text in EDGE_CASE_TEXTS),
    ]
    docs_df = documents(
        spark, [(doc_id, text) for text, _ in cases for doc_id in (1, 1, None)]
    )
    assert sorted(
        row.text for row in pii.find_pii(docs_df, tagger).collect()
    ) == sorted([text for _, text in cases] * 3)


def test_handles_empty_input_and_training_data(spark, tagger):
    assert pii.find_pii(documents(spark, []), tagger).isEmpty()
    for rows in (
        [],
        [
            (None, None),
            ("x", None),
            ("y", [None, {"kind": None, "start": 0, "end": 1}]),
        ],
    ):
        untrained_tagger = pii.PiiTagger.train(
            create_local_dataframe(spark, rows, EXAMPLE_SCHEMA)
        )
        assert (
            pii.find_pii(documents(spark, [(1, "Dr. Varga a@b.c")]), untrained_tagger)
            .first()
            .text
            == "Dr. Varga [EMAIL]"
        )


def test_crf_decoding_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 5, 3])
    sequences = PackedSequences.of(
        [("a",), ("b",), ("c",)], rng.integers(0, 3, lengths.sum()), lengths
    )
    crf = Crf(
        {"a": 2, "b": 3},
        rng.normal(size=(len(CONTEXT_OFFSETS), 4, 3)),
        2 * rng.normal(size=(3, 3)),
    )
    expected_labels = []
    expected_transitions = np.zeros((3, 3))
    for emissions in np.split(
        crf.emissions(sequences)[np.argsort(sequences.tokens)], np.cumsum(lengths)[:-1]
    ):
        paths = np.array(list(product(range(3), repeat=len(emissions))))
        path_scores = emissions[np.arange(len(emissions)), paths].sum(
            1
        ) + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        expected_labels += paths[path_scores.argmax()].tolist()
        np.add.at(
            expected_transitions,
            (paths[:, :-1], paths[:, 1:]),
            (np.exp(path_scores) / np.exp(path_scores).sum())[:, None],
        )
    assert crf.decode(sequences).tolist() == expected_labels
    _, transition_gradients = crf.gradients(
        sequences, crf.ids(sequences), np.zeros((lengths.sum(), 3))
    )
    assert transition_gradients == pytest.approx(expected_transitions, abs=1e-4)
