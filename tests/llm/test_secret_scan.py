import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.llm import queries, secret_scan, trigrams
from cohortlab.llm.secret_scan import SecretRule
from cohortlab.llm.tables import select_texts
from tests.llm.support import (
    documents,
    preserves_extra_columns,
    load_sample_rows,
    write_documents,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

# All credentials in this file are fake test data.
HEX_SECRET = "0123456789abcdef01234567"
ACCESS_KEY = "AKIA" + "X" * 16
EDGE_CASE_TEXTS = [
    f'😀é PassWord\' = "abcdef" and API_KEY:{HEX_SECRET}, {ACCESS_KEY}',
    "token=token: abcdefg apikey=short ſecret=abcdefg toKen=abcdef",
    f"{ACCESS_KEY[:-1]} {HEX_SECRET[:-1]} {HEX_SECRET.upper()} {HEX_SECRET}{HEX_SECRET}\n{ACCESS_KEY}{ACCESS_KEY}",
    f"secret={ACCESS_KEY}",
    "passwd=abcdef " * 3000,
]
SECRET_SAMPLES = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP==\n-----END RSA PRIVATE KEY-----",
    "github_token": "ghp_" + "X" * 36,
    "slack_token": "xoxb-" + "X" * 12,
    "stripe_key": "sk_live_" + "X" * 16,
    "google_key": "AIza" + "X" * 35,
    "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "url_login": "://user:madeup@",
}
BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def run_full_scan(doc_id, text):
    findings = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in findings)
    counts = [
        sum(span[1] == rule_index for span in findings) for rule_index in range(3)
    ]
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def matches_trigram_query(query, text):
    choices_match = all(
        any(matches_trigram_query(option, text) for option in choice)
        for choice in query.choices
    )
    return choices_match and all(trigram in text.lower() for trigram in query.trigrams)


def test_report_matches_full_scan(spark, medium_dir, tmp_path):
    rows = load_sample_rows(medium_dir) + [
        (-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    report_df = queries.secret_findings(spark, write_documents(tmp_path, rows))
    assert_same_rows(
        collect_sorted_rows(report_df), [run_full_scan(*row[:2]) for row in rows]
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))


def test_redaction_preserves_rows_and_columns(spark):
    cases = [
        (f"é😀 {text} end", f"é😀 [{kind.upper()}] end")
        for kind, text in SECRET_SAMPLES.items()
    ]
    cases += [
        (
            f"token={HEX_SECRET} x {ACCESS_KEY}{HEX_SECRET[10:]}{HEX_SECRET}",
            "[ASSIGN] x [ACCESS][HEX]",
        )
    ]
    cases += [(None, None), ("", ""), ("a token", "a token")]
    docs_df = documents(
        spark, [(doc_id, text) for text, _ in cases for doc_id in (1, 1, None)]
    )
    result_df = secret_scan.redact_secrets(docs_df)
    expected = [(doc_id, text) for _, text in cases for doc_id in (1, 1, None)]
    assert_same_rows(collect_sorted_rows(result_df.select("doc_id", "text")), expected)
    assert preserves_extra_columns(result_df, docs_df)


def test_full_index_prunes_candidates_for_custom_pattern(spark):
    docs_df = documents(
        spark,
        [
            (1, "my PIN-code 1234"),
            (2, "a pin and a code"),
            (3, "pincode lost"),
            (4, "pin"),
        ],
    )
    index_df = trigrams.build_index(select_texts(docs_df))
    rule = SecretRule("pin", r"(?i)pin-?code \d+")
    assert (
        trigrams.search_index(
            index_df, {"pin": trigrams.build_trigram_query(rule.pattern)}
        ).count()
        == 2
    )
    findings = secret_scan.find_secrets(docs_df, [rule], index_df).collect()
    assert {row.doc_id: row.spans for row in findings} == {
        1: [("pin", 3, 16)],
        2: [],
        3: [],
        4: [],
    }


def test_partial_index_matches_filtered_full_index(spark):
    texts_df = select_texts(
        documents(
            spark,
            enumerate([*EDGE_CASE_TEXTS, *SECRET_SAMPLES.values(), "aaaa ]^- 😀é x"]),
        )
    )
    selected_trigrams = {
        trigram
        for rule in secret_scan.RULES
        for trigram in trigrams.build_trigram_query(rule.pattern).vocabulary()
    }
    selected_trigrams |= {"aaa", "]^-", "😀é "}

    def collect_postings(vocabulary):
        return {
            (row.trigram, key)
            for row in trigrams.build_index(texts_df, vocabulary).collect()
            for key in row.postings
        }

    assert collect_postings(selected_trigrams) == {
        (trigram, key)
        for trigram, key in collect_postings(None)
        if trigram in selected_trigrams
    }
    assert not collect_postings([])


def test_empty_input_returns_no_rows(spark):
    assert secret_scan.find_secrets(documents(spark, [])).isEmpty()


def test_only_patterns_with_required_trigrams_use_index():
    assert trigrams.build_trigram_query("AKIA[A-Z0-9]+") == trigrams.TrigramQuery(
        frozenset({"aki", "kia"})
    )
    full_scan_kinds = [
        rule.kind
        for rule in secret_scan.RULES
        if not trigrams.build_trigram_query(rule.pattern).is_selective
    ]
    assert full_scan_kinds == ["hex"]
    assert not any(
        trigrams.build_trigram_query(pattern).is_selective
        for pattern in ("abc|de", "(abc)?d", "a.c", "äöü")
    )
    with pytest.raises(ValueError, match="empty"):
        trigrams.build_trigram_query("(abc)*")


@pytest.mark.parametrize(
    "pattern",
    [
        r"ab(c|d+e)f{2,}gh",
        r"(abc){1,2}[^a]de[fg]\b",
        r"x[a-c]y?z(?=w)w",
        BASE_RULES[0][1],
    ],
)
@settings(deadline=None, database=None, max_examples=40)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, alphabet=st.characters(codec="ascii")))
    assert matches_trigram_query(trigrams.build_trigram_query(pattern), text)
