import textwrap

from cohortlab.llm import queries
from cohortlab.llm.license_texts import ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from cohortlab.llm.licenses import scan_licenses
from cohortlab.runtime.bounded import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    write_documents,
)
from tests.support import collect_sorted_rows

LICENSE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def test_report_matches_sample_license_notices(spark, medium_dir, tmp_path):
    rows, expected = load_sample_rows(medium_dir), {}
    for doc_id, text, *_ in rows:
        declared_licenses = {
            LICENSE_NOTICES[line]
            for line in (text or "").split("\n")
            if line in LICENSE_NOTICES
        }
        expected[doc_id] = ",".join(
            sorted(declared_licenses - {ALL_RIGHTS_RESERVED} or declared_licenses)
        )
    assert set(expected.values()) >= set(LICENSE_NOTICES.values())
    report_df = queries.license_findings(spark, write_documents(tmp_path, rows))
    assert dict(report_df.select("doc_id", "licenses").collect()) == expected


def test_full_text_match_ignores_formatting_but_rejects_changed_terms(spark):
    # The copyright holders are fictional.
    mit = textwrap.fill(
        LICENSE_TEXTS["MIT"]
        .upper()
        .replace("SUBLICENSE", "sub-licence")
        .replace('"', "“"),
        40,
    )
    bsd = textwrap.indent(
        LICENSE_TEXTS["BSD-3-Clause"].replace("1.", "a)").replace("HOLDER", "OWNER"),
        " * ",
    )
    two_notices = f"{generate_text(1, 50_000)}\n\n{LICENSE_TEXTS['GPL-2.0']}\n\n// SPDX-License-Identifier: MIT"
    cases = [
        (
            f"The MIT Licence\r\n\r\nCopyright (c) 2031 Ann Example\r\n{mit}",
            ["MIT"],
            "permissive",
            True,
        ),
        (
            f" * © 2030 Example & Co. All rights reserved.\n{bsd}",
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        (mit.replace("WITHOUT", "WITH"), [], None, False),
        (two_notices, ["GPL-2.0", "MIT"], "copyleft", False),
        (
            "All rights reserved.\nSome words.\nreleased under GPLv3",
            ["GPL-3.0"],
            "copyleft",
            False,
        ),
        ("It was never released under the MIT License.", [], None, False),
        *((text, [], None, False) for text in EDGE_CASE_TEXTS),
    ]
    actual = scan_licenses(
        documents(spark, [(i, case[0]) for i, case in enumerate(cases)])
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (i, *case[1:]) for i, case in enumerate(cases)
    ]


def test_matches_license_with_custom_holder_or_in_file_header(spark):
    # The copyright holders are fictional.
    custom_bsd = LICENSE_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Example, Inc."
    )
    custom_bsd = custom_bsd.replace(
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "THE REGENTS"
    ).replace("\n3.", "\n\n3.")
    header = textwrap.indent(
        f"Copyright Example Foundation\n{LICENSE_TEXTS['MIT']}", "# ", lambda line: True
    )
    changed_terms = custom_bsd.replace("Neither the name", "The name").replace(
        " nor ", " and "
    )
    cases = [
        (
            f"Copyright 2030 Example, Inc.\nAll rights reserved.\n\n{custom_bsd}",
            ["BSD-3-Clause"],
            True,
        ),
        (custom_bsd.replace("\n", "\n\n"), ["BSD-3-Clause"], True),
        (
            f"{generate_text(1, 30)}\n\n{header}\n\n{generate_text(2, 300)}",
            ["MIT"],
            False,
        ),
        (f"{header}\n\n{custom_bsd}", ["BSD-3-Clause", "MIT"], False),
        (changed_terms, [], False),
    ]
    result_df = scan_licenses(
        documents(spark, [(i, case[0]) for i, case in enumerate(cases)])
    ).drop("category")
    assert sorted(collect_sorted_rows(result_df)) == [
        (i, *case[1:]) for i, case in enumerate(cases)
    ]


def test_custom_catalog_handles_ties_nulls_and_duplicates(spark):
    entries = [("A", "permissive", "Use it."), ("B", "house", "USE IT")]
    entries += [("C", None, ""), (None, None, "x"), ("D", None, None)]
    catalog_df = create_local_dataframe(
        spark, entries * 2, "license string, category string, text string"
    )
    result_df = scan_licenses(
        documents(spark, [(1, "use it!"), (1, "use it!"), (1, "x"), (None, "")]),
        catalog_df,
    )
    expected = [
        (1, ["A", "B"], "house", True),
        (1, [], None, False),
        (None, [], None, False),
    ]
    assert sorted(collect_sorted_rows(result_df), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
