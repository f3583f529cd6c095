"""Test license detection by canonical digest. All copyright holders are fictional."""

from __future__ import annotations

import textwrap
from importlib.resources import files

from tablewash.frames import create_local_dataframe
from tablewash.llm import queries
from tablewash.llm.license_texts import ALL_RIGHTS_RESERVED, STANDARD_TEXTS
from tablewash.llm.licenses import scan_licenses
from tablewash.queries.tables import load_table
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    collect_records,
    collect_rows,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents
from tests.llm.digests import sha256

MIT = STANDARD_TEXTS["MIT"]
BSD = STANDARD_TEXTS["BSD-3-Clause"]


def test_matching_ignores_formatting_and_spelling_but_not_changed_terms(spark):
    commented = "\r\n".join(
        f" * {line}"
        for line in textwrap.wrap(MIT.replace("sublicense", "sub-licence"), 31)
    )
    bulleted = (
        BSD.replace("\n1.", "\n *")
        .replace("\n2.", "\n (b)")
        .replace("HOLDER OR", "OWNER OR")
    )
    cases = {
        f"The MIT Licence\n\nCopyright (c) 2031 Nobody Ltd\n\n{MIT.upper()}": (
            ["MIT"],
            True,
        ),
        f"/* © Nobody\r\n{commented} */": (["MIT"], True),
        f"Copyright 2031 Nobody\n{bulleted.replace(' and ', ' & ')}": (
            ["BSD-3-Clause"],
            True,
        ),
        f"Some code.\n\n{MIT}\n\nMore code.\nSPDX-License-Identifier: 0BSD": (
            ["0BSD", "MIT"],
            False,
        ),
        "A poem.\n(c) 2031 Nobody. All Rights Reserved.": (
            [ALL_RIGHTS_RESERVED],
            False,
        ),
        MIT.replace("free of charge", "for a fee"): ([], False),
        "It is not released under the MIT License.": ([], False),
    }
    result_df = scan_licenses(make_documents(spark, cases)).drop("digest")
    assert_rows_equal(
        result_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_detects_long_licenses_from_full_text(spark):
    names = [
        "Apache-2.0",
        "GPL-2.0-only",
        "GPL-3.0-only",
        "LGPL-3.0-only",
        "MPL-2.0",
        "Unlicense",
        "CC0-1.0",
    ]
    names += ["CC-BY-3.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0"]
    texts = {
        name: (files("tablewash.llm") / "full_licenses" / f"{name}.txt").read_text(
            "utf-8"
        )
        for name in names
    }
    apache = texts["Apache-2.0"]
    cases = {text: ([name], True) for name, text in texts.items()} | {
        apache.replace("[yyyy] [name of copyright owner]", "2031 Nobody"): (
            ["Apache-2.0"],
            True,
        ),
        apache.partition("APPENDIX")[0]: (["Apache-2.0"], True),
        texts["Unlicense"].replace("for any purpose", "for a fee"): ([], False),
    }
    result_df = scan_licenses(make_documents(spark, cases)).drop("digest")
    assert_rows_equal(
        result_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_query_detects_every_notice_without_python_udfs(spark, data_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc_id,
            ",".join(
                name for notice, name in notices.items() if notice in text.split("\n")
            ),
        )
        for doc_id, text in collect_rows(
            load_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    ]
    result_df = queries.document_licenses(spark, data_dir)
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert_rows_equal(result_df.select("doc_id", "licenses"), expected)
    assert any(names for _, names in expected)


def test_handles_edge_case_documents_with_custom_catalogue(
    spark, any_size, odd_docs, no_docs
):
    catalogue_rows = [
        ("A", "one ID!"),
        ("B", "One id"),
        ("C", None),
        ("D", " - "),
        (None, "largest id"),
    ]
    catalogue_df = create_local_dataframe(
        spark, catalogue_rows, "license_id string, text string"
    )
    records = collect_records(scan_licenses(odd_docs, catalogue_df))
    assert len(records) == len(set(EDGE_CASE_ROWS))
    assert [(row["digest"], row["licenses"]) for row in records if row["licenses"]] == [
        (sha256(b"oneid"), ["A", "B"])
    ]
    assert sum(row["digest"] == sha256(b"") for row in records) == 4
    assert collect_rows(scan_licenses(no_docs, catalogue_df)) == []
