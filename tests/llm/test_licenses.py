import textwrap

from caseloom.llm import queries
from caseloom.llm.license_texts import FULL_TEXTS, HEADERS
from caseloom.llm.licenses import scan_licenses
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose
from tests.support import assert_rows, get_physical_plan, records


def comment_out(text, prefix):
    return textwrap.indent(text.strip(), prefix, lambda line: True)


def test_matches_normalized_license_texts_but_not_modified_terms(spark):
    # The copyright holders are fictional.
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    bsd_variant = (
        bsd.replace("\n1.", "\n*").replace("\n2.", "\n(b)").replace("HOLDER", "OWNER")
    )
    cases = [
        *((text, [name], True) for name, text in FULL_TEXTS.items()),
        (
            "The MIT License (MIT)\n\nCopyright (c) 2019 Example Ltd\n"
            + textwrap.fill(mit, 41),
            ["MIT"],
            True,
        ),
        (
            comment_out(
                mit.upper().replace("SUBLICENSE", "sub-licence"), " * "
            ).replace("\n", "\r\n"),
            ["MIT"],
            True,
        ),
        (
            "© 2001 A. Person\nAll rights reserved.\n"
            + bsd_variant.replace('"AS IS"', "“AS IS”"),
            ["BSD-3-Clause"],
            True,
        ),
        (mit.replace("free of charge", "for a fee"), [], False),
        (mit + "\nThe Software shall be used for good.", [], False),
        (
            comment_out("Copyright 2020 Example" + HEADERS["Apache-2.0"], "# ")
            + "\n#\nimport os",
            ["Apache-2.0"],
            False,
        ),
        (
            "Intro\nLicenced under CC-BY-SA 4.0\n// SPDX-License-Identifier: MIT",
            ["CC-BY-SA-4.0", "MIT"],
            False,
        ),
        (
            generate_prose(1, 30_000) + "\nReleased under the MIT License." * 2,
            ["MIT"],
            False,
        ),
        ("It was never released under the MIT License.", [], False),
    ]
    rows = [
        *make_edge_case_rows(),
        *((doc_id, case[0]) for doc_id, case in enumerate(cases, start=10)),
    ]
    expected = [(doc_id, [], False) for doc_id, _ in make_edge_case_rows()]
    expected += [(doc_id, *case[1:]) for doc_id, case in enumerate(cases, start=10)]
    assert_rows(scan_licenses(make_corpus(spark, rows, clashing=True)), expected)


def test_custom_license_texts_with_nulls_ties_and_duplicates(spark):
    license_texts = [
        ("B", "Use freely."),
        ("A", "use, freely"),
        ("A", "USE FREELY"),
        ("C", None),
        ("D", "!"),
        (None, "x"),
    ]
    docs = make_corpus(spark, [(1, "Use freely"), (1, "Use freely"), (2, ""), (3, "x")])
    result = scan_licenses(
        docs, spark.createDataFrame(license_texts, ["license", "text"])
    )
    assert_rows(
        result,
        [(1, ["A", "B"], True), (1, ["A", "B"], True), (2, [], False), (3, [], False)],
    )


def test_empty_table(spark):
    assert_rows(scan_licenses(make_corpus(spark, [])), [])


def test_query_detects_license_notices_without_python_udfs(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-AllRightsReserved",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc["doc_id"],
            [name for line, name in notices.items() if line in doc["text"].split("\n")],
            False,
        )
        for doc in records(sample_dir, "documents")
    ]
    result = queries.license_scan(spark, sample_dir)
    assert any(licenses for _, licenses, _ in expected)
    assert_rows(result, expected)
    plan = get_physical_plan(result)
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
