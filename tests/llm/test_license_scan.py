import textwrap

import pyarrow as pa
import pyarrow.parquet as pq

from duebook.llm import license_scan, queries
from duebook.llm.license_texts import LICENSES, ALL_RIGHTS_RESERVED
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, prose, table

MIT, BSD, APACHE = (LICENSES[name][2] for name in ("MIT", "BSD-3-Clause", "Apache-2.0"))


def test_matches_license_variants_but_not_modified_terms(spark):
    # The copyright holders are fictional.
    mit_variant = textwrap.fill(
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "), 37
    ).upper()
    bsd_variant = (
        BSD.replace("1.", " *")
        .replace("2.", " *")
        .replace("3.", " *")
        .replace("HOLDER OR", "OWNER OR")
    )
    apache_header = textwrap.indent(
        f"Copyright 2020 Ann Example\n\n{APACHE}", "# ", lambda line: True
    )
    no_match = ([], None, False)
    expected = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2021 Ann Example\r\n\r\n{mit_variant}": (
            ["MIT"],
            "permissive",
            True,
        ),
        f"© 1999-2004, Example Ltd.\n{bsd_variant}": (
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        f"Copyright 2001 Example Ltd.\nAll rights reserved.\n\n{BSD}": (
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        f"{apache_header}\n\nimport os\n": (["Apache-2.0"], "permissive", False),
        f"{prose(1, 30_000)}\n// SPDX-License-Identifier: MIT\nLICENSED!! UNDER | CC BY-NC 4.0": (
            ["CC-BY-NC-4.0", "MIT"],
            "non-commercial",
            False,
        ),
        f"{prose(2)}\nCopyright © 2024 Example Ltd. All rights reserved.": (
            [ALL_RIGHTS_RESERVED],
            "proprietary",
            False,
        ),
        MIT.replace("free of charge", "for a fee"): no_match,
        "This is not released under the MIT License.": no_match,
        "Copyright 2020 Ann Example": no_match,
        **dict.fromkeys(EDGE_CASE_TEXTS, no_match),
    }
    results = collect_by_id(license_scan.scan(documents(spark, list(expected))))
    assert [results[doc_id][1:] for doc_id in sorted(results)] == list(
        expected.values()
    )


def test_custom_catalogue_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(license_scan, "MAX_BROADCAST_DIGESTS", 0)
    entries = [
        ("A", "permissive", "Do as you like."),
        ("B", "copyleft", "do AS you like"),
        ("C", None, None),
    ]
    catalogue = table(
        spark, dict.fromkeys(("license", "terms", "text"), pa.string()), entries * 2
    )
    results = license_scan.scan(
        documents(spark, ["Do as\nyou like!", ""], ids=[None, None]), catalogue
    ).collect()
    assert sorted(row[1:] for row in results) == [
        ([], None, False),
        (["A", "B"], "copyleft", True),
    ]


def test_detects_license_notices_in_sample_corpus(spark, sample_book):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    results = collect_by_id(queries.document_licenses(spark, sample_book))
    for doc in pq.read_table(f"{sample_book}/documents.parquet").to_pylist():
        expected = {
            license_by_notice[line]
            for line in doc["text"].split("\n")
            if line in license_by_notice
        }
        assert set(results[doc["doc_id"]].licenses) == expected
