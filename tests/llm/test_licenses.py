"""The copyright holders and the in-house license in this file are synthetic test data."""

from __future__ import annotations

import textwrap
from pathlib import Path

import pytest

from starkeep.llm.known_licenses import (
    ALL_RIGHTS_RESERVED,
    FULL_TEXTS,
    LONG_TEXT_DIGESTS,
)
from starkeep.llm.licenses import build_license_catalog, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    add_conflicting_columns,
    documents,
    make_documents_from_texts,
    get_executed_plan,
    prose,
)


@pytest.fixture(scope="module")
def catalog(spark):
    return build_license_catalog(spark)


def scan_license_texts(spark, catalog, texts) -> list[tuple]:
    results = collect_sorted_by_id(
        scan_licenses(
            add_conflicting_columns(make_documents_from_texts(spark, texts)), catalog
        )
    )
    return [(row["is_license"], row["licenses"], row["category"]) for row in results]


def test_catalog_has_unique_digests_and_non_null_categories(catalog):
    assert catalog.groupBy("digest").count().where("count > 1").isEmpty()
    assert catalog.where("category IS NULL").isEmpty()


def test_matching_ignores_case_layout_copyright_lines_and_spelling_variants(
    spark, catalog
):
    mit_text = FULL_TEXTS["MIT"]
    variants = [
        mit_text.upper(),
        f"MIT Licence\r\n\r\nCopyright (c) 2020-2024 Example Ltd.\r\n© 1999 A. Nother\r\n\r\n{mit_text}",
        textwrap.indent(
            f"Copyright 2001 Someone\n{textwrap.fill(mit_text, 37)}", " * "
        ),
        mit_text.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "),
    ]
    assert (
        scan_license_texts(spark, catalog, variants)
        == [(True, ["MIT"], "permissive")] * 4
    )

    bulleted_text = (
        FULL_TEXTS["BSD-3-Clause"]
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace("3.", "-")
    )
    (result,) = scan_license_texts(
        spark,
        catalog,
        [f"Copyright (c) 2020 X\nAll rights reserved.\n\n{bulleted_text}"],
    )
    assert result == (True, ["BSD-3-Clause"], "permissive")


def test_modified_license_terms_do_not_match(spark, catalog):
    modified_texts = [
        FULL_TEXTS["ISC"].replace("with or without fee", "without fee"),
        "Not licensed under MIT.",
    ]
    assert scan_license_texts(spark, catalog, modified_texts) == [(False, [], None)] * 2


def test_detects_notices_anywhere_in_document(spark, catalog):
    texts = [
        f"{prose(1, 50_000)}\nLicensed under the Apache License, Version 2.0.",
        f"RELEASED!! UNDER!! THE!! MIT!! LICENSE\n{prose(2)}\nLicensed under CC BY-NC 4.0.",
        "f()\n\n# This work is licensed under the\n# GNU General Public License, version 3.\n#\nx",
        f"{prose(3)}\n© 2020 Example Ltd. All rights reserved.",
    ]
    assert scan_license_texts(spark, catalog, texts) == [
        (False, ["Apache-2.0"], "permissive"),
        (False, ["CC-BY-NC-4.0", "MIT"], "restricted"),
        (False, ["GPL-3.0"], "copyleft"),
        (False, [ALL_RIGHTS_RESERVED], "proprietary"),
    ]


def test_long_text_digests_match_system_license_files(spark, catalog):
    license_dir = Path("/usr/share/common-licenses")
    license_paths = {
        license_id: license_dir
        / license_id.replace("GPL-2.0", "GPL-2").replace("-3.0", "-3")
        for license_id in LONG_TEXT_DIGESTS
    }
    if not all(path.is_file() for path in license_paths.values()):
        pytest.skip("This system keeps no copies of the common licences")
    results = scan_license_texts(
        spark, catalog, [path.read_text() for path in license_paths.values()]
    )
    assert [row[:2] for row in results] == [
        (True, [license_id]) for license_id in license_paths
    ]


def test_catalog_accepts_custom_licenses(spark):
    custom_licenses_df = spark.sql(
        "VALUES ('House', 'internal', 'Staff only.'), ('Void', 'x', '') t(license, category, text)"
    )
    results = scan_license_texts(
        spark,
        build_license_catalog(spark, custom_licenses_df),
        ["Licensed under MIT\nSTAFF ONLY", ""],
    )
    assert results == [(False, ["House", "MIT"], "internal"), (False, [], None)]


def test_edge_case_rows_have_no_license_and_scan_uses_broadcast_hash_join(
    spark, catalog
):
    assert scan_license_texts(spark, catalog, EDGE_CASE_TEXTS) == [
        (False, [], None)
    ] * len(EDGE_CASE_TEXTS)
    assert scan_license_texts(spark, catalog, []) == []
    result_df = scan_licenses(
        documents(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a")]), catalog
    )
    assert [row["doc_id"] for row in collect_sorted_by_id(result_df)] == [1, 1, None]
    assert "BroadcastHashJoin" in get_executed_plan(result_df)
