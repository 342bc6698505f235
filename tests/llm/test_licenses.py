"""Tests for license detection. All copyright holders named here are fictional."""

import hashlib
import textwrap
from pathlib import Path

import pytest
import regex

from almoner.llm import licenses as scanning
from almoner.llm import plans
from almoner.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    LICENSES,
    LONG_LICENSE_DIGESTS,
    MIT_TEXT,
)
from almoner.llm.licenses import canonical_digest, scan_licenses, standard_digests
from almoner.operators.bounded import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import apply_column_function, get_physical_plan, read_table_records

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}

# License texts installed on Debian-based systems, mapped from file name to license ID.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSES = {
    **{
        name: name
        for name in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    },
    **{name: f"{name}.0" for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()},
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
}


def reference_canonical_text(text):
    """Normalize the text line by line, keeping only letters and digits."""
    canonical_text = ""
    for line in (text or "").lower().split("\n"):
        line = regex.sub(
            scanning._LIST_MARKER_PATTERN,
            "\n",
            regex.sub(scanning._COPYRIGHT_PATTERN, "\n", f"\n{line}\n"),
        )
        for variant, spelling in scanning.EQUIVALENT_SPELLINGS.items():
            line = line.replace(variant, spelling)
        canonical_text += "".join(
            character
            for character in line
            if character.isalpha() or character in "0123456789"
        )
    return canonical_text


def reference_digest(text):
    canonical_text = reference_canonical_text(text)
    for pattern, replacement in (
        scanning._HOLDER_REPLACEMENTS.items()
        if "innoeventshall" in canonical_text
        else ()
    ):
        canonical_text = regex.sub(pattern, replacement, canonical_text)
    return hashlib.sha256(
        (canonical_text.replace("allrightsreserved", "") or canonical_text).encode()
    ).hexdigest()


def scan_texts(spark, texts, catalog_df=None):
    return sorted(
        scan_licenses(documents(spark, enumerate(texts)), catalog_df).collect()
    )


def test_digest_ignores_formatting_spelling_and_copyright_notices(spark):
    variants = [
        MIT_TEXT.upper(),
        MIT_TEXT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "),
        MIT_TEXT.replace("\n", "\r\n"),
        f"Copyright (c) 2020 Ann Example\nAll rights reserved.\n\n{MIT_TEXT}",
        f"© Example Ltd\n(C) 1999-2004 Bo Example\nCopyright Example Org. All rights reserved.\n{MIT_TEXT}",
        *(
            textwrap.indent(textwrap.fill(MIT_TEXT, width), " * ")
            for width in range(20, 100, 3)
        ),
    ]
    texts = [MIT_TEXT, MIT_TEXT.replace("free", "not"), *variants]
    original, altered, *digests = apply_column_function(spark, canonical_digest, texts)
    assert set(digests) == {original} != {altered}


def test_each_digest_maps_to_one_license(spark):
    digests = (
        standard_digests(spark).select("license_id", "digest").distinct().collect()
    )
    assert len({row.digest for row in digests}) == len(digests)
    assert {row.license_id for row in digests} == {
        *LICENSES,
        *(entry[0] for entry in LONG_LICENSE_DIGESTS),
    }


def test_matches_full_texts_paragraphs_and_lines_but_not_mentions(spark):
    bsd = (
        LICENSES["BSD-3-Clause"][1][0]
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace("HOLDER OR", "OWNER OR")
    )
    cases = [
        (
            f"The MIT Licence\n\nCopyright 2021 Ann Example\n\n{MIT_TEXT}",
            True,
            ["MIT"],
            "permissive",
        ),
        (
            f"Copyright (c) 2001 Bo Example.\nAll rights reserved.\n{bsd}",
            True,
            None,
            "permissive",
        ),
        (
            f"{generate_text(1, 100_000)}\n \n{LICENSES['MPL-2.0'][1][0]}\nmore",
            False,
            ["MPL-2.0"],
            "copyleft",
        ),
        (
            "x\n// licenced under GPLv3\nReleased under the MIT license",
            False,
            ["GPL-3.0", "MIT"],
            "copyleft",
        ),
        (
            "x\n© 2020 Example Ltd. All rights reserved.",
            False,
            [ALL_RIGHTS_RESERVED],
            "proprietary",
        ),
        ("This is not released under the MIT License.", False, [], "unknown"),
        (MIT_TEXT + "It shall be used for good.", False, [], "unknown"),
        ("Copyright 2020 Ann Example", False, [], "unknown"),
        *((text, False, [], "unknown") for text in EDGE_CASE_TEXTS),
    ]
    for row, (_, is_license_text, licenses, category) in zip(
        scan_texts(spark, [case[0] for case in cases]), cases, strict=True
    ):
        assert (row.is_license_text, row.category) == (is_license_text, category)
        assert row.licenses == (
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED] if licenses is None else licenses
        )


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_detects_long_licenses_when_reformatted_or_missing_appendix(spark):
    cases = []
    for name, license_id in SYSTEM_LICENSES.items():
        text = (SYSTEM_LICENSE_DIR / name).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (variant, license_id)
            for variant in (text, terms, textwrap.indent(text.upper(), "# "))
        ]
    for row, (_, license_id) in zip(
        scan_texts(spark, [text for text, _ in cases]), cases, strict=True
    ):
        assert (
            row.is_license_text
            and license_id in row.licenses
            and row.category != "proprietary"
        )


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_detects_long_licenses_embedded_in_documents(spark):
    texts = (
        f"{generate_text(1, 50)}\n\n{(SYSTEM_LICENSE_DIR / name).read_text()}\n\n{generate_text(2, 50)}"
        for name in SYSTEM_LICENSES
    )
    for row, license_id in zip(
        scan_texts(spark, texts), SYSTEM_LICENSES.values(), strict=True
    ):
        assert license_id in row.licenses and not row.is_license_text


def test_matches_substituted_holder_names_but_not_modified_terms(spark):
    bsd = (
        "Copyright 2001 Example Ltd. All rights reserved.\n"
        + LICENSES["BSD-3-Clause"][1][0]
    )
    with_holder = bsd.replace("the copyright holder nor", "Example Ltd nor").replace(
        "THE COPYRIGHT HOLDERS", "EXAMPLE LTD"
    )
    with_two_holders = with_holder.replace("THE COPYRIGHT HOLDER OR", "BO EXAMPLE\nOR")
    texts = [
        with_holder,
        with_two_holders,
        with_holder.replace("must retain", "may drop"),
    ]
    assert [
        (row.is_license_text, row.category) for row in scan_texts(spark, texts)
    ] == [
        (True, "permissive"),
        (True, "permissive"),
        (False, "proprietary"),
    ]


def test_detects_multi_paragraph_licenses_embedded_in_documents(spark):
    header = (
        LICENSES["Apache-2.0"][1][0]
        .replace(" at http", " at\n\n    http")
        .replace("\nUnless", "\n\nUnless")
    )
    commented_header = textwrap.indent(header, " * ", lambda line: True)
    cases = {
        f"/*\n{commented_header} */\npackage example;": ["Apache-2.0"],
        f"{generate_text(1, 50)}\n\n{MIT_TEXT}\n{generate_text(2, 50)}\n\n{header}": [
            "Apache-2.0",
            "MIT",
        ],
        f"{generate_text(1, 50)}\n\n{MIT_TEXT.replace('and/or sell', 'but not sell')}\nmore": [],
        "Permission is hereby granted, free of charge. " * 2000: [],
    }
    assert [row[2:4] for row in scan_texts(spark, cases)] == [
        (False, licenses) for licenses in cases.values()
    ]


def test_custom_catalog_handles_duplicate_and_null_texts(spark):
    rows = [
        ("Own", "internal", "Use it\nin-house only."),
        ("Own", "internal", "USE IT IN HOUSE ONLY"),
    ]
    catalog_df = create_local_df(
        spark,
        [*rows, ("X", "x", None)],
        "license_id string, category string, text string",
    )
    results = scan_texts(spark, ["use it inhouse, only", ""], catalog_df)
    assert [row[3:5] for row in results] == [(["Own"], "internal"), ([], "unknown")]


def test_custom_catalog_detects_embedded_long_licenses_and_spdx_tags(spark):
    terms = "\n\n".join(generate_text(seed, 60) for seed in range(100))
    catalog_df = create_local_df(
        spark,
        [("Own", "internal", terms)],
        "license_id string, category string, text string",
    )
    texts = [
        f"{generate_text(-1, 7000)}\n\n{terms}\n\nmore",
        "# SPDX-License-Identifier: Own\ncode",
    ]
    assert [row[2:] for row in scan_texts(spark, texts, catalog_df)] == [
        (False, ["Own"], "internal", False)
    ] * 2


def test_strips_only_copyright_statement_and_flags_additional_terms(spark):
    cases = {
        f"Copyright 2020 Ann. Commercial use is forbidden.\n{MIT_TEXT}": (
            False,
            ["MIT"],
            "amended",
        ),
        f"{MIT_TEXT}\nThe Software may not be sold or used commercially.": (
            False,
            ["MIT"],
            "amended",
        ),
        "Copyright 2020 Ann Example. Licensed under CC BY-NC 4.0.": (
            True,
            ["CC-BY-NC-4.0"],
            "restricted",
        ),
        f"Copyright 2020 Ann B. Example. {' '.join(MIT_TEXT.split())}": (
            True,
            ["MIT"],
            "permissive",
        ),
        f"© Example, Inc. and others. <https://example.test>\n{MIT_TEXT}": (
            True,
            ["MIT"],
            "permissive",
        ),
        f"{generate_text(1, 500)}\n\n{MIT_TEXT}": (False, ["MIT"], "permissive"),
        "// SPDX-License-Identifier: GPL-3.0-only\nint x;": (
            False,
            ["GPL-3.0"],
            "copyleft",
        ),
    }
    assert [row[2:5] for row in scan_texts(spark, cases)] == list(cases.values())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, MIT_TEXT), (1, MIT_TEXT), (None, MIT_TEXT), (None, "other")]
    result_df = scan_licenses(
        with_clashing_columns(documents(spark, rows), "digest", "category", "part")
    )
    assert "Python" not in get_physical_plan(result_df) and result_df.count() == 3
    assert scan_texts(spark, []) == []


def test_document_licenses_query_matches_reference(spark, data_dir):
    expected = {
        row["doc_id"]: ",".join(
            sorted(
                {
                    NOTICES[line]
                    for line in (row["text"] or "").split("\n")
                    if line in NOTICES
                }
            )
        )
        for row in read_table_records(data_dir, "documents")
    }
    results = plans.document_licenses(spark, data_dir).collect()
    assert {row.doc_id: row.licenses for row in results} == expected
    digests = {
        row["doc_id"]: reference_digest(row["text"])
        for row in read_table_records(data_dir, "documents")
    }
    assert {row.doc_id: row.canonical_digest for row in results} == digests
    assert set(expected.values()) >= set(NOTICES.values())
