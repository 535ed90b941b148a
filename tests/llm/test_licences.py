from __future__ import annotations

import hashlib
import textwrap
from pathlib import Path

import pytest

from shelflife.llm.known_licences import (
    MIT,
    ALL_RIGHTS_RESERVED_ID,
    LICENCE_TEXTS,
    known_licences,
)
from shelflife.llm.licences import compute_licence_digests, read_licences, scan_licences
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.support import make_df, get_physical_plan, to_sorted_tuples

#: Location of the official licence texts on Debian-based systems.
SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def test_full_text_match_ignores_formatting(spark):
    # The copyright holders are fictional.
    bsd = (
        LICENCE_TEXTS["BSD-3-Clause"][0]
        .replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("HOLDER OR", "OWNER OR")
    )
    cases = [
        (MIT, "MIT"),
        (
            "The MIT Licence (MIT)\r\n\r\nCopyright (c) 2024 A. Nobody\r\n\r\n"
            + MIT.upper(),
            "MIT",
        ),
        (
            textwrap.indent(
                textwrap.fill(
                    MIT.replace("sublicense", "sub-licence").replace('"', "”"), 30
                ),
                " * ",
            ),
            "MIT",
        ),
        (
            "© Nobody\nAll rights reserved.\n"
            + bsd.replace("source and binary", "source & binary"),
            "BSD-3-Clause",
        ),
        (MIT.replace("without restriction", "with restriction"), None),
        (MIT + "The Software shall be used for good.", None),
    ]
    result_df = scan_licences(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert to_sorted_tuples(result_df.select("doc_id", "text_licence")) == list(
        enumerate(licence for _, licence in cases)
    )
    assert "Python" not in get_physical_plan(result_df)


def test_match_allows_holder_names_but_rejects_added_conditions(spark):
    # The company is fictional.
    custom_bsd = " ".join(
        LICENCE_TEXTS["BSD-3-Clause"][0]
        .replace("\n1.", "")
        .replace("\n2.", "")
        .replace("\n3.", "")
        .split()
    )
    for holder in (
        "the copyright holder",
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
        "THE COPYRIGHT HOLDER",
    ):
        custom_bsd = custom_bsd.replace(holder, "Nobody & Søn, Ltd.")
    cases = [
        (custom_bsd, "BSD-3-Clause"),
        (LICENCE_TEXTS["ISC"][0].replace("THE AUTHOR", "NOBODY LTD."), "ISC"),
        (("Copyright 1999 Nobody\n" + MIT).replace("\n", "\r"), "MIT"),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"),
        ("// SPDX-License-Identifier: MIT AND GPL-2.0-only", None),
        (custom_bsd.replace("are met:", "are met: It is not sold."), None),
        (
            custom_bsd.replace(
                "EVENT SHALL", "EVENT SHALL" + " anyone but the buyer," * 5
            ),
            None,
        ),
    ]
    result_df = scan_licences(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert to_sorted_tuples(result_df.select("doc_id", "text_licence")) == list(
        enumerate(licence for _, licence in cases)
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="the official texts are not installed"
)
def test_matches_long_licences_by_digest(spark):
    licence_by_file = {
        "Apache-2.0": "Apache-2.0",
        "CC0-1.0": "CC0-1.0",
        "MPL-2.0": "MPL-2.0",
        "LGPL-2.1": "LGPL-2.1-only",
    }
    licence_by_file |= {
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-3": "LGPL-3.0-only",
        "GFDL-1.3": "GFDL-1.3-only",
    }
    cases = [
        ((SYSTEM_LICENCES / name).read_text(), licence)
        for name, licence in licence_by_file.items()
    ]
    apache = cases[0][0]
    cases += [
        (apache.partition("APPENDIX")[0], "Apache-2.0"),
        (
            apache.replace("[yyyy] [name of copyright owner]", "2024 Nobody").replace(
                "http:", "https:"
            ),
            "Apache-2.0",
        ),
        (
            "\n\n".join(
                " ".join(paragraph.split()) for paragraph in apache.split("\n\n")
            ),
            "Apache-2.0",
        ),
        (apache.replace("irrevocable", "revocable"), None),
    ]
    result_df = scan_licences(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert to_sorted_tuples(result_df.select("doc_id", "text_licence")) == list(
        enumerate(licence for _, licence in cases)
    )


def test_reads_catalogue_from_directory(spark, tmp_path):
    for name, text in {
        "Own 1.0+.txt": "Do as\nyou like.",
        "Other-2.0": "Ask first.",
        "Blank.txt": "",
    }.items():
        (tmp_path / name).write_text(text)
    docs_df = make_documents_df(
        spark, [(1, "do as you like"), (2, "ASK FIRST"), (3, "")]
    )
    result_df = scan_licences(docs_df, read_licences(spark, str(tmp_path)))
    assert to_sorted_tuples(result_df.select("doc_id", "text_licence")) == [
        (1, "Own 1.0+"),
        (2, "Other-2.0"),
        (3, None),
    ]


def test_detects_notices_and_handles_edge_case_rows(spark):
    mpl_header = textwrap.indent(LICENCE_TEXTS["MPL-2.0"][0], "// ")
    rows = [
        (
            1,
            "Some prose.\nLicensed under CC BY-NC 4.0.\nMore.\nreleased under the MIT licence",
        ),
        (2, f"// Header\n//\n{mpl_header}\nint main() {{}}"),
        (3, "This is not released under the MIT License."),
        (
            4,
            "word " * 300_000
            + "\n" * 100_000
            + "-" * 100_000
            + "\nAll rights reserved.",
        ),
        (5, None),
        (6, ""),
        (7, "..."),
        (None, "Released under the ISC License."),
        (None, "Released under the ISC License."),
    ]
    result_df = scan_licences(
        with_conflicting_columns(
            make_documents_df(spark, rows), "digest", "licence", "document"
        )
    )
    assert to_sorted_tuples(
        result_df.select(
            "doc_id", result_df["digest"].isNull(), "text_licence", "licences"
        )
    ) == [
        (None, False, "ISC", ["ISC"]),
        (1, False, None, ["CC-BY-NC-4.0", "MIT"]),
        (2, False, None, ["MPL-2.0"]),
        (3, False, None, []),
        (4, False, None, [ALL_RIGHTS_RESERVED_ID]),
        *((doc_id, True, None, []) for doc_id in (5, 6, 7)),
    ]


def test_detects_multi_paragraph_licence_within_document(spark):
    grant, condition, disclaimer = MIT.split("\n\n")
    cases = [
        (
            textwrap.indent(f"Copyright 2024 Nobody\n\n{MIT}", "# ", lambda line: True)
            + "\nimport os\n",
            ["MIT"],
        ),
        (
            "\n\n".join(
                ["We bundle:", LICENCE_TEXTS["BSD-3-Clause"][0], "and", MIT, MIT]
            ),
            ["BSD-3-Clause", "MIT"],
        ),
        (
            "\n\n".join(
                [LICENCE_TEXTS["BSD-3-Clause"][0], LICENCE_TEXTS["BSD-2-Clause"][0]]
            ),
            ["BSD-2-Clause", "BSD-3-Clause"],
        ),
        (
            "\n\n".join(
                [grant, condition, "The Software shall be used for good.", disclaimer]
            ),
            [],
        ),
        ("\n\n".join([grant, disclaimer, condition]), []),
        ("\n\n".join([grant, disclaimer]), []),
        (grant, []),
    ]
    rows = list(enumerate(text for text, _ in cases))
    result_df = scan_licences(make_documents_df(spark, rows * 3)).select(
        "doc_id", "text_licence", "licences"
    )
    assert to_sorted_tuples(result_df) == [
        (doc_id, None, licences) for doc_id, (_, licences) in enumerate(cases)
    ]


def test_detects_source_header_with_custom_holder_name(spark):
    # The company is fictional.
    custom_bsd = LICENCE_TEXTS["BSD-3-Clause"][0].replace(
        "name of the copyright holder", "name of Acme Inc."
    )
    header = textwrap.indent(
        f"Copyright 2024 Acme Inc.\n\n{custom_bsd}", "# ", lambda line: True
    )
    cases = [
        (f"{header}\nimport os\n", ["BSD-3-Clause"]),
        ("\n\n".join(["We bundle:", custom_bsd, "and", MIT]), ["BSD-3-Clause", "MIT"]),
        (f"{header.replace('without specific', 'with no')}\nimport os\n", []),
    ]
    result_df = scan_licences(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert to_sorted_tuples(result_df.select("doc_id", "licences")) == list(
        enumerate(licences for _, licences in cases)
    )


def test_handles_custom_catalogue_and_empty_inputs(spark):
    rows = [
        ("B", "Do as you like."),
        ("A", "do as you like"),
        ("C", None),
        ("D", "!"),
        (None, "Do as you like."),
    ]
    catalogue_df = make_df(spark, rows, "licence string, text string")
    docs_df = make_documents_df(spark, [(1, "DO AS\nYOU LIKE")])
    digest = hashlib.sha256(b"doasyoulike").hexdigest()
    assert to_sorted_tuples(scan_licences(docs_df, catalogue_df)) == [
        (1, digest, "A", ["A", "B"])
    ]
    assert to_sorted_tuples(scan_licences(docs_df, catalogue_df.limit(0))) == [
        (1, digest, None, [])
    ]
    assert scan_licences(docs_df.limit(0), catalogue_df).isEmpty()


def test_known_licence_digests_are_unique(spark):
    assert (
        compute_licence_digests(known_licences(spark))
        .groupBy("digest")
        .count()
        .where("count > 1")
        .isEmpty()
    )
