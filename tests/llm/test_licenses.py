"""Tests for license detection by normalized text digest. The copyright holders and in-house license are fictional."""

import hashlib
import random
import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from keelbook.llm import jobs
from keelbook.llm.known_licenses import (
    ALL_RIGHTS_RESERVED,
    LONG_TEXT_DIGESTS,
    built_in_licenses,
)
from keelbook.llm.licenses import compute_license_digests, scan_licenses
from tests.llm.support import create_documents_df, generate_text, write_corpus
from tests.support import collect_sorted_rows, create_df_from_tuples

MIT, BSD = (
    (files("keelbook.llm") / f"license_texts/{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause")
)
RESULT_COLUMNS = ("doc_id", "licenses", "is_license_text")
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def wrap_in_block_comment(text: str) -> str:
    return (
        "/*\r\n" + "".join(f" * {line}\r\n" for line in textwrap.wrap(text, 37)) + " */"
    )


def test_matching_ignores_formatting_but_not_wording(spark, tmp_path):
    respelled = MIT.replace("sublicense", "sub-licence").replace(
        "NONINFRINGEMENT", "non-\ninfringement"
    )
    bulleted = (
        BSD.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("3.", "-")
        .replace("HOLDER OR", "OWNER OR")
    )
    expected = {
        MIT: (["MIT"], True),
        f"MIT License\n\nCopyright (c) 2001 Ada Example\n© 2002 Others\n\n{MIT}": (
            ["MIT"],
            True,
        ),
        f"# Copyright 1999-2004, Example & Sons\n{wrap_in_block_comment(MIT.upper())}": (
            ["MIT"],
            True,
        ),
        respelled.replace("software and associated", "software & associated"): (
            ["MIT"],
            True,
        ),
        f"Copyright (C) 2010 Example\nAll rights reserved.\n\n{bulleted}": (
            ["BSD-3-Clause"],
            True,
        ),
        MIT.replace("without restriction", "with restriction"): ([], False),
        f"{MIT}\nThe software shall be used for good.": ([], False),
        f"{generate_text(0, 40)}\nReleased under the MIT Licence!\n{generate_text(1, 9)}": (
            ["MIT"],
            False,
        ),
        "// SPDX-License-Identifier: MPL-2.0\nx = 1\nAll rights reserved.": (
            [ALL_RIGHTS_RESERVED, "MPL-2.0"],
            False,
        ),
        "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], True),
        "It was never released under the MIT License.": ([], False),
        f"Copyright (c) 2020 A. {' '.join(MIT.split())}": (["MIT"], True),
        f"The MIT License (MIT)\n\nCopyright Example Authors\n\n{MIT}": (["MIT"], True),
        "© 2021 A. Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], True),
        "Copyright 2020 A. All rights reserved.": ([ALL_RIGHTS_RESERVED], True),
        f"{generate_text(2, 9)} © Example. All rights reserved. License: ISC": (
            ["ISC", ALL_RIGHTS_RESERVED],
            False,
        ),
        "Copyright 2020 Example": ([], False),
        "": ([], False),
        None: ([], False),
    }
    result_df = jobs.find_licenses(
        spark, write_corpus(tmp_path, documents=list(enumerate(expected)))
    )
    assert [row[1:3] for row in collect_sorted_rows(result_df)] == list(
        expected.values()
    )


def reference_digest(terms: str) -> str:
    words = re.findall(r"[^\W_]+", terms.lower())
    return hashlib.sha256(f" {' '.join(words)} ".encode()).hexdigest()


def test_digest_depends_only_on_title_and_terms(spark):
    rng, rows, expected = random.Random(0), [], []
    prefixes = [
        "Copyright (c) 2020",
        "Copyright 1999-2004,",
        "© 2021",
        "(C) 2003",
        "Copyright ©",
        "Copyright (c)",
    ]
    holders = [
        "A.",
        "Ada Q. Example",
        "Example, Inc. and others.",
        "The Example Authors.",
        "Bo <bo@example.com>",
    ]
    licenses_by_terms = {
        MIT: ["MIT"],
        "Permission is given to read this once.": [],
        "Use it while it lasts.": [],
    }
    for doc_id in range(300):
        terms = rng.choice(list(licenses_by_terms))
        title = rng.choice(["", "MIT License", "The MIT License (MIT)"])
        notices = [
            f"{rng.choice(prefixes)} {rng.choice(holders)}{rng.choice(['', ' All rights reserved.'])}"
            for _ in range(rng.randrange(3))
        ]
        body = textwrap.fill(
            terms, rng.choice([rng.randint(25, 90), 10**6]), break_on_hyphens=False
        )
        text = rng.choice(["\n", "\r\n\r\n", " ", "\n# "]).join([title, *notices, body])
        rows.append((doc_id, rng.choice([str, str.upper, str.lower])(text)))
        fallback_licenses = [ALL_RIGHTS_RESERVED] if "reserved" in text else []
        expected.append(
            (
                doc_id,
                licenses_by_terms[terms] or fallback_licenses,
                reference_digest(f"{title} {terms}"),
            )
        )
    result_df = scan_licenses(
        create_documents_df(spark, rows), built_in_licenses(spark)
    )
    assert collect_sorted_rows(result_df, "doc_id", "licenses", "digest") == expected


def test_long_line_preserves_text_after_copyright_notice(spark):
    terms = " ".join(f"term{i}" for i in range(50_000))
    result_df = scan_licenses(
        create_documents_df(spark, [(1, f"Copyright 2020 Example. {terms}")]),
        built_in_licenses(spark),
    )
    assert collect_sorted_rows(result_df, "digest") == [(reference_digest(terms),)]


def test_loads_custom_licenses_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(
        "Copyright <year> <owner>\n\nUse it, whilst\nit lasts."
    )
    source = write_corpus(
        tmp_path / "corpus", documents=[(1, "(c) 2024 Example\nUSE IT WHILE IT LASTS")]
    )
    assert collect_sorted_rows(
        jobs.find_licenses(spark, source, str(tmp_path)), *RESULT_COLUMNS
    ) == [(1, ["House-1.0"], True)]


def test_reports_all_matching_licenses_and_ignores_invalid_lookup_rows(spark):
    known_licenses = [
        ("A", "take it"),
        ("B", "Take it."),
        ("B", "take it"),
        (None, "take it"),
        ("C", None),
        ("D", "--"),
    ]
    docs = create_documents_df(spark, [(1, "take it"), (2, "..."), (3, None)])
    result_df = scan_licenses(
        docs,
        compute_license_digests(
            create_df_from_tuples(spark, known_licenses, "license string, text string")
        ),
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        (1, ["A", "B"], True),
        (2, [], False),
        (3, [], False),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of a Debian system"
)
def test_stored_digests_match_published_license_texts(spark):
    docs = create_documents_df(
        spark, enumerate(path.read_text() for path in SYSTEM_LICENSES.iterdir())
    )
    matched_df = scan_licenses(docs, built_in_licenses(spark)).where("is_license_text")
    assert {
        name for (name,) in collect_sorted_rows(matched_df, "explode(licenses)")
    } == LONG_TEXT_DIGESTS.keys()
