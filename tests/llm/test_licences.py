import textwrap
from pathlib import Path

import pytest

from pagetempo.llm.licence_texts import LICENCE_TEXTS
from pagetempo.llm.licences import load_builtin_licences, read_licences, with_licences
from pagetempo.llm.queries import read_corpus_table, licence_findings
from tests.llm.corpus import (
    collect_multiset,
    make_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

MIT = LICENCE_TEXTS["MIT"]
BSD = LICENCE_TEXTS["BSD-3-Clause"]
LICENCE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_matches_equivalent_texts_but_not_modified_texts(spark):
    # The copyright holders and modified licences are synthetic.
    cases = [
        (f"MIT License\n\nCopyright (c) 2021 A. Nobody\n\n{MIT}\n", ["MIT"]),
        (
            "/*\r\n * © Nobody\r\n"
            + "".join(f" * {line}\r\n" for line in textwrap.wrap(MIT.upper(), 50)),
            ["MIT"],
        ),
        (
            MIT.replace("sublicense", "sub-licence")
            .replace('"', "“")
            .replace(" copyright", "\ncopyright"),
            ["MIT"],
        ),
        (
            "Copyright <year> <owner>\nAll rights reserved.\n"
            + BSD.replace("HOLDER OR", "OWNER OR"),
            ["BSD-3-Clause"],
        ),
        (
            BSD.replace("1.", "*")
            .replace("2.", "(b)")
            .replace("3.", "iii)")
            .replace(" and ", " & "),
            ["BSD-3-Clause"],
        ),
        (LICENCE_TEXTS["Apache-2.0"].replace("http:", "https:"), ["Apache-2.0"]),
        (MIT.replace("free of charge", "for a fee"), []),
        (MIT + " Not for use on Sundays.", []),
        (MIT[:-40], []),
        ("Copyright 2020 Nobody", []),
    ]
    scanned = with_licences(
        make_df(spark, [(n, text) for n, (text, _) in enumerate(cases)]),
        load_builtin_licences(spark),
    )
    actual = [
        [match.licence for match in row.matches if match.scope == "text"]
        for row in scanned.orderBy("doc_id").collect()
    ]
    assert actual == [licences for _, licences in cases]


def test_detects_embedded_notices_and_preserves_edge_case_rows(spark):
    long_text = "\n".join(
        [
            prose(1, 20_000),
            "SPDX-License-Identifier: ISC",
            prose(2),
            "# spdx-license-identifier: isc",
        ]
    )
    text_with_header = f"{prose(3)}\n//\n{LICENCE_TEXTS['MPL-2.0']}\r\n\r\n{prose(4)}"
    rows = [
        (1, long_text),
        (1, long_text),
        (None, text_with_header),
        (1, "This is not released under the MIT License."),
        *make_edge_case_documents(),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows), "licences", "matches", "digest", "scope"
    )
    scanned = with_licences(docs, load_builtin_licences(spark))
    assert collect_multiset(scanned.drop("licences", "matches")) == collect_multiset(
        docs.drop("licences", "matches")
    )
    actual = [
        (row.licences, list(map(tuple, row.matches)))
        for row in scanned.collect()
        if row.matches != []
    ]
    assert sorted(actual) == [(["ISC"], [("ISC", "line", 2, 2)])] * 2 + [
        (["MPL-2.0"], [("MPL-2.0", "paragraph", 2, 1)])
    ]


def test_corpus_findings_match_naive_search(spark, shop):
    rows = (
        licence_findings(spark, shop)
        .join(read_corpus_table(spark, shop, "documents"), "doc_id")
        .collect()
    )
    assert len(rows) == 1000 and sum(bool(row.licences) for row in rows) > 10
    for row in rows:
        assert row.licences == sorted(
            {
                LICENCE_NOTICES[line]
                for line in row.text.split("\n")
                if line in LICENCE_NOTICES
            }
        )


def test_long_licences_are_matched_by_digest(spark):
    files = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2.0-only": "GPL-2",
        "GPL-3.0-only": "GPL-3",
        "MPL-2.0": "MPL-2.0",
    }
    paths = {
        licence: Path("/usr/share/common-licenses", name)
        for licence, name in files.items()
    }
    if not all(path.exists() for path in paths.values()):
        pytest.skip("This system keeps no copies of the licences.")
    texts = [
        (path.read_text().upper().replace("LICENSE", "Licence"), licence)
        for licence, path in paths.items()
    ]
    texts += [
        ("".join(text.partition("END OF TERMS AND CONDITIONS")[:2]), licence)
        for text, licence in texts
    ]
    scanned = with_licences(
        make_df(spark, [(1, text, None, licence) for text, licence in texts]),
        load_builtin_licences(spark),
    )
    assert all(
        (row.source, "text", 1, 1) in map(tuple, row.matches)
        for row in scanned.collect()
    )


def test_matches_against_catalogue_read_from_files(spark, tmp_path):
    for name, text in {
        "Mine-1.0.txt": "Do as\nyou like.",
        "Twin.txt": "Do as you like!",
        "Blank.txt": "--",
    }.items():
        (tmp_path / name).write_text(text)
    catalogue = read_licences(spark, str(tmp_path))
    docs = make_df(spark, [(1, "DO AS YOU LIKE"), (2, "...")])
    actual = with_licences(docs, catalogue).select("doc_id", "licences")
    assert dict(actual.collect()) == {1: ["Mine-1.0", "Twin"], 2: []}
    assert with_licences(make_df(spark, []), catalogue).count() == 0
    assert [
        row.licences for row in with_licences(docs, catalogue.limit(0)).collect()
    ] == [[], []]


def test_builtin_licences_have_unique_digests_and_no_python_in_plan(spark):
    digests = load_builtin_licences(spark).distinct()
    assert (
        digests.groupBy("digest")
        .count()
        .filter("count > 1 OR digest IS NULL")
        .isEmpty()
    )
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ExistingRDD" not in plan
