import random

import pytest

from hearthmart.llm import queries
from hearthmart.llm.licence_templates import TEMPLATES
from hearthmart.llm.licences import MAX_TEMPLATE_CHARS, with_licences
from hearthmart.llm.rows import read_table
from tests.llm.support import (
    assert_clashing_columns_preserved,
    assert_no_python_udfs,
    documents,
    random_text,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

# The copyright holder and the code are fictional.
SOURCE_FILE = """/*
 * Copyright (c) 2019-2021 Example Widgets
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public Licence as published by
 * the Free Software Foundation; either version 2 of the Licence, or
 * (at your option) any later version.
 */
int main(void) { return 0; }
"""


def test_pruned_template_search_matches_brute_force(spark):
    def get_bigrams(text):
        return set(zip(text.split(), text.split()[1:]))

    rng = random.Random(1)
    words = random_text(1, 200).split()
    templates = [
        (f"licence {size}", " ".join(words[:size]))
        for size in (1, 2, 5, 7, 16, 25, 60, 90)
    ]
    rows, expected = [], []
    for doc_id in range(600):
        text = " ".join(
            word if rng.random() > 0.04 else "changed"
            for word in words[: rng.randrange(2, 140)]
        )
        doc_bigrams = get_bigrams(text)
        dice, name = max(
            (
                2
                * len(doc_bigrams & get_bigrams(t))
                / (len(doc_bigrams) + len(get_bigrams(t))),
                name,
            )
            for name, t in templates
        )
        rows.append((doc_id, text))
        expected.append((doc_id, name, dice) if dice >= 0.8 else (doc_id, None, None))
    assert 0.8 in {dice for _, _, dice in expected}
    assert_same_rows(
        with_licences(documents(spark, rows), templates).select(
            "doc_id", "licence", "dice"
        ),
        expected,
    )


def test_detects_multi_paragraph_licence_spanning_whole_document(spark):
    text = "\n\n".join(random_text(seed, 80) for seed in range(40))
    result_df = with_licences(
        documents(spark, [(1, f"Title\n\n{text.upper()}")]), [('it\'s "own"', text)]
    )
    assert collect_rows(result_df, "licences", "dice") == [
        (['it\'s "own"'], pytest.approx(1, abs=0.001))
    ]


def test_detects_full_text_of_short_licences_and_distinguishes_gnu_headers(spark):
    cases = []
    for licence in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "Unlicense"):
        text = max((text for name, text in TEMPLATES if name == licence), key=len)
        assert "IN NO EVENT SHALL" in text
        commented_text = text.replace("\n", "\n# ")
        cases += [
            (text, licence),
            (
                f"{random_text(1, 500)}\n# {commented_text}\n{random_text(2, 500)}",
                licence,
            ),
        ]
    for licence, variant, version in [
        ("LGPL-2.1", "Lesser", 2.1),
        ("LGPL-3.0", "Lesser", 3),
        ("AGPL-3.0", "Affero", 3),
    ]:
        cases.append(
            (
                SOURCE_FILE.replace("GNU", f"GNU {variant}").replace(
                    "version 2", f"version {version}"
                ),
                licence,
            )
        )
    result_df = with_licences(documents(spark, enumerate(text for text, _ in cases)))
    expected = [(doc_id, [licence], 1.0) for doc_id, (_, licence) in enumerate(cases)]
    assert_same_rows(result_df.select("doc_id", "licences", "dice"), expected)


def test_detects_notices_and_handles_edge_cases(spark):
    cases = [
        (1, None, []),
        (2, "", []),
        (3, SOURCE_FILE, ["GPL-2.0"]),
        (
            4,
            "Copyright 2020 Example Widgets. ALL RIGHTS RESERVED",
            ["All-Rights-Reserved"],
        ),
        (
            5,
            "# SPDX-License-Identifier: MIT\nlicensed under CC BY-SA 4.0",
            ["CC-BY-SA-4.0", "MIT"],
        ),
        (
            5,
            "# SPDX-License-Identifier: MIT\nlicensed under CC BY-SA 4.0",
            ["CC-BY-SA-4.0", "MIT"],
        ),
        (
            None,
            "She read about the MIT License and lost her driving licence under the bed.",
            [],
        ),
        (6, f"{random_text(1, 300_000)}\nNow released under the ISC License!", ["ISC"]),
        (7, "\n" * 200_000 + "-" * 200_000, []),
    ]
    result_df = with_licences(documents(spark, [case[:2] for case in cases]))
    assert_same_rows(
        result_df.select("doc_id", "licences"),
        [(doc_id, licences) for doc_id, _, licences in cases],
    )
    assert_clashing_columns_preserved(result_df)


def test_detects_notice_among_other_sentences_on_same_line(spark):
    cases = [
        (
            1,
            "Example Widgets. All rights reserved. Released under the MIT License.",
            ["All-Rights-Reserved", "MIT"],
        ),
        (
            2,
            f"{random_text(1, 40)}! Licensed under the Apache License, Version 2.0. {random_text(2, 40)}",
            ["Apache-2.0"],
        ),
        (
            3,
            "They lost all rights. Reserved seats were released. Under the MIT dome it rained.",
            [],
        ),
        (
            4,
            "This work is licensed under the GNU General Public License, version. 2",
            ["GPL-2.0"],
        ),
    ]
    result_df = with_licences(documents(spark, [case[:2] for case in cases]))
    assert_same_rows(
        result_df.select("doc_id", "licences"),
        [(doc_id, licences) for doc_id, _, licences in cases],
    )


def test_detects_notice_in_same_sentence_as_copyright_holder(spark):
    # The copyright holders are fictional.
    cases = {
        "Copyright 2020 Acme, all rights reserved.": ["All-Rights-Reserved"],
        "Copyright (c) 2021 Acme - Released under the MIT License": ["MIT"],
        "© 2019 - 2021 Acme Widget Works | Available under the Apache License, Version 2.0": [
            "Apache-2.0"
        ],
        "Copyright 2021 Acme Widget Works; licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Copyright 2019, 2020, Acme Widgets, Example Works, all rights reserved": [
            "All-Rights-Reserved"
        ],
        "Copyright 2020 Acme Widgets All Rights Reserved": ["All-Rights-Reserved"],
        "Copyright 2020 Acme, makers of fine widgets": [],
    }
    assert (
        dict(
            collect_rows(
                with_licences(documents(spark, enumerate(cases))), "text", "licences"
            )
        )
        == cases
    )


def test_accepts_empty_template_list_and_rejects_oversized_templates(spark):
    docs_df = documents(spark, [(1, "All rights reserved.")])
    assert collect_rows(with_licences(docs_df, []), "licences", "licence", "dice") == [
        ([], None, None)
    ]
    with pytest.raises(ValueError, match="at most"):
        with_licences(docs_df, [("huge", "x" * (MAX_TEMPLATE_CHARS + 1))])


def test_query_detects_licence_lines_in_single_scan(spark, medium_data_dir):
    licence_markers = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "MIT": "MIT License",
    }
    rows = collect_rows(
        read_table(spark, medium_data_dir, "documents"), "doc_id", "text"
    )
    result_df = queries.licence_matches(spark, medium_data_dir)
    expected = [
        (doc_id, [name for name, marker in licence_markers.items() if marker in text])
        for doc_id, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", "licences"), expected)
    assert_no_python_udfs(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
