"""Tests for license detection. The files and their copyright holders are fictional."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import product

import pytest

from tallyhouse.llm import licenses
from tallyhouse.llm.license_templates import TEMPLATES, load_license_texts
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.schemas import build_string_schema
from tallyhouse.sources.tables import create_local_df
from tests.llm.texts import (
    to_multiset,
    assert_column_conflicts_resolved,
    collect_multiset,
    generate_text,
    with_conflicting_columns,
)

MIT = "Released under the MIT License."
GPL_NOTICE = "This work is licensed under the GNU General Public License, version 3."
APACHE_HEADER = """/*
 * Copyright 2031 Example Makers. All rights reserved.
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 */
int main() {}"""
BSD_PARAGRAPHS = """Copyright (c) 2031 Example Makers. All rights reserved.

Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution.

3. Neither the name of Example Makers nor the names of its contributors may be
used to endorse or promote products derived from this software without specific
prior written permission.

THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE AUTHORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY.""".split("\n\n")


def run_license_scan(spark, files: list[tuple], **options):
    files_df = create_local_df(spark, files, build_string_schema("path", "text"))
    return scan_licenses(
        with_conflicting_columns(files_df, "license", "similarity", "license_file"),
        **options,
    )


def test_file_uses_own_notice_or_inherits_nearest_license_file(spark, stored_plans):
    files = [
        ("LICENSE", MIT, "MIT", "LICENSE"),
        ("top.c", "code", "MIT", "LICENSE"),
        ("lib/COPYING.txt", GPL_NOTICE, "GPL-3.0", "lib/COPYING.txt"),
        ("lib/deep/er/x.c", "code", "GPL-3.0", "lib/COPYING.txt"),
        ("./lib//own.c", APACHE_HEADER, "Apache-2.0", "lib/COPYING.txt"),
        ("library/license.py", GPL_NOTICE, "GPL-3.0", "LICENSE"),
        ("library/y.c", "Check the driving licence of the owner.", "MIT", "LICENSE"),
        ("lib/odd/License.md", "Ask us first.", "NOASSERTION", "lib/odd/License.md"),
        ("lib/odd/z.c", "", "NOASSERTION", "lib/odd/License.md"),
    ]
    result_df = run_license_scan(spark, [row[:2] for row in files])
    assert collect_multiset(
        result_df, "path", "text", "license", "license_file"
    ) == to_multiset(files)
    assert_column_conflicts_resolved(result_df)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(stored_plans)
    )


def test_distinguishes_each_template_from_similar_licenses(spark):
    result_df = run_license_scan(
        spark,
        [(name, f"{generate_text(1, 9)}\n\n{text}\n\nend") for name, text in TEMPLATES],
    )
    assert set(
        collect_multiset(result_df.selectExpr("path = license", "similarity"), "*")
    ) == {(True, 1.0)}


def test_directory_inherits_license_from_full_text_license_file(spark):
    texts = dict(load_license_texts())
    assert {
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
    } <= set(texts)
    files = []
    for name, text in texts.items():
        terms = text.split("END OF TERMS AND CONDITIONS")[0]
        reflowed = " ".join(["Copyright 2031 Example Makers", *terms.split()])
        for directory, license_text in (
            (f"{name}/verbatim", text),
            (f"{name}/reflowed", reflowed),
        ):
            files += [
                (f"{directory}/LICENSE", license_text),
                (f"{directory}/src/a.c", "int a;"),
            ]
    rows = run_license_scan(spark, files).collect()
    assert len(rows) == len(files)
    for row in rows:
        assert row.license == row.path.split("/")[0]
        assert row.similarity == 1 or not row.path.endswith("verbatim/LICENSE")


def test_spdx_tag_overrides_inherited_license_even_if_unknown(spark):
    files = [
        ("LICENSE", MIT, "MIT"),
        ("a.c", "/* SPDX-License-Identifier: GPL-2.0-only */\nint a;", "GPL-2.0"),
        (
            "b.py",
            "# (c) Example\n# SPDX-License-Identifier: LGPL-3.0-or-later\nb = 1",
            "LGPL-3.0",
        ),
        ("c.rs", "// SPDX-License-Identifier: Apache-2.0\r\nfn c() {}", "Apache-2.0"),
        ("d.c", "// SPDX-License-Identifier: Zlib\nint d;", "NOASSERTION"),
        ("e.java", "// SPDX-License-Identifier: EPL-2.0\nclass E {}", "NOASSERTION"),
    ]
    assert collect_multiset(
        run_license_scan(spark, [row[:2] for row in files]), "path", "text", "license"
    ) == to_multiset(files)


def test_matches_multi_paragraph_header_as_one_block(spark):
    def build_source_file(comment_prefix: str, paragraphs: list[str]) -> str:
        header = "".join(
            f"{comment_prefix} {line}\n"
            for line in "\n\n".join(paragraphs).splitlines()
        )
        return header + generate_text(1, 2000)

    clauses = {"BSD-3-Clause": BSD_PARAGRAPHS}
    clauses["BSD-2-Clause"] = [
        text for text in BSD_PARAGRAPHS if not text.startswith("3.")
    ]
    files = [
        (name, build_source_file(prefix, clauses[name]))
        for name in clauses
        for prefix in ("#", "//", " *")
    ]
    files.append(("MIT", "# x\n" * 50_000 + f"# {MIT}"))
    assert collect_multiset(
        run_license_scan(spark, files), "path", "license"
    ) == to_multiset((name, name) for name, _ in files)


def test_similarity_matches_reference_tfidf_cosine(spark):
    templates = [
        ("A", "licence to use use it"),
        ("B", "licence to sell"),
        ("C", "rights at all"),
    ]
    texts = [
        "licence to use and to sell",
        "a licence at all times",
        "rights rights to use it",
    ]

    def count_terms(text: str) -> Counter:
        words = text.split()
        return Counter(words + list(zip(words, words[1:])))

    doc_frequencies = Counter(
        term for _, text in templates for term in count_terms(text)
    )
    idf = {
        term: 1 + math.log(4 / (1 + count)) for term, count in doc_frequencies.items()
    }

    def to_unit_vector(text: str) -> dict:
        weights = {
            t: (1 + math.log(n)) * idf.get(t, 1) for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(left: str, right: str) -> float:
        return sum(
            weight * to_unit_vector(right).get(term, 0)
            for term, weight in to_unit_vector(left).items()
        )

    incomplete_templates = [(None, "x"), ("D", None)]
    templates_df = create_local_df(
        spark, templates + incomplete_templates, build_string_schema("license", "text")
    )
    result_df = run_license_scan(
        spark, [("f", text) for text in texts], templates=templates_df, min_similarity=0
    )
    for row in result_df.collect():
        similarity, name = max(
            (cosine_similarity(row.text, text), name) for name, text in templates
        )
        assert (row.license, row.similarity) == (
            name,
            pytest.approx(similarity, abs=1e-6),
        )


def test_detects_notices_without_legal_keywords(spark):
    notices = [
        ("This work is available under CC BY-SA 4.0.", "CC-BY-SA-4.0", 0.92),
        ("CC BY-NC 4.0", "CC-BY-NC-4.0", 0.84),
        ("This software is released under MIT.", "MIT", 0.84),
        (
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
            0.77,
        ),
    ]
    files = [
        (f"{prefix}{notice}\n{generate_text(2, 30)}", *expected_match)
        for notice, *expected_match in notices
        for prefix in ("# ", f"{generate_text(1, 3000)}\n")
    ]
    result_df = run_license_scan(
        spark, [("LICENSE", GPL_NOTICE), *(("a.txt", row[0]) for row in files)]
    )
    matches_df = result_df.where("path = 'a.txt'").selectExpr(
        "text", "license", "round(similarity, 2)"
    )
    assert collect_multiset(matches_df, "*") == to_multiset(files)


@pytest.mark.parametrize("min_similarity", [0.4, 0.7, 1.0])
def test_keyword_prefilter_preserves_matches_with_custom_templates(
    spark, monkeypatch, min_similarity
):
    templates = [("A", "frei für alle"), ("B", "nur für uns uns"), ("C", "alle")]
    templates_df = create_local_df(
        spark, templates, build_string_schema("license", "text")
    )
    words = ["Frei", "FÜR", "alle", "nur", "uns", "x"]
    files = [
        ("f", " ".join(tokens))
        for n in range(1, 5)
        for tokens in product(words, repeat=n)
    ]

    def collect_matches() -> Counter:
        result_df = run_license_scan(
            spark, files, templates=templates_df, min_similarity=min_similarity
        )
        return collect_multiset(
            result_df.dropna(subset="license"), "text", "license", "similarity"
        )

    prefiltered_matches = collect_matches()
    monkeypatch.setattr(licenses, "_MAX_KEY_WORDS", 0)
    assert prefiltered_matches == collect_matches()
    assert {name for _, name, _ in prefiltered_matches} == {"A", "B", "C"}


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    files = [
        (None, MIT, "MIT"),
        (None, None, None),
        ("a/x", None, "MIT"),
        ("a/x", GPL_NOTICE, "GPL-3.0"),
    ]
    files += [("a/LICENSE", MIT, "MIT")] * 50
    files += [("a/COPYING", None, "MIT"), ("a/LICENCE", MIT, "MIT")]
    files += [
        ("long", f"{generate_text(1, 100_000)}\n{GPL_NOTICE}", "GPL-3.0"),
        ("", "", None),
    ]
    result_df = run_license_scan(spark, [row[:2] for row in files])
    assert collect_multiset(result_df, "path", "text", "license") == to_multiset(files)
    assert set(collect_multiset(result_df, "license_file")) == {(None,), ("a/LICENCE",)}


def test_handles_empty_input(spark):
    assert run_license_scan(spark, []).collect() == []
