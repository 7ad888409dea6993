from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.reports import contamination_report
from tallyhouse.schemas import LONG, TEXT, build_schema
from tallyhouse.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.texts import (
    to_multiset,
    assert_column_conflicts_resolved,
    collect_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = build_schema(item_id=LONG, text=TEXT)
RESULT_COLUMNS = ("n_words", "hit_spans", "item_ids", "n_hit", "contaminated")


def run_and_verify(spark, rows, items, window=10, **options):
    docs_df = with_conflicting_columns(documents(spark, rows), *RESULT_COLUMNS)
    result_df = find_contamination(
        docs_df, create_local_df(spark, items, ITEM_SCHEMA), window, **options
    )
    expected = [
        (*row, sum(end - start for start, end in row[2]), bool(row[2]))
        for row in brute_force.contamination(rows, items, window)
    ]
    assert collect_multiset(result_df, "doc_id", *RESULT_COLUMNS) == to_multiset(
        expected
    )
    return result_df


def test_flags_ten_word_overlap_but_not_nine(spark, stored_plans):
    item = "One two three four five six seven eight nine ten Éleven"
    rows = [
        (1, "so: ONE, two-three four_five six\nseven eight nine ten éleven"),
        (2, "one two three four five six seven eight nine 10"),
    ]
    result_df = run_and_verify(spark, rows, [(7, item)])
    assert set(collect_multiset(result_df, "doc_id", *RESULT_COLUMNS[:3])) == {
        (1, 12, ((1, 11),), (7,)),
        (2, 10, (), ()),
    }
    assert_column_conflicts_resolved(result_df)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(stored_plans)
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_finds_all_shared_ngrams_for_any_item_length(spark, max_broadcast_rows):
    rng = Random(1)

    def make_random_text(length: int, vocabulary: str) -> str:
        return " ".join(rng.choices(vocabulary, k=length))

    items = [
        (n, make_random_text(n, "abcdefgh"[: max(9 - n, 2)])) for n in range(1, 16)
    ] + [(20, "a " * 30)]
    rows = [
        (n, make_random_text(n, rng.choice(["ab", "abc", "abcdefgh"])))
        for n in range(90)
    ]
    run_and_verify(
        spark, rows + [(99, "a " * 99)], items, max_broadcast_rows=max_broadcast_rows
    )


def test_handles_nulls_duplicates_and_long_texts(spark):
    item_text = generate_text(1, 30)
    other_text = generate_text(2, 12)
    items = [
        (1, item_text),
        (1, item_text),
        (2, item_text),
        (None, other_text),
        (3, None),
        (4, " ?! "),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, item_text),
        (3, item_text),
        (3, other_text),
        (None, item_text),
        (None, "x"),
    ]
    run_and_verify(
        spark, rows + [(4, f"{generate_text(3, 100_000)} {item_text}")], items
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    run_and_verify(
        spark,
        [(codepoint, f"a{chr(codepoint)}B") for codepoint in [*range(260), 0x1F600]],
        [(1, "A b")],
    )


def test_handles_empty_inputs(spark):
    run_and_verify(spark, [(1, "a b")], [])
    run_and_verify(spark, [], [(1, "a b")])


def test_report_matches_brute_force_on_sample_corpus(spark, sample, sample_dir):
    rows = sample("documents", "doc_id", "text")
    items = sample("benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, spans, item_ids in brute_force.contamination(rows, items, 10):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        n_hit = sum(end - start for start, end in spans)
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert collect_multiset(
        contamination_report(spark, sample_dir), "*"
    ) == to_multiset(expected)
    assert any(row[-1] for row in expected)
