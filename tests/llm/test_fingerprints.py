from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.llm.fingerprints import (
    fingerprint_texts,
    fingerprint_similarity,
    build_phrase_dictionary,
)
from tallyhouse.schemas import build_string_schema
from tallyhouse.sources.tables import create_local_df
from tests.llm.texts import (
    assert_column_conflicts_resolved,
    collect_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)


def fingerprint_pairs(spark, pairs: list[tuple], **options):
    pairs_df = create_local_df(spark, pairs, build_string_schema("text", "other"))
    return fingerprint_texts(pairs_df, ["other"], **options)


def jaccard(left: str, right: str) -> float:
    return len(build_phrase_dictionary(left) & build_phrase_dictionary(right)) / len(
        build_phrase_dictionary(left) | build_phrase_dictionary(right)
    )


def test_phrase_dictionary_adds_shortest_unseen_phrases():
    assert build_phrase_dictionary("abababa茶a") == {"a", "b", "ab", "aba", "茶"}
    assert build_phrase_dictionary("") == set()


@pytest.mark.parametrize("size, error", [(100_000, 1e-12), (128, 0.14)])
def test_similarity_approximates_jaccard_of_phrase_dictionaries(spark, size, error):
    text = generate_text(0, 800)
    pairs = [
        (text, text[:offset] + generate_text(offset + 1, 800)[offset:])
        for offset in range(0, 5000, 500)
    ]
    for left, right, similarity in collect_multiset(
        fingerprint_pairs(spark, pairs, size=size), "text", "other", "near_other"
    ):
        assert similarity == pytest.approx(jaccard(left, right), abs=error)


def test_fingerprint_covers_end_of_long_text(spark):
    prefix = generate_text(1, 60_000)
    [row] = fingerprint_pairs(
        spark, [(prefix + generate_text(2, 60_000), prefix + generate_text(3, 60_000))]
    ).collect()
    assert 0.3 < row.near_other < 0.8
    assert len(row.fingerprint) == len(row.other_fingerprint) < 700


def test_null_is_treated_as_empty_and_identical_texts_score_one(spark):
    pairs = [(None, ""), ("", "x"), ("same", "same"), ("same", "same")]
    result_df = fingerprint_pairs(spark, pairs).withColumn(
        "equal", expr("fingerprint = other_fingerprint")
    )
    expected = {(None, 1.0, True): 1, ("", 0.0, False): 1, ("same", 1.0, True): 2}
    assert collect_multiset(result_df, "text", "near_other", "equal") == expected


def test_similarity_from_stored_fingerprints_matches_original_score(spark):
    result_df = fingerprint_pairs(
        spark, [(generate_text(1, 90), generate_text(1, 150)), ("", "")]
    ).withColumns(
        {
            "again": fingerprint_similarity("fingerprint", "other_fingerprint"),
            "unknown": fingerprint_similarity("fingerprint", lit(None).cast("string")),
        }
    )
    assert all(
        row.again == row.near_other and row.unknown is None
        for row in result_df.collect()
    )


def test_handles_extra_columns_null_ids_and_empty_input(spark):
    docs_df = with_conflicting_columns(documents(spark, [(None, "abc")]), "fingerprint")
    assert_column_conflicts_resolved(fingerprint_texts(docs_df))
    assert fingerprint_texts(documents(spark, [])).collect() == []
