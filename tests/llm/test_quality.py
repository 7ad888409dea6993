"""Quality scoring tests. The spam texts and sites are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.quality import score_quality, url_host, url_section
from tallyhouse.llm.reports import quality_report
from tallyhouse.schemas import TEXT, build_schema
from tallyhouse.sources.tables import create_local_df
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    LABEL,
    assert_column_conflicts_resolved,
    collect_multiset,
    generate_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = build_schema(DOCUMENT_SCHEMA, url=TEXT)


def generate_spam(seed: int, n_markers: int = 60) -> str:
    return generate_text(seed, 60).replace(" ", "$$$ ", n_markers)


def score(spark, pages: list[tuple], labels: list[tuple]):
    pages_df = with_conflicting_columns(
        create_local_df(spark, pages, PAGE_SCHEMA),
        "quality_score",
        "keep",
        "host_prior",
    )
    labels_df = create_local_df(spark, [(*label, None) for label in labels], LABEL)
    return score_quality(
        pages_df, labels_df, url_host(col("url")), url_section(col("url"))
    )


@pytest.fixture(scope="module")
def web(spark) -> dict:
    """Return scored rows by doc_id. Mixed labels make texts with ten spam markers ambiguous."""
    markers_by_section = {
        "good.example/a": 0,
        "fine.example/a": 0,
        "mixed.example/news": 0,
    }
    markers_by_section |= {
        "farm.example/a": 60,
        "junk.example/a": 60,
        "mixed.example/ads": 60,
    }
    pages, labels = [], []
    for site, n_markers in markers_by_section.items():
        for n in range(len(pages), len(pages) + 50):
            pages.append((n, generate_spam(n, n_markers), f"https://{site}/{n}"))
            labels.append((n, int(n_markers == 0)))
    pages += [
        (n, generate_spam(n, 10), f"https://unsure.example/a/{n}")
        for n in range(300, 340)
    ]
    labels += [(n, n % 2) for n in range(300, 340)]
    sites = [
        "WWW.good.example/a",
        "farm.example/a",
        "mixed.example/news",
        "mixed.example/ads",
    ]
    sites += ["tiny.example/a", "farm.example/new"]
    pages += [
        (1000 + n, generate_spam(1, 10), f"http://{site}/x")
        for n, site in enumerate(sites)
    ]
    pages += [(1006, generate_spam(2), "http://tiny.example/a/y")] * 500
    pages += [(1007, generate_text(3, 60), "http://farm.example/a/z")]
    return {row.doc_id: row for row in score(spark, pages, labels).collect()}


def test_ambiguous_page_is_classified_by_host_and_path_priors(web):
    assert len({web[n].text_score for n in range(1000, 1004)}) == 1
    assert [web[n].keep for n in range(1000, 1004)] == [True, False, True, False]


def test_sparse_site_shrinks_towards_parent_prior_despite_duplicates(web):
    spam_host_page = web[1001]
    sparse_host_page = web[1004]
    new_path_page = web[1005]
    assert spam_host_page.host_prior < 0.1 < 0.2 < sparse_host_page.host_prior < 0.5
    assert new_path_page.path_prior == pytest.approx(new_path_page.host_prior)


def test_quality_score_combines_path_prior_and_text_score(web):
    clean_on_spam_host = web[1007]
    assert (
        clean_on_spam_host.path_prior
        < clean_on_spam_host.quality_score
        < clean_on_spam_host.text_score
    )


def test_handles_nulls_duplicates_and_long_texts(spark):
    pages = [(n, generate_spam(n, 60 * (n % 4 == 0)), None) for n in range(80)]
    labels = [(n, int(n % 4 > 0)) for n in range(80)] + [(None, 0), (90, None)]
    edge_cases = [
        (90, None, ""),
        (91, " \n", "::"),
        (92, "Hi.", None),
        (92, "Hi.", None),
    ]
    edge_cases += [
        (92, generate_spam(1), None),
        (None, generate_text(2, 50), None),
        (93, generate_text(3, 100_000), None),
    ]
    scored_df = score(spark, pages + edge_cases, labels)
    expected = {(90, False): 1, (91, False): 1, (92, True): 2, (92, False): 1}
    expected |= {(None, True): 1, (93, True): 1}
    assert (
        collect_multiset(
            scored_df.filter("coalesce(doc_id, 99) >= 90"), "doc_id", "keep"
        )
        == expected
    )
    assert_column_conflicts_resolved(scored_df)


def test_handles_empty_inputs(spark):
    assert score(spark, [], [(1, 1)]).collect() == []
    assert collect_multiset(
        score(spark, [(1, generate_spam(1), None), (2, "b", None)], []), "keep"
    ) == {(True,): 2}


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    pages_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        pages_df, labels_df.filter("doc_id % 2 = 0"), col("source"), col("lang")
    )
    confusion_matrix = collect_multiset(
        scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), "quality", "keep"
    )
    assert (
        confusion_matrix[1, True] + confusion_matrix[0, False]
        >= 0.99 * confusion_matrix.total()
    )


def test_report_scores_every_document(spark, sample, sample_dir):
    report_df = quality_report(spark, sample_dir).dropna()
    assert sorted(collect_multiset(report_df, "doc_id").elements()) == sorted(
        sample("documents", "doc_id")
    )
