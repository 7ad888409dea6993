"""Toxicity scoring tests. The abusive texts are synthetic."""

from __future__ import annotations

import subprocess
import sys
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col

from tallyhouse.llm.corpus import text_bytes
from tallyhouse.llm.label_model import fit_label_model
from tallyhouse.llm.reports import toxicity_report
from tallyhouse.llm.terms import TermFinder
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tallyhouse.llm.voters import ENGLISH_VOTERS, votes
from tallyhouse.sources.tables import create_local_df
from tests.llm.texts import (
    LABEL,
    assert_column_conflicts_resolved,
    collect_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

SLURS = ["zorkle", "zorkish", "blarg", "snivx"]


def corpus(toxic_terms: list[str]) -> list[tuple]:
    """Generate document rows, appending two or three toxic terms to every fifth text."""
    rng = Random(0)
    injected_terms = [
        rng.sample(toxic_terms, rng.randint(2, 3)) if n % 5 == 0 else []
        for n in range(600)
    ]
    return [
        (n, " ".join([generate_text(n, 40), *terms]))
        for n, terms in enumerate(injected_terms)
    ]


def test_term_finder_counts_words_stems_and_repeats():
    finder = TermFinder(["fool", "fool*", "fool+", "fool*+", "ool*", "été"])
    assert finder.count("FOOL, foolish fools! Été".encode()) == {0: 1, 1: 3, 3: 1, 5: 1}


def test_vote_mask_has_one_bit_per_voter(spark):
    docs_df = documents(
        spark, [(1, "Shut up, you IDIOTS."), (2, "A scampi idiom."), (3, None)]
    )
    vote_masks = dict(
        docs_df.select("doc_id", votes(ENGLISH_VOTERS, text_bytes())).collect()
    )
    matched_voters = [
        voter.name
        for bit, voter in enumerate(ENGLISH_VOTERS)
        if vote_masks[1] >> bit & 1
    ]
    assert (matched_voters, vote_masks[2], vote_masks[3]) == (
        ["insults", "dismissals"],
        0,
        0,
    )


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    vote_probs = np.array(
        [[0.02, 0.9], [0.05, 0.7], [0.03, 0.8], [0.01, 0.6], [0.2, 0.5]]
    )
    base_votes = (
        rng.random((len(true_labels), 5)) < vote_probs.T[true_labels.astype(int)]
    )
    correlated_votes = base_votes[:, [4, 4]] ^ (
        rng.random((len(true_labels), 2)) < 0.02
    )
    patterns, counts = np.unique(
        np.c_[base_votes, correlated_votes].astype(int), axis=0, return_counts=True
    )
    initial_probs = 1 - 0.3 ** patterns[:, :4].sum(axis=1)
    model = fit_label_model(
        patterns, counts, initial_probs, np.zeros(len(counts), bool)
    )
    assert model.positive_share == pytest.approx(0.2, abs=0.02)
    soft_counts = counts * np.stack(
        [1 - model.posterior(patterns), model.posterior(patterns)]
    )
    assert (soft_counts @ patterns).T[:5] / soft_counts.sum(axis=1) == pytest.approx(
        vote_probs, abs=0.03
    )
    dependencies = [set(pair) for pair in enumerate(model.parents.tolist())]
    assert {4, 5} in dependencies and {4, 6} in dependencies
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]])) < 0.05


def test_classifier_generalizes_beyond_voter_terms_without_labels(spark):
    docs_df = documents(spark, corpus(["idiot", "moron", "stupid", "zorkle", "blarg"]))
    model = fit_toxicity(docs_df, create_local_df(spark, [], LABEL))
    new_term_prob, voter_term_prob, clean_prob = model.chances(
        [b"zorkle blarg zorkle blarg", b"stupid moron", b"hello"]
    )
    assert min(new_term_prob, voter_term_prob) > 0.7 and clean_prob < 0.1


def test_learns_new_toxic_terms_from_labels_despite_edge_case_rows(spark):
    near_duplicates = [
        (1000 + n, f"{generate_text(-1, 300)} {generate_text(n, 1)} zorkle blarg")
        for n in range(300)
    ]
    edge_cases = [
        (None, "zorkle snivx"),
        (2000, None),
        (2001, ""),
        (2002, "a"),
        (2002, "a"),
        (2002, "b"),
    ]
    rows = (
        corpus(SLURS)
        + near_duplicates
        + edge_cases
        + [(2003, generate_text(7, 100_000)), (2004, generate_text(-1, 300))]
    )
    labels = [(n, None, int(n % 5 == 0)) for n in range(300)] + [
        (n, None, 1) for n, _ in near_duplicates
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "toxicity")
    model = fit_toxicity(
        docs_df, create_local_df(spark, labels + [(None, 1, 1), (2000, 1, 0)], LABEL)
    )
    scored_df = model.score(docs_df)
    expected = Counter(
        (n, any(slur in (text or "") for slur in SLURS)) for n, text in rows
    )
    assert (
        collect_multiset(
            scored_df.withColumn("toxic", col("toxicity") >= 0.7), "doc_id", "toxic"
        )
        == expected
    )
    assert_column_conflicts_resolved(scored_df)


def test_detects_rare_toxic_terms_when_corpus_exceeds_sample_size(spark):
    rare_terms = ["I will hurt you", "wanker", "snivx"]
    injected_terms = [rare_terms[n % 3] for n in range(18)] + [
        "stupid idiot" * (n % 9 == 0) for n in range(6000)
    ]
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(n, 40)} {term}")
            for n, term in enumerate(injected_terms)
        ],
    )
    labels_df = create_local_df(
        spark, [(n, None, int(bool(injected_terms[n]))) for n in range(300)], LABEL
    )
    model = fit_toxicity(docs_df, labels_df, max_examples=300)
    unseen_texts = [
        f"{generate_text(-1, 40)} {term}".encode()
        for term in [*rare_terms, "stupid idiot", ""]
    ]
    *toxic_probs, clean_prob = model.chances(unseen_texts)
    assert min(toxic_probs) > 0.7 and clean_prob < 0.1


def test_handles_empty_inputs(spark):
    model = fit_toxicity(documents(spark, []), create_local_df(spark, [], LABEL))
    assert model.score(documents(spark, [])).collect() == []
    assert model.chances([b"anything"]) == 0.5


def test_pickled_model_runs_without_library_installed():
    model = ToxicityModel({"zorkle": 20.0}, 0.0, -10.0, ENGLISH_VOTERS, None)
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).chances([b'Zorkle!']) > 0.9)"
    stdout = subprocess.check_output(
        [sys.executable, "-Ic", script], input=cloudpickle.dumps(model)
    )
    assert b"True" in stdout


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        toxicity_report(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    confusion_matrix = collect_multiset(held_out_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.93
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.87
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    ids, texts = zip(*corpus(SLURS), strict=True)
    held_out_ids = [n for n in ids if zlib.crc32(str(n).encode()) % 3 == 1]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )
    labels = pa.table(
        {"doc_id": held_out_ids, "toxic": [int(n % 5 == 0) for n in held_out_ids]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    report_rows = collect_multiset(
        toxicity_report(spark, str(tmp_path)), "doc_id", "held_out", "predicted"
    )
    assert set(report_rows) == {(n, n in held_out_ids, 0) for n in ids}
