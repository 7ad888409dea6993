"""Corpus pipeline tests. The low-quality documents are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.schemas import LONG, TEXT, build_schema
from tallyhouse.sources.tables import create_local_df
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    to_multiset,
    collect_multiset,
    generate_text,
    with_conflicting_columns,
)

STORED_DOCUMENT_SCHEMA = build_schema(
    DOCUMENT_SCHEMA, lang=TEXT, source=TEXT, n_chars=LONG
)
QUESTION = generate_text(500, 20)


def stored(spark, rows: list[tuple]):
    return create_local_df(
        spark,
        [(*row, "en", None, len(row[1] or "")) for row in rows],
        STORED_DOCUMENT_SCHEMA,
    )


@pytest.fixture
def data_dir(tmp_path) -> str:
    labels = {"doc_id": range(40), "quality": [int(n < 30) for n in range(40)]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    clean = {n: generate_text(n, 200) for n in range(30)}
    low_quality = {
        n: generate_text(n, 200).replace(" ", " | ") for n in range(30, 45)
    } | {45: None}
    duplicates = {50: clean[1], 51: clean[2].replace(" ", "\n", 3)}
    overlapping = {
        60: f"{generate_text(60, 150)} {generate_text(3, 60)}",
        61: generate_text(4, 50),
    }
    contaminated = {70: f"{generate_text(70, 99)} {QUESTION}"}
    rows = list((clean | low_quality | duplicates | overlapping | contaminated).items())
    stored(spark, rows + rows[:5]).write.parquet(f"{data_dir}/documents.parquet")

    packed_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/stages")

    trimmed = {60: generate_text(60, 150)}
    for stage_name, expected in {
        "quality": [
            *(clean | duplicates | overlapping | contaminated).items(),
            *rows[:5],
        ],
        "near_duplicates": (clean | overlapping | contaminated).items(),
        "repeated_passages": (clean | trimmed | contaminated).items(),
        "decontamination": (clean | trimmed).items(),
    }.items():
        stage_df = spark.read.parquet(f"{data_dir}/stages/{stage_name}")
        assert stage_df.schema == STORED_DOCUMENT_SCHEMA
        assert collect_multiset(stage_df, "*") == collect_multiset(
            stored(spark, expected), "*"
        )
    assert collect_multiset(packed_df, "doc_id") == to_multiset(
        [n] for n in clean | trimmed
    )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality", [None, 103, 103, 103, 104]),
        ("near_duplicates", [None, 101, 103, 103, 104]),
        ("repeated_passages", [None, 101, 102, 103, 103, 103, 104]),
        ("decontamination", [None, 101, 102, 103, 103, 103, 104]),
        ("packing", [None, 101, 102, 103, 103, 103, 104]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, data_dir, name, ids
):
    rows = [
        (None, generate_text(1, 60)),
        (101, None),
        (102, ""),
        (103, generate_text(2, 60)),
        (103, generate_text(2, 60)),
    ]
    rows += [(103, generate_text(3, 60)), (104, generate_text(4, 50_000))]
    docs_df = with_conflicting_columns(
        stored(spark, rows), "keep", "n_removed", "contaminated", "ids", "offset"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.columns == STORED_DOCUMENT_SCHEMA.names
    assert collect_multiset(result_df, "doc_id") == to_multiset([n] for n in ids)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, data_dir, monkeypatch, capsys
):
    stage_calls = []

    def make_filter_stage(condition: str):
        def stage(spark, docs_df, sf_dir):
            stage_calls.append(condition)
            return docs_df.filter(condition)

        return stage

    stored(spark, [(n, "text") for n in range(9)]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    output_dir = f"{data_dir}/stages"
    failing_condition = "doc_id < 8 OR raise_error('interrupted') IS NULL"
    stages = [
        ("first", make_filter_stage("doc_id > 0")),
        ("second", make_filter_stage(failing_condition)),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, output_dir)

    stages[1] = ("second", make_filter_stage("doc_id > 6"))
    corpus_pipeline.main([data_dir, output_dir, "--resume"])
    assert capsys.readouterr().out.splitlines()[-2:] == [
        "first: 8 rows",
        "second: 2 rows",
    ]
    resumed_df = corpus_pipeline.run(spark, data_dir, output_dir, resume=True)
    assert collect_multiset(resumed_df, "doc_id") == to_multiset([[7], [8]])
    assert stage_calls == ["doc_id > 0", failing_condition, "doc_id > 6"]


def test_all_stages_handle_empty_corpus(spark, data_dir):
    stored(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
