"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. Outputs are written to Parquet and read
back, which avoids recomputation and allows intermediate results to be inspected.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tallyhouse.llm.corpus import read_corpus_table, read_documents
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.packing import tokenize_and_split, pack_pieces
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.reports import default_tokenizer_file
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.workspace import materialize_table
from tallyhouse.session import build_session
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.scratch import create_scratch_dir

# Output columns of every stage except the last. Any other input columns are dropped.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null and blank texts.

    ``source`` is used as the host and ``lang`` as the path. Duplicate rows are either all kept or
    all dropped.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    scored = score_quality(docs, labels, col("source"), col("lang"))
    return scored.filter("keep").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null ids sort last. All null and blank texts form one group.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), shingle=3, distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose every word.

    ``n_chars`` is recomputed, and null text becomes empty. Rows with equal or null ids are not
    deduplicated against each other.
    """
    deduped = remove_repeated_passages(docs, window=50)
    all_words_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    result = deduped.filter(~all_words_removed).withColumn(
        "n_chars", length("text").cast("long")
    )
    return result.select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Null and empty texts never match."""
    flagged = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )
    return flagged.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a packed sequence.

    Null or empty text produces only the end token. Duplicate rows are each packed.
    """
    pieces = tokenize_and_split(docs, default_tokenizer_file())
    packed = pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage writes to a new subdirectory of ``output_dir`` named after the stage, which is
    published only once the write completes. ``output_dir`` defaults to a scratch directory that
    lasts until the application exits.

    With ``resume``, an interrupted run over the same data continues after the last completed
    stage. Otherwise, existing stage output raises ``FileExistsError``. Output is never overwritten.
    """
    output = SharedPath(
        spark, output_dir or create_scratch_dir(spark, "corpus-pipeline")
    )
    completed_indices = [
        i for i, (name, _) in enumerate(STAGES) if (output / name).exists()
    ]
    if completed_indices and not resume:
        raise FileExistsError(
            f"{output} holds an earlier run: resume it, or name another folder"
        )

    docs = read_documents(spark, sf_dir)
    remaining_stages = STAGES
    if completed_indices:
        (name, _), *remaining_stages = STAGES[completed_indices[-1] :]
        docs = spark.read.parquet(str(output / name))
    for name, stage in remaining_stages:
        with output.staging() as staging_dir:
            schema = materialize_table(
                stage(spark, docs, sf_dir), str(staging_dir / name)
            ).schema
            (staging_dir / name).publish_as(output / name)
        docs = spark.read.schema(schema).parquet(str(output / name))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="where each stage's table is written")
    parser.add_argument(
        "--resume", action="store_true", help="go on after the last whole stage"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    run(spark, args.data_dir, args.output_dir, args.resume)
    for name, _ in STAGES:
        stage_path = SharedPath(spark, args.output_dir) / name
        if stage_path.exists():
            print(f"{name}: {spark.read.parquet(str(stage_path)).count():,} rows")


if __name__ == "__main__":
    main()
