"""Detect near-duplicate documents with SimHash (Charikar, 2002; Manku et al., 2007).

Texts are fingerprinted in one pass. Fingerprints are deduplicated first, so exact duplicates add no
search cost. :mod:`~tallyhouse.llm.hamming` links fingerprints within a given Hamming distance.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lower, lpad, struct, to_json
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import join_on_key, select_keyed_texts, row_key
from tallyhouse.llm.hamming import BITS, find_hamming_links
from tallyhouse.llm.workspace import materialize_result, workspace
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import skew_join

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: Column, shingle: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each run of ``shingle``
    words, or the whole text if shorter, is joined with spaces and hashed with XXH64. A fingerprint
    bit is set if it is set in more than half of the hashes. Null or blank texts return 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text or b"", shingle) for text in texts.to_pylist()], pa.int64()
        )

    return arrow_udf(hash_batch, "bigint")(text.cast("binary"))


def group_near_duplicates(
    documents: DataFrame, shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Group the documents that are connected by fingerprints at most ``distance`` bits apart.

    Adds ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest id in the group),
    replacing existing columns with those names. Null and empty texts have fingerprint zero and are
    matched as usual. Rows with duplicate ids are grouped by their own texts. Rows with null ids can
    connect other rows, but ``component_id`` is null only if every id in the group is null.
    """
    groups = _find_duplicate_groups(documents, shingle, distance)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), BITS // 4, "0")).alias(
        "fingerprint"
    )
    annotations = groups.select(
        "key", fingerprint_hex, col("leader.id").alias("component_id")
    )
    return join_on_key(documents, annotations, row_key())


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by :func:`group_near_duplicates`.

    Keeps the row with the smallest id, nulls last. Ties are broken by a hash of the row's content.
    """
    representatives = _find_duplicate_groups(documents, shingle, distance).filter(
        col("key") == col("leader")
    )
    keyed_rows = documents.select(row_key().alias("key"), struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.hash(to_json("row")))
    )
    ranked = keyed_rows.join(representatives.select("key"), "key").withColumn(
        "place", row_number
    )
    return ranked.filter(col("place") == 1).select("row.*")


def _find_duplicate_groups(
    documents: DataFrame, shingle: int, distance: int
) -> DataFrame:
    """Return each distinct ``key`` with its ``fingerprint`` and group representative ``leader``."""
    with workspace(documents.sparkSession, "simhash") as ws:
        hashed = select_keyed_texts(documents).withColumn(
            "fingerprint", simhash(col("text"), shingle)
        )
        members = ws.store(hashed.select("key", "fingerprint").distinct())
        fingerprints = ws.store(members.select("fingerprint").distinct())
        components = connected_components(
            find_hamming_links(fingerprints, distance, ws)
        )

        clustered = members.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        clustered = clustered.withColumn("root", coalesce("root", "fingerprint"))
        min_key = F.min(struct(col("key.id").isNull(), "key"))["key"]
        representatives = clustered.groupBy("root").agg(min_key.alias("leader"))
        return materialize_result(
            skew_join(clustered, representatives, ["root"]).drop("root"),
            "near-duplicates",
        )


def _simhash(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
