"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Unlike concatenate-and-chunk packing, this splits only documents longer than the sequence length::

    pieces = tokenize_and_split(documents, tokenizer_file)
    sequences = assemble_sequences(pack_pieces(pieces))

Token ids are stored in ``ids``, a binary column of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.corpus import prepare, text_or_empty
from tallyhouse.llm.tokens import Encoder
from tallyhouse.llm.workspace import materialize_result

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns only ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset), ``length`` and
    ``ids``. Only a document's first piece can be shorter than ``capacity``. A null or empty text
    yields a single one-token piece. Every row is processed, even if its id is null or duplicated.
    The tokenizer's JSON file only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in filter(len, batches):
            encoder = encoder or Encoder(tokenizer_json)
            pieces = []
            for doc_id, tokens in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = np.asarray(array("I", [*tokens, end_id]), "<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece_index, end in enumerate(ends):
                    start = max(end - capacity, 0)
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            end - start,
                            ids[start:end].tobytes(),
                        )
                    )
            yield pa.record_batch(list(zip(*pieces, strict=True)), schema=_PIECE_SCHEMA)

    prepare(documents.sparkSession)
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(_PIECE_SCHEMA))


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_size: int = 65_536
) -> DataFrame:
    """Assign each piece of ``length`` tokens a ``sequence_id`` and ``offset``, leaving no gaps.

    Existing columns with those names are replaced; others are preserved. Duplicate rows are packed
    separately. Both columns are null if ``length`` is null or outside 1 to ``capacity``.

    Pieces are hash-partitioned into shards of about ``shard_size`` rows and packed independently.
    Each shard approximates the corpus's length distribution, so packing efficiency is close to that
    of a single global pass. Only row ids and lengths are shuffled to the packing tasks.
    """
    indexed_pieces = materialize_result(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"), monotonically_increasing_id().alias("serial")
        ),
        "pieces",
    )
    num_shards = max(-(-indexed_pieces.count() // shard_size), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("serial", "ascending")])
        bin_ids, offsets = pack_best_fit(shard["length"].to_pylist(), capacity)
        sequence_ids = shard["serial"].take(bin_ids)
        return pa.table(
            {"serial": shard["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        indexed_pieces.select(
            "serial", "row.length", pmod(xxhash64("serial"), num_shards).alias("shard")
        )
        .where(col("length").between(1, capacity))
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "serial bigint, sequence_id bigint, offset bigint")
    )
    packed = indexed_pieces.join(
        materialize_result(assignments, "places"), "serial", "left"
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids`` and document offsets.

    Pieces with a null ``sequence_id`` are dropped.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough remaining capacity.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    bins = _BinCapacityTree(capacity)
    bin_ids, offsets = [], []
    for index, length in enumerate(lengths):
        bin_id, remaining = bins.take_tightest(length) or (index, capacity)
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            bins.put(bin_id, remaining - length)
    return bin_ids, offsets


class _BinCapacityTree:
    """A segment tree of bins keyed by remaining capacity. Each node holds its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room = [[] for _ in range(capacity)]

    def put(self, bin_id: int, remaining: int) -> None:
        self._with_room[remaining].append(bin_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin and return its id and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._with_room[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most_room[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )
