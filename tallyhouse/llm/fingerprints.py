"""Lempel-Ziv phrase fingerprints that approximate compression similarity (Raff et al., 2017).

Text is parsed as in LZ78: each phrase is the shortest substring not yet in the dictionary. Texts
that compress well together have heavily overlapping dictionaries. A fingerprint is a bottom-k
sketch, the smallest 32-bit phrase hashes encoded as Base64. Comparing two fingerprints estimates
the Jaccard similarity of their dictionaries. No shuffle is required.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh32_intdigest

from tallyhouse.llm.arrays import find_run_starts
from tallyhouse.llm.corpus import prepare, text_bytes, with_struct_fields

SIGNATURE_SIZE = 128

_HASH_DTYPE = np.dtype("<u4")


def fingerprint_texts(
    df: DataFrame, compare_with: Sequence[str] = (), size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, and compare it with the row's other text columns.

    Each column ``NAME`` in ``compare_with`` adds ``NAME_fingerprint`` and the similarity score
    ``near_NAME``. Existing columns with these names are replaced. Fingerprints depend only on the
    full text and ``size``, the number of hashes kept, so duplicate rows get the same one. Null or
    empty text gets an empty fingerprint, which has similarity 1 to itself and 0 to any other.
    """
    fields = {"fingerprint": pa.string()}
    for name in compare_with:
        fields |= {f"{name}_fingerprint": pa.string(), f"near_{name}": pa.float64()}
    result_type = pa.struct(fields)

    def compare(*columns: pa.Array) -> pa.Array:
        texts = [column.to_pylist() for column in columns]
        signatures = {
            text: _compute_signature(text, size) for text in set().union(*texts)
        }
        results = []
        for signature, *others in zip(
            *(map(signatures.get, column) for column in texts), strict=True
        ):
            result = [b64encode(signature)]
            for other in others:
                result += [b64encode(other), _estimate_jaccard(signature, other, size)]
            results.append(tuple(result))
        return pa.array(results, result_type)

    prepare(df.sparkSession)
    text_cols = map(text_bytes, ["text", *compare_with])
    return with_struct_fields(
        df, arrow_udf(compare, from_arrow_type(result_type))(*text_cols)
    )


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Return the similarity (0 to 1) of stored fingerprints built with ``size``; null if either is null."""

    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        def score_pair(*pair: str | None) -> float | None:
            if None in pair:
                return None
            return _estimate_jaccard(
                *(np.frombuffer(b64decode(encoded), _HASH_DTYPE) for encoded in pair),
                size,
            )

        return pa.array(
            map(score_pair, left_batch.to_pylist(), right_batch.to_pylist()),
            pa.float64(),
        )

    return arrow_udf(compare, "double")(left, right)


def build_phrase_dictionary(text: str) -> set[str]:
    """Parse the text into its LZ78 phrase dictionary."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def _compute_signature(text: bytes, size: int) -> np.ndarray:
    dictionary = build_phrase_dictionary(text.decode(errors="replace"))
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, dictionary)), _HASH_DTYPE, len(dictionary)
    )
    hashes.sort()
    return hashes[find_run_starts(hashes)[:size]]


def _estimate_jaccard(left: np.ndarray, right: np.ndarray, size: int) -> float:
    """Return the fraction of the union's ``size`` smallest hashes that appear in both signatures."""
    merged = np.sort(np.concatenate([left, right]))
    run_bounds = np.append(find_run_starts(merged), len(merged))
    sample_size = min(size, len(run_bounds) - 1)
    return (
        float(run_bounds[sample_size] - sample_size) / sample_size
        if sample_size
        else 1.0
    )
