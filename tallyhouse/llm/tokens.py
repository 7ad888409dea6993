"""Encode text to the same token ids as ``tokenizers``, with a 3x faster path where it is safe."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# The pre-tokenization pattern that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Inputs that bypass tiktoken: very long runs, which it merges in quadratic time, and characters
# recent enough that the two libraries' Unicode tables may differ. The patterns are kept separate
# because a combined one would exceed the regex engine's automaton limit and cost more than encoding.
_FALLBACK_PATTERNS = (r"[^ ]{500}", r"[\s\v\x85\pZ]{200}", r"[^\pL\pM\pN\pP\pS\pZ\pC]")


class Encoder:
    """Encodes text with a tokenizer loaded from the contents of its JSON file.

    Uses ``tiktoken`` for plain byte-level BPE. Falls back to ``tokenizers`` for all other
    tokenizers, and for texts that match a fallback pattern or contain an added token.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._unusual = [*_FALLBACK_PATTERNS, *map(re.escape, added_tokens)]
        self._merger = (
            _merger(config, added_tokens) if _is_plain_byte_bpe(config) else None
        )

    def encode(self, texts: pa.Array) -> Iterator[list[int]]:
        """Yield the token ids of each text, without adding special tokens."""
        matches = [
            pc.match_substring_regex(texts, pattern) for pattern in self._unusual
        ]
        for text, needs_fallback in zip(
            texts.to_pylist(), np.any(matches, axis=0), strict=True
        ):
            if needs_fallback or self._merger is None:
                yield self._tokenizer.encode(text, add_special_tokens=False).ids
            else:
                yield self._merger.encode_ordinary(text)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for byte-level BPE with standard pre-tokenization and merges ordered by token id."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return False
    expected_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if not expected_options.items() <= pre_tokenizer.items():
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return bool((np.diff(merged_ids) > 0).all())


def _merger(config: dict, added_tokens: list[str]) -> tiktoken.Encoding:
    # The vocabulary stores printable bytes as is and maps the rest to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "byte-bpe",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
