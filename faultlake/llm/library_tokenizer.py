"""Tokenise text with the `tokenizers` library, using a cache when doing so cannot change the token ids."""

import json
import os
import re
import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from faultlake.llm.piece_cache import CachingEncoder


def _byte_set(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_ALPHANUMERIC = _byte_set(string.ascii_letters + string.digits)
_VISIBLE = _ALPHANUMERIC | _byte_set(string.punctuation)


def create_library_encoder(tokenizer_file: bytes) -> Callable[[pa.Array], pa.Array]:
    """Return a function for use in Spark tasks that encodes texts as token id lists, without adding special tokens."""
    return lambda texts: _encoder(tokenizer_file)(texts)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: bytes) -> Callable[[pa.Array], pa.Array]:
    # Disable tokenizer parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if _can_split_at_word_boundaries(json.loads(tokenizer_file)):
        return CachingEncoder(
            _find_word_boundaries,
            lambda pieces: encode([piece.decode() for piece in pieces]),
        ).encode
    return lambda texts: pa.array(encode(texts.to_pylist()), pa.list_(pa.int32()))


def _can_split_at_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with no added tokens that splitting could affect."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_boundary_sensitive_token = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"^\w|[\s.,]", token["content"])
        for token in config["added_tokens"]
    )
    alters_text = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or config["model"].get("dropout")
    )
    return bool(
        is_plain_byte_level and not has_boundary_sensitive_token and not alters_text
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer always splits, regardless of its Unicode version.

    There is a boundary before a space that follows a visible ASCII character or precedes an ASCII letter or digit, and
    before a full stop or comma that follows an ASCII letter or digit.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    inner_bytes = data[1:-1]
    space_offsets = np.flatnonzero(inner_bytes == ord(" ")) + 1
    is_boundary[space_offsets] = _VISIBLE.take(
        data.take(space_offsets - 1)
    ) | _ALPHANUMERIC.take(data.take(space_offsets + 1))
    punctuation_offsets = (
        np.flatnonzero((inner_bytes == ord(".")) | (inner_bytes == ord(","))) + 1
    )
    is_boundary[punctuation_offsets] = _ALPHANUMERIC.take(
        data.take(punctuation_offsets - 1)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
