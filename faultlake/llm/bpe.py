"""Byte-level BPE encoding and decoding using a merge rank table. Neither operation requires a shuffle."""

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlake.llm.batches import (
    CHUNK_BYTES,
    iter_chunk_ranges,
    to_binary_array,
    get_list_buffers,
    map_texts,
    to_list_array,
    sizes_to_offsets,
    ship_library,
    get_utf8_buffers,
)
from faultlake.llm.piece_cache import CachingEncoder
from faultlake.llm.pretokenize import piece_offsets

_NO_RANK = 2**31
# Up to this length, a linear scan for the lowest-ranked pair is faster than maintaining a heap.
_SHORT_PIECE_BYTES = 64


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a rank file.

    Each line holds a base64-encoded token and its rank, which is also the token ID. All 256 bytes must be tokens.
    """

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        rank_to_token = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            [rank_to_token.get(rank) for rank in range(max(rank_to_token) + 1)],
            pa.large_binary(),
        )
        self._lengths = np.diff(get_utf8_buffers(self._tokens)[1])
        self._encoder = CachingEncoder(
            piece_offsets, lambda pieces: list(map(self.merge, pieces))
        )

    def merge(self, piece: bytes) -> list[int]:
        """Encode one piece as token IDs, merging the lowest-ranked pair first and breaking ties left to right."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        parts = (
            self._merge_short(piece)
            if len(piece) <= _SHORT_PIECE_BYTES
            else self._merge_long(piece)
        )
        return [self._ranks[part] for part in parts]

    def _merge_short(self, piece: bytes) -> list[bytes]:
        get_rank = self._ranks.get
        parts = [piece[i : i + 1] for i in range(len(piece))]
        ranks = [get_rank(piece[i : i + 2], _NO_RANK) for i in range(len(piece) - 1)]
        while ranks and (min_rank := min(ranks)) != _NO_RANK:
            i = ranks.index(min_rank)
            merged = parts[i] = parts[i] + parts.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = get_rank(merged + parts[i + 1], _NO_RANK)
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + merged, _NO_RANK)
        return parts

    def _merge_long(self, piece: bytes) -> list[bytes]:
        """Merge using a linked list of byte offsets and a min-heap of candidate pairs, skipping stale heap entries."""
        start_to_end = {i: i + 1 for i in range(len(piece))}
        end_to_start = {end: start for start, end in start_to_end.items()}
        heap = []

        def push_pair(middle: int) -> None:
            if middle in end_to_start and middle in start_to_end:
                start = end_to_start[middle]
                end = start_to_end[middle]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for middle in range(1, len(piece)):
            push_pair(middle)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if start_to_end.get(start) == middle and start_to_end.get(middle) == end:
                del start_to_end[middle], end_to_start[middle]
                start_to_end[start], end_to_start[end] = end, start
                push_pair(start)
                push_pair(end)
        return [piece[start:end] for start, end in start_to_end.items()]

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._encoder.encode(texts)

    def token_ends(self, token_ids: pa.Array) -> pa.Array:
        """Return each token's end offset within its text, in UTF-8 bytes."""
        ids, offsets = get_list_buffers(token_ids)
        ends = sizes_to_offsets(self._lengths.take(ids))
        return to_list_array(
            (ends[1:] - np.repeat(ends[offsets[:-1]], np.diff(offsets))).astype(
                np.int32
            ),
            offsets,
        )

    def decode(
        self, token_ids: pa.Array, token_ends: pa.Array | None = None
    ) -> pa.Array:
        """Decode each list of token IDs to bytes. Null lists are treated as empty, and unknown IDs raise an error.

        If `token_ends` is given, raise an error unless it matches the token end offsets in the decoded bytes.
        """
        ids, offsets = get_list_buffers(token_ids)
        if token_ends is not None:
            expected_ends, expected_offsets = get_list_buffers(token_ends)
            if not np.array_equal(offsets, expected_offsets):
                raise ValueError("Each token needs exactly one offset")
        decoded = [pa.array([], pa.binary())]
        for start, end in iter_chunk_ranges(offsets, CHUNK_BYTES):
            tokens = self._tokens.take(ids[offsets[start] : offsets[end]])
            if tokens.null_count:
                raise IndexError("A token id is not in the vocabulary")
            data, token_offsets = get_utf8_buffers(tokens)
            text_offsets = token_offsets[offsets[start : end + 1] - offsets[start]]
            if token_ends is not None:
                actual_ends = token_offsets[1:] - np.repeat(
                    text_offsets[:-1], np.diff(offsets[start : end + 1])
                )
                if not np.array_equal(
                    actual_ends, expected_ends[offsets[start] : offsets[end]]
                ):
                    raise ValueError("A token does not end at its offset")
            decoded.append(to_binary_array(data, text_offsets).cast(pa.binary()))
        return pa.concat_arrays(decoded)


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> ByteBpe:
    """Return the worker process's shared codec so that its cache is reused across tasks."""
    return ByteBpe(rank_file)


def encode_documents(
    docs_df: DataFrame, rank_file: bytes, with_offsets: bool = True
) -> DataFrame:
    """Tokenize each document in full, returning `doc_id`, `token_ids` and, if `with_offsets` is set, `token_ends`.

    `token_ends` holds end byte offsets, which map any token span back to its source text. Special tokens are not
    recognized and are encoded as ordinary text. Null or empty texts produce no tokens. Duplicate rows are each encoded,
    `doc_id` may be null, and other columns are ignored.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = _get_codec(rank_file).encode(texts)
        return [ids, _get_codec(rank_file).token_ends(ids)] if with_offsets else [ids]

    result_ddl = (
        "token_ids array<int>, token_ends array<int>"
        if with_offsets
        else "token_ids array<int>"
    )
    return map_texts(docs_df, "text", encode, result_ddl, keep=["doc_id"])


def decode_token_ids(
    token_ids: str | Column, rank_file: bytes, token_ends: str | Column | None = None
) -> Column:
    """Decode a column of token ID arrays to bytes.

    A complete text decodes to valid UTF-8, but a partial token span may end mid-character. If `token_ends` is given,
    decoding fails unless it matches the token end offsets in the decoded bytes.
    """
    ship_library(SparkSession.active().sparkContext)

    @F.arrow_udf("binary")
    def decode(*arrays: pa.Array) -> pa.Array:
        return _get_codec(rank_file).decode(*arrays)

    return decode(token_ids) if token_ends is None else decode(token_ids, token_ends)
