import base64
import random
import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from faultlake.llm import bpe
from faultlake.llm.batches import get_utf8_buffers
from faultlake.llm.piece_cache import CachingEncoder
from faultlake.llm.pretokenize import piece_offsets
from faultlake.llm.queries import RANK_FILE, bpe_round_trip
from faultlake.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    generate_pretokenizer_edge_cases,
    add_conflicting_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary(RANK_FILE)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    token_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    ).encode_ordinary


def test_pretokenizer_matches_reference_regex():
    texts = generate_pretokenizer_edge_cases(5000)
    data, offsets = get_utf8_buffers(pa.array(texts))
    boundaries = piece_offsets(data, offsets)
    actual = [
        data[start:end].tobytes().decode()
        for start, end in zip(boundaries, boundaries[1:])
    ]
    assert actual == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_character_classes_match_tiktoken_for_all_code_points():
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for prefix, pattern in (("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")):
        matcher = tiktoken.Encoding(
            "test", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        data, offsets = get_utf8_buffers(
            pa.array([prefix + character for character in all_chars])
        )
        is_one_piece = ~np.isin(offsets[:-1] + 1, piece_offsets(data, offsets))
        matched_chars = "".join(all_chars[i] for i in np.flatnonzero(is_one_piece))
        assert matched_chars.encode() == bytes(matcher.encode_ordinary(all_chars))


def test_token_ids_match_tiktoken_and_round_trip(ranks, expected_ids):
    rng = random.Random(1)
    long_pieces = [
        "a" * 3001,
        " " * 999,
        "=-" * 700,
        "".join(rng.choices("theré漢", k=4000)),
    ]
    texts = [
        *generate_pretokenizer_edge_cases(3000),
        *long_pieces,
        *(text or "" for text in EDGE_CASE_TEXTS),
        "Привет, мир! مرحبا 你好",
    ]
    codec = bpe.ByteBpe(ranks)
    for _ in range(2):
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids[1:]).to_pylist() == [text.encode() for text in texts[1:]]


def test_encoding_is_correct_after_cache_overflow():
    cache_misses = []

    def encode_as_bytes(pieces):
        cache_misses.extend(pieces)
        return pieces

    encoder = CachingEncoder(piece_offsets, encode_as_bytes, capacity=64)
    for seed, count in enumerate([30, 30, 30, 200, 10]):
        texts = [prose(count, seed), "\0", "\0\0", "y" * 31, "y" * 32, "y" * 33]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]
    cache_misses.clear()
    encoder.encode(pa.array(texts))
    assert cache_misses == [b"y" * 32, b"y" * 33]


@pytest.mark.parametrize("unknown", [-1, 10**6])
def test_decode_rejects_unknown_token_id(ranks, unknown):
    with pytest.raises(IndexError):
        bpe.ByteBpe(ranks).decode(pa.array([[unknown]]))


def test_documents_round_trip_with_their_offsets(spark, ranks, expected_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, prose(2000, 1) * 150),
    ]
    encoded_df = bpe.encode_documents(
        add_conflicting_columns(make_documents_df(spark, rows), "token_ids"), ranks
    )
    decoded_rows = encoded_df.withColumn(
        "bytes", bpe.decode_token_ids("token_ids", ranks)
    ).collect()
    assert sorted(
        ((row.doc_id, row.bytes.decode()) for row in decoded_rows), key=str
    ) == sorted(((doc_id, text or "") for doc_id, text in rows), key=str)
    codec = bpe.ByteBpe(ranks)
    for row in decoded_rows:
        assert row.token_ids == expected_ids(row.bytes.decode())
        if mid := len(row.token_ids) // 2:
            assert (
                codec.decode(pa.array([row.token_ids[mid:]]))[0].as_py()
                == row.bytes[row.token_ends[mid - 1] :]
            )
    assert bpe.encode_documents(make_documents_df(spark, []), ranks).count() == 0


def test_decode_requires_one_offset_per_token(ranks):
    codec = bpe.ByteBpe(ranks)
    with pytest.raises(ValueError, match="exactly one offset"):
        codec.decode(codec.encode(pa.array(["a", "b"])), pa.array([[1, 1], []]))


def test_round_trip_validates_offsets(spark, tmp_path, monkeypatch):
    texts = [*EDGE_CASE_TEXTS, prose(50, 1)]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    digests = [
        row.decoded_sha256
        for row in sorted(bpe_round_trip(spark, str(tmp_path)).collect())
    ]
    assert digests == [sha256((text or "").encode()).hexdigest() for text in texts]

    encode = bpe.encode_documents
    shifted_ends = F.transform("token_ends", lambda end: end + 1)
    monkeypatch.setattr(
        bpe,
        "encode_documents",
        lambda *a, **kw: encode(*a, **kw).withColumn("token_ends", shifted_ends),
    )
    with pytest.raises(PythonException, match="does not end at its offset"):
        bpe_round_trip(spark, str(tmp_path)).collect()
