import io
import json
import shutil
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from faultlake.llm.framing import CorruptRecordError, frame_record, read_record
from faultlake.llm.library_tokenizer import create_library_encoder
from faultlake.llm.queries import TOKENIZER_FILE
from faultlake.llm.token_records import (
    read_index,
    read_token_records,
    write_token_records,
)
from faultlake.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    generate_pretokenizer_edge_cases,
    add_conflicting_columns,
)


def get_reference_token_ids(tokenizer_json, texts):
    encodings = Tokenizer.from_buffer(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(
    "name, changes",
    [
        (TOKENIZER_FILE, {}),
        (TOKENIZER_FILE, {"normalizer": {"type": "NFKC"}}),
        ("word_bpe_49k.json", {}),
    ],
)
def test_cached_encoder_matches_reference_token_ids(name, changes):
    tokenizer_json = json.dumps(
        {**json.loads(read_vocabulary(name)), **changes}
    ).encode()
    texts = [
        *generate_pretokenizer_edge_cases(4000),
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    assert create_library_encoder(tokenizer_json)(
        pa.array(texts)
    ).to_pylist() == get_reference_token_ids(tokenizer_json, texts)


def test_record_matches_documented_binary_format():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    payload = struct.pack("<q?BHH", -7, True, 2, 1, 65535)
    length = struct.pack("<Q", 14)
    assert frame_record(-7, np.array([1, 65535])) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)
    doc_id, token_ids = read_record(io.BytesIO(frame_record(None, np.array([65536]))))
    assert (doc_id, token_ids.tolist()) == (None, [65536])


def test_read_record_detects_bit_flips_and_truncation():
    record = frame_record(1, np.arange(5))
    # The records are intentionally corrupted.
    bit_flipped_records = [
        (int.from_bytes(record) ^ 1 << bit).to_bytes(len(record))
        for bit in range(8 * len(record))
    ]
    for corrupt_record in [
        *bit_flipped_records,
        *(record[:end] for end in range(len(record))),
    ]:
        with pytest.raises(CorruptRecordError):
            read_record(io.BytesIO(corrupt_record))


def test_records_are_written_in_order_and_support_shuffled_reads(spark, tmp_path):
    tokenizer_json = read_vocabulary(TOKENIZER_FILE)
    output_dir = tmp_path / "token records"
    texts = [
        *EDGE_CASE_TEXTS,
        prose(50_000, 1),
        *(prose(seed, seed) for seed in range(100)),
    ]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *((3 * i, text) for i, text in enumerate(texts)),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows[::-1]), "shard", "start"
    )
    write_token_records(
        docs_df,
        str(output_dir),
        create_library_encoder(tokenizer_json),
        end_id=0,
        shards=4,
    )

    token_ids = [
        [*ids, 0]
        for ids in get_reference_token_ids(
            tokenizer_json, [text or "" for _, text in rows]
        )
    ]
    expected = list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )
    shards = sorted((output_dir / "shards").iterdir())
    combined_stream = io.BytesIO(b"".join(shard.read_bytes() for shard in shards))
    assert [
        read_record(combined_stream)[1].tolist() for _ in rows
    ] == token_ids and not combined_stream.read()

    # Simulate an orphaned shard left by a failed task attempt.
    shutil.copy(shards[0], output_dir / "shards/000000000-lost.records")
    assert read_token_records(spark, str(output_dir)).collect() == expected
    shuffled = read_token_records(spark, str(output_dir), shuffle_seed=1).collect()
    assert shuffled != expected == sorted(shuffled, key=lambda row: row.start)
    assert (
        read_index(spark, str(output_dir)).select("shard").distinct().count()
        == len(shards)
        == 4
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    write_token_records(
        make_documents_df(spark, []),
        str(tmp_path),
        create_library_encoder(read_vocabulary(TOKENIZER_FILE)),
        0,
    )
    assert read_token_records(spark, str(tmp_path)).count() == 0
