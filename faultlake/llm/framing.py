"""Binary format of a token record. All numbers are little-endian.

    uint64  payload length
    uint32  masked CRC-32 of the length
    payload: int64 document id, bool id-present flag, uint8 bytes per token id (2 or 4), token ids
    uint32  masked CRC-32 of the payload

The length has its own checksum, so that corruption is detected before the length is used. Checksums are masked because
a plain CRC is weak on data with embedded CRCs, such as a record file nested inside another record.
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")
# The offset that LevelDB logs and TFRecord files add to a rotated checksum.
_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack((((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF)


def frame_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    bytes_per_token = 2 if token_ids.max(initial=0) < 2**16 else 4
    payload = (
        _HEADER.pack(doc_id or 0, doc_id is not None, bytes_per_token)
        + token_ids.astype(f"<u{bytes_per_token}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_record(file: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read the record at the current file position and return its document id and token ids."""
    (length,) = _LENGTH.unpack(_read_and_verify(file, _LENGTH.size))
    payload = _read_and_verify(file, length)
    doc_id, has_id, bytes_per_token = _HEADER.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=_HEADER.size
    )


def _read_and_verify(file: BinaryIO, size: int) -> bytes:
    data = file.read(size)
    if len(data) != size or file.read(_CHECKSUM.size) != masked_checksum(data):
        raise CorruptRecordError(
            "A token record is cut short or does not match its checksum"
        )
    return data
