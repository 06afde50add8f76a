"""Cache token ids for each distinct piece of text. Words repeat, so most pieces bypass the tokenizer."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultlake.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    get_utf8_buffers,
)

# A cache key is the piece's bytes followed by its length, so keys are unique. Pieces too long to fit are not cached.
_KEY_BYTES = 32
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, dtype=np.uint8)).view(
    np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IDS_PER_ENTRY = 6


class CachingEncoder:
    """Encode texts as token ids by splitting them into pieces and caching the results of `encode_pieces`.

    `pretokenize` takes UTF-8 bytes and text offsets, and returns piece offsets. The cache is an open-addressing hash
    table backed by flat arrays. It uses about 70 bytes per piece and supports vectorised batch lookups. The cache is
    cleared when it reaches `capacity` pieces.
    """

    def __init__(
        self,
        pretokenize: Callable[[np.ndarray, np.ndarray], np.ndarray],
        encode_pieces: Callable[[list[bytes]], Sequence[Sequence[int]]],
        capacity: int = 1 << 21,
    ):
        self._cut = pretokenize
        self._encode_pieces = encode_pieces
        self._slot_bits = (2 * capacity - 1).bit_length()
        self._slots = np.zeros(1 << self._slot_bits, np.int32)
        # Entries are 1-indexed so that 0 marks an empty slot. Entry n's token ids are _ids[_ends[n - 1]:_ends[n]].
        self._keys = np.zeros((capacity, _KEY_BYTES // 8), np.uint64)
        self._ends = np.zeros(capacity, np.int32)
        self._ids = np.zeros(capacity * _IDS_PER_ENTRY, np.int32)
        self._size = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = get_utf8_buffers(texts)
        piece_offsets = self._cut(data, text_offsets)
        pieces = pc.dictionary_encode(to_binary_array(data, piece_offsets))
        id_buffer, starts, counts = self._look_up(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        ids, offsets = _gather(id_buffer, starts.take(indices), counts.take(indices))
        return to_list_array(ids, offsets[np.searchsorted(piece_offsets, text_offsets)])

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flattened token ids, start offsets and token counts for distinct pieces, encoding any cache misses."""
        keys, is_cacheable = _build_cache_keys(pieces)
        entries = self._find(keys)
        hits = np.flatnonzero(entries)
        misses = np.flatnonzero(entries == 0)
        cached_starts = self._ends[entries[hits] - 1]
        cached_ids, cached_offsets = _gather(
            self._ids, cached_starts, self._ends[entries[hits]] - cached_starts
        )

        encoded = self._encode_pieces(pieces.take(misses).to_pylist())
        new_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        new_offsets = sizes_to_offsets(list(map(len, encoded)))
        should_cache = is_cacheable[misses]
        self._remember(
            keys[misses[should_cache]],
            *_gather(
                new_ids,
                new_offsets[:-1][should_cache],
                np.diff(new_offsets)[should_cache],
            )
        )

        starts, counts = np.empty((2, len(pieces)), np.int64)
        starts[hits], counts[hits] = cached_offsets[:-1], np.diff(cached_offsets)
        starts[misses], counts[misses] = new_offsets[:-1] + len(cached_ids), np.diff(
            new_offsets
        )
        return np.concatenate([cached_ids, new_ids]), starts, counts

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.T:
            hashes = ((hashes ^ (hashes >> np.uint64(29))) + part) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self._slot_bits)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's entry index, or 0 on a cache miss."""
        result = np.zeros(len(keys), np.int32)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            entries = self._slots.take(slots)
            is_match = (
                self._keys.take(entries, axis=0) == keys.take(pending, axis=0)
            ).all(axis=1)
            result[pending[is_match]] = entries[is_match]
            is_collision = (entries != 0) & ~is_match
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)
        return result

    def _remember(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        if len(keys) >= len(self._keys) or len(ids) > len(self._ids):
            return
        if self._size + len(keys) >= len(self._keys) or self._ends[self._size] + len(
            ids
        ) > len(self._ids):
            self._slots[:], self._size = 0, 0
        write_offset = self._ends[self._size]
        entries = np.arange(self._size + 1, self._size + 1 + len(keys))
        self._keys[entries], self._ends[entries] = keys, write_offset + offsets[1:]
        self._ids[write_offset : write_offset + len(ids)] = ids
        self._size += len(keys)

        slots = self._home_slots(keys)
        while len(entries):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            is_collision = self._slots[slots] != entries
            entries = entries[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)


def _build_cache_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return cache keys and a mask of cacheable pieces. An oversized piece's key never matches a cached key."""
    data, offsets = get_utf8_buffers(pieces)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, _KEY_BYTES)[
        offsets[:-1]
    ].view(np.uint64)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys, lengths < _KEY_BYTES


def _gather(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the given slices of `values`, and return the result with each slice's offset in it."""
    offsets = sizes_to_offsets(counts)
    indices = np.repeat(starts - offsets[:-1], counts)
    indices += np.arange(offsets[-1])
    return values.take(indices), offsets
