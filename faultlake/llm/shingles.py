"""Word shingles for a batch of texts, as hashes for sketching and as exact ids for verification."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from faultlake.llm.batches import sizes_to_offsets

# The odd integer nearest to 2**64 divided by the golden ratio, a standard multiplier for hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Shingles:
    """Shingles of `width` consecutive words. Text is split on ASCII whitespace and A-Z is lowercased.

    A text with fewer than `width` words yields a single shingle of all its words. A text with no words yields none.
    """

    def __init__(self, texts: pa.Array, width: int):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        words = pc.dictionary_encode(tokens.flatten().filter(is_word))
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        n_words = np.bincount(text_indices, minlength=len(texts))

        # Word ids are 1-based. Each text is zero-padded so that a short text still fills one shingle.
        self._slots = np.zeros(len(text_indices) + width * len(texts), np.int32)
        self._slots[np.arange(len(text_indices)) + width * text_indices] = (
            words.indices.to_numpy() + 1
        )
        self._vocabulary = words.dictionary
        self._firsts = sizes_to_offsets(n_words + width)[:-1]
        self._counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        self._width = width

    def hashed_sets(self) -> list[np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in ascending order. Hashes are stable across batches."""
        word_bytes = self._vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.array(
            [0, *map(xxhash.xxh3_64_intdigest, word_bytes)], np.uint64
        )[self._slots]
        hashes = np.zeros(len(self._slots) - self._width + 1, np.uint64)
        for offset in range(self._width):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return self._per_text(hashes.view(np.int64))

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as collision-free dictionary ids, comparable only within this batch."""
        windows = np.ascontiguousarray(
            np.lib.stride_tricks.sliding_window_view(self._slots, self._width)
        )
        shingle_bytes = pa.Array.from_buffers(
            pa.binary(4 * self._width), len(windows), [None, pa.py_buffer(windows)]
        )
        return self._per_text(pc.dictionary_encode(shingle_bytes).indices.to_numpy())

    def _per_text(self, values: np.ndarray) -> list[np.ndarray]:
        sets = []
        for start, count in zip(self._firsts.tolist(), self._counts.tolist()):
            sorted_values = np.sort(values[start : start + count])
            is_first_occurrence = np.ones(count, bool)
            np.not_equal(
                sorted_values[1:], sorted_values[:-1], out=is_first_occurrence[1:]
            )
            sets.append(sorted_values[is_first_occurrence])
        return sets
