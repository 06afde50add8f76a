"""Bottom-k sketches (Broder, 1997): the k smallest hash values of a set under a single hash function."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from faultlake.llm.batches import to_list_array, sizes_to_offsets
from faultlake.llm.shingles import Shingles


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`.
    Each sketch holds up to `sketch_size` hashes. `miss_chance` bounds the sketch filter's false negative probability
    for a pair exactly at the threshold; that probability drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-7

    @property
    def min_shared(self) -> int:
        """Minimum shared hashes in a full union sketch for a pair to be verified, derived from the binomial tail."""
        k, p = self.sketch_size, self.min_percent / 100
        tail_probs = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return max(1, sum(prob <= self.miss_chance for prob in tail_probs))


def sketch_texts(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[list[int], list[bytes], pa.Array]:
    """Return the size, 128-bit digest and bottom-k sketch of each text's shingle set."""
    hash_sets = Shingles(texts, similarity.shingle_words).hashed_sets()
    sketches = _sets_to_list_array(
        [hashes[: similarity.sketch_size] for hashes in hash_sets]
    )
    return (
        [len(hashes) for hashes in hash_sets],
        [xxhash.xxh3_128_digest(hashes) for hashes in hash_sets],
        sketches,
    )


def hash_texts(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[list[int], pa.Array]:
    """Return the size and all hashes of each text's shingle set."""
    hash_sets = Shingles(texts, similarity.shingle_words).hashed_sets()
    return [len(hashes) for hashes in hash_sets], _sets_to_list_array(hash_sets)


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(sets), sizes_to_offsets([len(values) for values in sets])
    )


def cluster_texts(
    texts: pa.Array, probes: Iterable[int], similarity: SimilarityConfig
) -> np.ndarray:
    """Return a connected component label for each text, using only matches that involve one of the `probes`.

    Every text must contain at least one word. Candidate pairs are filtered by their sketches, then verified against
    their full shingle sets. Pairs already in the same component are skipped.
    """
    shingles = Shingles(texts, similarity.shingle_words)
    sketches = _Sketches(shingles.hashed_sets(), similarity)
    exact_sets = _ExactSets(shingles.exact_sets(), similarity)
    labels = np.arange(len(texts))
    is_pending = np.ones(len(texts), bool)
    for probe in probes:
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[probe]))
        for matcher in (sketches, exact_sets):
            candidates = (
                matcher.similar(probe, candidates) if len(candidates) else candidates
            )
        if len(candidates):
            labels[np.isin(labels, labels[candidates])] = labels[probe]
    return labels


class _Sketches:
    def __init__(self, hash_sets: list[np.ndarray], similarity: SimilarityConfig):
        self._k = similarity.sketch_size
        self._min_shared = similarity.min_shared
        sketches = [hashes[: self._k] for hashes in hash_sets]
        self._sizes = np.array([len(sketch) for sketch in sketches])
        unique_hashes, hash_ids = np.unique(
            np.concatenate(sketches), return_inverse=True
        )
        self._values = np.full((len(sketches), self._k), len(unique_hashes))
        self._values[np.arange(self._k) < self._sizes[:, None]] = hash_ids
        self._n_values = len(unique_hashes) + 1

    def similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that may match `probe` based on their estimated Jaccard similarity.

        The k smallest hashes across two sketches are a sample of the union. The estimate is the fraction found in both.
        """
        probe_size = self._sizes[probe]
        rank_in_probe = np.zeros(self._n_values, np.int16)
        rank_in_probe[self._values[probe, :probe_size]] = np.arange(1, probe_size + 1)
        ranks = rank_in_probe[self._values[candidates]]
        overlaps = np.count_nonzero(ranks, axis=1)
        thresholds = self._min_shared * np.minimum(
            probe_size + self._sizes[candidates] - overlaps, self._k
        )
        passes_prefilter = overlaps * self._k >= thresholds

        ranks = ranks[passes_prefilter]
        rank_in_union = ranks + np.arange(1, self._k + 1) - np.cumsum(ranks > 0, axis=1)
        n_shared = np.count_nonzero((ranks > 0) & (rank_in_union <= self._k), axis=1)
        return candidates[passes_prefilter][
            n_shared * self._k >= thresholds[passes_prefilter]
        ]


class _ExactSets:
    def __init__(self, shingle_sets: list[np.ndarray], similarity: SimilarityConfig):
        self._sets = shingle_sets
        self._min_percent = similarity.min_percent
        self._sizes = np.array([len(shingle_ids) for shingle_ids in shingle_sets])
        self._n_shingles = max(shingle_ids[-1] for shingle_ids in shingle_sets) + 1

    def similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(self._n_shingles, bool)
        in_probe[self._sets[probe]] = True
        hits = in_probe[
            np.concatenate([self._sets[candidate] for candidate in candidates.tolist()])
        ]
        n_shared = np.add.reduceat(
            hits, sizes_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * n_shared
            >= self._min_percent
            * (self._sizes[probe] + self._sizes[candidates] - n_shared)
        ]
