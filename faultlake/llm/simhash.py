"""64-bit SimHash (Charikar, STOC 2002) of sliding word windows, and index keys for Hamming distance search.

Uses only built-in functions. A fingerprint bit is set if it is set in a majority of the window's shingle hashes. The 64
one-byte counters are packed into eight longs (lanes), so merging two sets of counts takes eight additions. Counts are
pre-aggregated into tiles of one stride, and a window sums a few consecutive tiles, so its cost is independent of its
length.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.llm.columns import pairwise, window_starts

_LANES = range(8)
_BYTE_LSB_MASK = 0x0101010101010101
_TILES = 3
BLOCKS = 4
_BLOCK_BITS = 64 // BLOCKS


@dataclass(frozen=True)
class WindowShape:
    """A sliding window of `tiles * stride` shingles, each `width` words long, that advances by `stride` words."""

    width: int
    stride: int
    tiles: int

    @property
    def words(self) -> int:
        return self.tiles * self.stride + self.width - 1

    @property
    def min_passage(self) -> int:
        """The minimum passage length, in words, that contains a full window regardless of alignment."""
        return self.words + self.stride - 1


# Sorted by ascending `min_passage`. The longest window has 72 shingles, so each count fits in a signed byte.
SHAPES = (
    WindowShape(1, 1, 1),
    *(WindowShape(2, 1, tiles) for tiles in range(1, _TILES)),
    *(WindowShape(2, stride, _TILES) for stride in (1, 2, 3, 6, 12, 24)),
)


def get_shape_index(n_words: Column) -> Column:
    """Return the `SHAPES` index of the longest window guaranteed to fit in a passage of `n_words`, or -1 if empty."""
    return (
        reduce(
            operator.add,
            ((n_words >= shape.min_passage).cast("int") for shape in SHAPES),
        )
        - 1
    )


def window_fingerprints(
    df: DataFrame, words_col: str, shape_indices: Sequence[int]
) -> DataFrame:
    """Explode `df` to one row per window of each shape, adding `shape`, `place` (word offset) and `fingerprint`."""
    hashes = {
        "hashes_1": F.transform(words_col, lambda word: F.xxhash64(word)),
        "hashes_2": pairwise(
            F.col(words_col), 1, lambda left, right: F.xxhash64(left, right)
        ),
    }
    tiled, shape_structs = df.withColumns(hashes), []
    for index in shape_indices:
        shape = SHAPES[index]
        tiled = _with_bit_counts(tiled, shape.width, shape.stride)
        shape_fields = {"shape": index, "stride": shape.stride, "tiles": shape.tiles}
        votes = F.col(f"votes_{shape.width}_{shape.stride}").alias("votes")
        shape_structs.append(
            F.struct(
                *(F.lit(value).alias(name) for name, value in shape_fields.items()),
                votes,
            )
        )

    tiles, votes, first_tile = F.col("tiles"), F.col("votes"), F.col("first_tile")
    by_shape = tiled.select(*df.columns, F.inline(F.array(*shape_structs)))
    windows = by_shape.withColumn("first_tile", F.explode(window_starts(votes, tiles)))

    tiles_per_shape = [SHAPES[index].tiles for index in shape_indices]
    zero_tile = _build_lane_struct(lambda lane: F.lit(0).cast("bigint"))
    tile_cols = {
        f"tile_{offset}": (
            votes[first_tile + offset]
            if offset < min(tiles_per_shape)
            else F.when(tiles > offset, votes[first_tile + offset]).otherwise(zero_tile)
        )
        for offset in range(max(tiles_per_shape))
    }
    totals = [
        reduce(operator.add, (_get_tile_lane(F.col(name), lane) for name in tile_cols))
        for lane in _LANES
    ]
    fingerprints = windows.withColumns(tile_cols).select(
        *df.columns,
        "shape",
        (first_tile * F.col("stride")).alias("place"),
        _majority_bits(totals, tiles * F.col("stride")).alias("fingerprint"),
    )
    # A generator over all columns makes Spark codegen start a new method. If the caller's operators shared this
    # method, it would exceed the JVM's 8,000-byte JIT compilation limit and run 50x slower.
    return fingerprints.select(F.inline(F.array(F.struct(*fingerprints.columns))))


def _with_bit_counts(df: DataFrame, width: int, stride: int) -> DataFrame:
    """Add `votes_<width>_<stride>`. Short tiles are summed from the hashes, and long ones from half-stride tiles."""
    name = f"votes_{width}_{stride}"
    if name in df.columns:
        return df
    if stride <= 3:
        return df.withColumn(
            name, _sum_bit_counts(F.col(f"hashes_{width}"), stride, _extract_hash_lane)
        )
    half_tiles = F.col(f"votes_{width}_{stride // 2}")
    return _with_bit_counts(df, width, stride // 2).withColumn(
        name, _sum_bit_counts(half_tiles, 2, _get_tile_lane)
    )


def _sum_bit_counts(
    values: Column, size: int, get_lane: Callable[[Column, int], Column]
) -> Column:
    """Sum the bit counts over consecutive, non-overlapping groups of `size` elements."""

    def select_members(offset: int) -> Column:
        return F.transform(
            window_starts(values, size, size), lambda i: values[i + offset]
        ).alias(f"member_{offset}")

    def sum_group(group: Column) -> Column:
        members = [group[f"member_{offset}"] for offset in range(size)]
        return _build_lane_struct(
            lambda lane: reduce(
                operator.add, (get_lane(member, lane) for member in members)
            )
        )

    return F.transform(F.arrays_zip(*map(select_members, range(size))), sum_group)


def _build_lane_struct(build_lane: Callable[[int], Column]) -> Column:
    return F.struct(*(build_lane(lane).alias(f"lane_{lane}") for lane in _LANES))


def _extract_hash_lane(value: Column, lane: int) -> Column:
    return F.shiftright(value, lane).bitwiseAND(_BYTE_LSB_MASK)


def _get_tile_lane(tile: Column, lane: int) -> Column:
    return tile[f"lane_{lane}"]


def _majority_bits(totals: Sequence[Column], n_shingles: Column) -> Column:
    """Compute the bitwise majority. Bias each count to reach 64 only on a majority, then read bit 6 of its byte."""
    bias = (63 - F.shiftright(n_shingles, 1)).cast("bigint") * _BYTE_LSB_MASK
    lane_bits = [
        F.shiftright(total + bias, 6).bitwiseAND(_BYTE_LSB_MASK) for total in totals
    ]
    return reduce(
        lambda acc, bits: acc.bitwiseOR(bits), map(F.shiftleft, lane_bits, _LANES)
    )


def block_keys(shape: Column, fingerprint: Column) -> Column:
    """Return an array with one key per block of fingerprint bits. Keys never collide across shapes or blocks."""
    return F.array(
        *(
            F.shiftleft((shape * BLOCKS + block).cast("bigint"), _BLOCK_BITS).bitwiseOR(
                F.shiftright(fingerprint, block * _BLOCK_BITS).bitwiseAND(
                    2**_BLOCK_BITS - 1
                )
            )
            for block in range(BLOCKS)
        )
    )


def block_flip_masks(radius: int) -> list[int]:
    """Return the bit-flip masks for indexing a block key (multi-index hashing; Norouzi, Punjani and Fleet, CVPR 2012).

    Two fingerprints within Hamming distance `radius` differ by at most `radius // BLOCKS` bits in at least one block.
    """
    bit_combinations = (
        combinations(range(_BLOCK_BITS), n_flips)
        for n_flips in range(radius // BLOCKS + 1)
    )
    return [
        sum(1 << bit for bit in bits) for group in bit_combinations for bits in group
    ]
