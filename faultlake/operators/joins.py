"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from faultlake.functions.logic import any_of
from faultlake.scratch import materialize, rewritten
from faultlake.session import broadcast_threshold, shuffle_partitions

_BYTES_PER_FIELD = 16
_HOT_KEY_SAMPLE_FRACTION = 0.01
# Salt buckets hash to arbitrary partitions, so many small buckets are needed to balance partition sizes.
_SALT_BUCKETS_PER_PARTITION = 16
# Maximum Bloom filter size in 64-bit words, regardless of the number of values.
_FILTER_WORDS = 2**19


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
) -> DataFrame:
    """Join `df` to a lookup `table` with few rows per key; `how` is left, inner, left_semi or left_anti.

    The table is scanned to estimate its size and broadcast if it fits the session's threshold, so `df` is not shuffled.
    Otherwise hot keys are salted using `spread_by`, a column that varies within a key.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(keys), how)
    return salted_join(df, table, keys, how, spread_by=spread_by)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table, measured uncompressed, is within `spark.sql.autoBroadcastJoinThreshold`.

    Nested columns are not measured, so a table that has one never is.
    """
    threshold = broadcast_threshold(table.sparkSession)
    if threshold <= 0 or not all(
        isinstance(field.dataType, AtomicType) for field in table.schema
    ):
        return False
    row_bytes = F.lit(_BYTES_PER_FIELD * len(table.columns))
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str, *, spread_by: str
) -> DataFrame:
    """Perform a shuffle join, giving each key a number of salt buckets proportional to its row count.

    Only the `table` rows of hot keys are replicated. Hot keys are detected by sampling, which affects partition balance
    but never the result. A stream cannot be sampled, so all its keys are treated as hot; join a stream to a large table
    per micro-batch instead.
    """
    hot_keys = None if df.isStreaming else F.broadcast(_find_hot_keys(df, keys))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        if hot_keys is None:
            with_bucket_count = side.withColumn(
                "_ways", F.lit(shuffle_partitions(side.sparkSession))
            )
        else:
            with_bucket_count = side.withColumn("_key_hash", _key_hash(keys)).join(
                hot_keys, "_key_hash", "left"
            )
        return with_bucket_count.select(*side.columns, salt.alias("_salt"))

    num_buckets = F.coalesce("_ways", F.lit(1))
    salted = add_salt(df, F.pmod(F.xxhash64(spread_by), num_buckets))
    replicated = add_salt(table, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the join keys as strings so that both sides match even if one uses a narrower type."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys that need more than one salt bucket. The result always has fewer rows than the total bucket count."""
    total_buckets = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    sample = df.select(*keys).sample(fraction=_HOT_KEY_SAMPLE_FRACTION, seed=1)
    key_counts = materialize(sample.groupBy(_key_hash(keys).alias("_key_hash")).count())
    num_buckets = F.ceil(
        F.col("count") * total_buckets / key_counts.agg(F.sum("count")).scalar()
    )
    return key_counts.select("_key_hash", num_buckets.alias("_ways")).filter(
        F.col("_ways") > 1
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from the left side."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def with_match_flags(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add a boolean column for each name in `tables`, true if the row has a match on all of that table's columns.

    Comparisons are null-safe, and each table is computed once. Small tables are broadcast. For large tables, only rows
    that pass at least one of their Bloom filters are shuffled.
    """
    distinct_tables = {
        flag: rewritten(table.distinct()) for flag, table in tables.items()
    }
    small_tables = {
        flag: table
        for flag, table in distinct_tables.items()
        if fits_broadcast(table) or table.isEmpty()
    }
    large_tables = {
        flag: table
        for flag, table in distinct_tables.items()
        if flag not in small_tables
    }
    flagged = _with_match_flags_by_shuffle(df, large_tables) if large_tables else df
    for flag, table in small_tables.items():
        flagged = join_null_safe(
            flagged,
            F.broadcast(table.withColumn(flag, F.lit(True))),
            table.columns,
            "left",
        )
    return flagged.select(
        *df.columns, *(F.col(flag).isNotNull().alias(flag) for flag in tables)
    )


def _with_match_flags_by_shuffle(
    df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    probed = df
    for flag, table in tables.items():
        probed = with_possible_match(probed, table, flag)
    may_match = any_of(map(F.col, tables))

    candidates = probed.filter(may_match).select(
        *df.columns, F.xxhash64(*df.columns).alias("_row_hash")
    )
    for flag, table in tables.items():
        # Wrap the join key in a struct so that null fields compare equal.
        join_key = F.struct(*table.columns).alias("_value")
        flags = table.select(join_key, F.lit(True).alias(flag))
        candidates = salted_join(
            candidates.select("*", join_key),
            flags,
            ["_value"],
            "left",
            spread_by="_row_hash",
        ).drop("_value")
    return candidates.drop("_row_hash").unionByName(
        probed.filter(~may_match).drop(*tables), allowMissingColumns=True
    )


def with_possible_match(df: DataFrame, table: DataFrame, flag: str) -> DataFrame:
    """Add a boolean `flag` column that is false only if the row has no match in `table` on that table's columns.

    `df` is not shuffled and may use narrower types for those columns. The table is broadcast as a Bloom filter, so false
    positives are possible. They are rare up to a few million values and increasingly common beyond that.
    """
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in table.schema)
    )
    # The low bits of the hash select a word, and the high bits select four bit positions within it.
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    bitmask = F.lit(0).cast("bigint")
    for shift in (40, 46, 52, 58):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return probed.select(
        *df.columns, F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias(flag)
    )
