import pytest
from pyspark.sql import functions as F

from faultlake.operators import joins
from faultlake.session import session_settings
from tests.builders import make_df, values


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and another third have a null key."""
    row_id = F.col("id")
    join_key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 500)
    return spark.range(60_000).withColumn("key", join_key)


@pytest.fixture
def names(spark):
    return spark.range(400).select(
        F.col("id").cast("int").alias("key"),
        F.concat(F.lit("name "), "id").alias("name"),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_lookup_join_matches_standard_join(spark, skewed, names, how, threshold):
    expected_df = skewed.join(names, "key", how)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = joins.lookup_join(skewed, names, ["key"], how, spread_by="id")
        assert result_df.columns == expected_df.columns
        assert values(result_df, *result_df.columns) == values(
            expected_df, *expected_df.columns
        )


def test_hot_keys_are_distributed_across_partitions(skewed, names, as_if_large):
    joined_df = joins.lookup_join(skewed, names, ["key"], spread_by="id")
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.count("name")
    )
    assert max(row.rows for row in partition_sizes_df.collect()) < 60_000 / 4


@pytest.mark.parametrize(
    "threshold, fits", [("2k", True), ("1kb", False), ("1000", False), ("-1", False)]
)
def test_broadcast_size_is_measured_in_uncompressed_bytes(spark, threshold, fits):
    lookup_df = make_df(spark, [(1, "é" * 600), (2, None)], key="int", text="string")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert joins.fits_broadcast(lookup_df) is fits


def test_table_with_nested_column_is_not_broadcast(spark):
    assert not joins.fits_broadcast(spark.range(1).select(F.array("id")))


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, [(None, "a"), (1, "b")], key="int", left="string")
    right_df = make_df(spark, [(None, "c"), (2, "d")], key="int", right="string")
    assert joins.join_null_safe(left_df, right_df, ["key"]).collect() == [
        (None, "a", "c")
    ]


@pytest.mark.parametrize(
    "threshold, filter_words", [("10MB", 1024), ("1k", 1024), ("-1", 1024), ("-1", 1)]
)
def test_match_flags_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, threshold, filter_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    input_rows = [
        (row_id, row_id % 400 or None, [None, "a", "b"][row_id % 3])
        for row_id in range(1200)
    ]
    keys = [(key,) for key in range(1, 400, 2)]
    pairs = [(None, None), (None, "a"), (3, None), (4, "b")]
    lookup_tables = {
        "has_key": make_df(spark, keys * 2, key="bigint"),
        "has_pair": make_df(spark, pairs, key="int", text="string"),
        "has_text": make_df(spark, [], text="string"),
    }
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        flagged_rows = joins.with_match_flags(
            make_df(spark, input_rows * 2, id="int", key="int", text="string"),
            lookup_tables,
        ).collect()
    assert sorted(flagged_rows) == sorted(
        (*row, row[1:2] in keys, row[1:] in pairs, False) for row in input_rows * 2
    )
