import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from faultlake.tables import constraints
from faultlake.tables.catalog import Namespace, Table
from faultlake.tables.definitions import APPLICATIONS, BRONZE
from faultlake.tables.spec import (
    TableSpec,
    partition_by_day,
    build_unconstrained_fields,
)
from faultlake.tables.writes import (
    ConstraintViolation,
    UpsertCounts,
    insert,
    insert_absent,
    upsert,
)
from tests.builders import (
    LATER_LOAD_TIME,
    LOAD_TIME,
    data_files,
    make_df,
    run,
    runs,
    values,
)
from tests.instruments import inject_partition_swap_failures, get_shuffled_tables

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)
_READING_FIELDS = {"name": "string", "day": "date", "low": "int", "high": "int"}
READINGS = TableSpec(
    "readings",
    build_unconstrained_fields(_READING_FIELDS),
    key=("name", "day"),
    partitioning=partition_by_day("day"),
)


def make_readings_df(spark, *rows):
    return make_df(spark, rows, **_READING_FIELDS)


def make_applications_df(spark, *rows):
    return make_df(spark, rows, app_name="string", rto_requirement_minutes="int")


@pytest.fixture
def filled(spark, store):
    table = store.table(READINGS)
    table.append(
        make_readings_df(
            spark, ("a", FIRST, 1, 2), ("b", FIRST, 3, 4), ("a", SECOND, 5, 6)
        )
    )
    return table


def collect_readings(table):
    return values(table.read(), *_READING_FIELDS)


def test_upsert_overwrites_with_nulls_and_preserves_other_partitions(
    spark, filled, tmp_path
):
    other_partition_files = data_files(tmp_path / "store/readings/day=2025-03-02")
    counts = upsert(
        filled, make_readings_df(spark, ("a", FIRST, None, 9), ("c", FIRST, 7, 8))
    )
    assert counts == UpsertCounts(inserted=1, updated=1)
    assert collect_readings(filled) == [
        ("a", FIRST, None, 9),
        ("a", SECOND, 5, 6),
        ("b", FIRST, 3, 4),
        ("c", FIRST, 7, 8),
    ]
    assert (
        other_partition_files
        and data_files(tmp_path / "store/readings/day=2025-03-02")
        == other_partition_files
    )


@pytest.mark.parametrize("columns, expected", [(["high"], (1, 9)), ([], (1, 2))])
def test_upsert_updates_only_specified_columns(spark, filled, columns, expected):
    upsert(filled, make_readings_df(spark, ("a", FIRST, 8, 9)), update_columns=columns)
    assert collect_readings(filled)[0] == ("a", FIRST, *expected)


@pytest.mark.parametrize("null_keys_match, rows", [(False, 2), (True, 1)])
def test_upsert_matches_null_keys_only_when_configured(
    spark, store, null_keys_match, rows
):
    table = store.table(replace(READINGS, null_keys_match=null_keys_match))
    for _ in range(2):
        upsert(table, make_readings_df(spark, (None, FIRST, 1, 1)))
    assert table.read().count() == rows


def test_upsert_rejects_keys_missing_partition_column(spark, filled):
    with pytest.raises(ValueError, match="must include"):
        upsert(filled, make_readings_df(spark), keys=["name"])


@pytest.mark.parametrize("write", [insert, insert_absent, upsert])
def test_write_rejects_duplicate_keys_within_batch(spark, filled, write):
    rows_before = collect_readings(filled)
    with pytest.raises(ConstraintViolation, match="repeated keys: 2"):
        write(filled, make_readings_df(spark, ("z", FIRST, 1, 1), ("z", FIRST, 2, 2)))
    assert collect_readings(filled) == rows_before


@pytest.mark.parametrize("write", [insert, insert_absent, upsert])
def test_empty_input_writes_nothing(spark, filled, tmp_path, write):
    files_before = data_files(tmp_path)
    write(filled, make_readings_df(spark))
    assert data_files(tmp_path) == files_before


def test_insert_absent_skips_existing_keys(spark, filled):
    assert (
        insert_absent(
            filled, make_readings_df(spark, ("a", FIRST, 0, 0), ("b", SECOND, 0, 0))
        )
        == 1
    )
    assert collect_readings(filled) == [
        ("a", FIRST, 1, 2),
        ("a", SECOND, 5, 6),
        ("b", FIRST, 3, 4),
        ("b", SECOND, 0, 0),
    ]


def test_replace_clears_partition_with_no_incoming_rows(spark, filled):
    filled.replace(make_readings_df(spark, ("z", FIRST, 0, 0)), [FIRST, SECOND])
    assert collect_readings(filled) == [("z", FIRST, 0, 0)]


def test_hash_collisions_are_not_treated_as_duplicate_keys(spark, store):
    fields = {"first": "string", "second": "string"}
    df = make_df(spark, [("a", None), (None, "a")], **fields)
    assert df.select(F.xxhash64(*fields)).distinct().count() == 1
    assert (
        insert(
            store.table(
                TableSpec(
                    "pairs", build_unconstrained_fields(fields), key=tuple(fields)
                )
            ),
            df,
        )
        == 2
    )


def test_insert_defaults_omitted_columns_and_preserves_explicit_nulls(spark, store):
    table = store.table(APPLICATIONS)
    insert(table, make_applications_df(spark, ("b", 1), ("a", 1)), loaded_at=LOAD_TIME)
    insert(
        table,
        make_applications_df(spark, ("c", 1)).withColumn("is_critical", F.lit(None)),
        loaded_at=LATER_LOAD_TIME,
    )
    assert values(
        table.read(), "app_id", "app_name", "is_critical", "owner_team", "created_at"
    ) == [
        (1, "a", False, None, LOAD_TIME),
        (2, "b", False, None, LOAD_TIME),
        (3, "c", None, None, LATER_LOAD_TIME),
    ]


def test_insert_rejects_missing_required_column_without_default(spark, store):
    with pytest.raises(ValueError, match="rto_requirement_minutes"):
        insert(
            store.table(APPLICATIONS),
            make_applications_df(spark, ("a", 1)).select("app_name"),
        )


def test_append_ignores_uncommitted_files_from_interrupted_write(
    spark, filled, tmp_path
):
    # Task output is staged under _temporary until the whole job commits.
    table_dir = tmp_path / "store/readings"
    staging_dir = table_dir / "_temporary/0/task_202503020100_0001_m_000000"
    shutil.copytree(table_dir / f"day={FIRST}", staging_dir / f"day={SECOND}")
    filled.append(make_readings_df(spark, ("z", SECOND, 0, 0)))
    assert values(filled.read(), "name") == ["a", "a", "b", "z"]


def test_special_characters_in_location_are_treated_literally(spark, tmp_path):
    location = str(tmp_path / "it's a [lake]")
    bucketed_spec = replace(READINGS, bucketed=True)
    Namespace(spark, location, id_buckets=2).table(bucketed_spec).append(
        make_readings_df(spark, ("a", FIRST, 1, 2))
    )
    reopened_table = Namespace(spark, location).table(bucketed_spec)
    assert (reopened_table.buckets, reopened_table.read().count()) == (2, 1)
    assert data_files(Path(location))


@pytest.mark.parametrize("buckets", [None, 3, 20])
def test_lookup_by_id_does_not_shuffle_table(spark, tmp_path, as_if_large, buckets):
    store = Namespace(spark, str(tmp_path), id_buckets=buckets)
    store.table(BRONZE).append(runs(spark, *(run(number) for number in range(200))))
    assert len(data_files(tmp_path)) == (buckets or 8)

    reopened_table = Namespace(spark, store.location, f"{store.name}_again").table(
        BRONZE
    )
    matched_df = reopened_table.matching(
        runs(spark, run(49), run(49), run(500)).select("test_id")
    )
    assert not get_shuffled_tables(matched_df)
    assert values(matched_df, "test_id") == [run(49)["test_id"]]
    assert get_shuffled_tables(
        reopened_table.scan().join(runs(spark, run(1)), "app_id")
    ) == {"bronze_runs"}


@pytest.mark.parametrize("reopen", [False, True], ids=["same process", "new process"])
def test_interrupted_partition_swap_recovers_without_data_loss(
    spark, store, filled, monkeypatch, reopen
):
    inject_partition_swap_failures(monkeypatch)
    with pytest.raises(RuntimeError, match="killed"):
        filled.replace(
            filled.scan([FIRST]).withColumn("low", F.lit(0)), [FIRST, SECOND]
        )
    table = (
        Namespace(spark, store.location, f"{store.name}_again").table(READINGS)
        if reopen
        else filled
    )
    assert collect_readings(table) == [("a", FIRST, 0, 2), ("b", FIRST, 0, 4)]
    assert (
        insert_absent(
            table, make_readings_df(spark, ("a", FIRST, 9, 9), ("c", FIRST, 9, 9))
        )
        == 1
    )
    assert values(spark.table(table.name), "name", "low") == [
        ("a", 0),
        ("b", 0),
        ("c", 9),
    ]


def test_unique_violations_supports_composite_keys(spark):
    existing_df = make_readings_df(spark, ("a", FIRST, 0, 0))
    incoming_df = make_readings_df(
        spark,
        ("a", FIRST),
        ("a", SECOND),
        ("b", FIRST),
        ("b", FIRST),
        (None, FIRST),
        (None, FIRST),
    )
    violations_df = constraints.unique_violations(
        incoming_df, existing_df, ["name", "day"]
    )
    assert sorted(violations_df.collect()) == [
        ("a", FIRST, 1, True),
        ("b", FIRST, 2, False),
    ]
