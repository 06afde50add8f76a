from pathlib import Path
from types import SimpleNamespace

import pytest

from faultlake import scratch
from faultlake.session import session_settings


def make_session_stub(master: str, settings: dict) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_dir_uses_configured_checkpoint_dir():
    assert (
        scratch.shared_folder(
            make_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["local[2]", "yarn"])
def test_scratch_dir_defaults_to_warehouse_subdirectory(master):
    session = make_session_stub(
        master, {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    )
    assert scratch.shared_folder(session) == "hdfs:///warehouse/faultlake-scratch"


def test_intermediate_tables_are_written_to_scratch_dir(spark):
    files = scratch.rewritten(spark.range(3)).inputFiles()
    assert files and all(
        Path(scratch.shared_folder(spark)) in Path(file).parents for file in files
    )


def test_only_outermost_cache_context_unpersists(spark):
    df = spark.range(7)
    with scratch.cached(df):
        with scratch.cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_session_settings_are_restored_after_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "trial": "on"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, settings):
        raise ZeroDivisionError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("trial", None),
    ) == ("8", None)
