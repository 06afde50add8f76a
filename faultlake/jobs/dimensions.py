"""Dimension table inserts and upserts from feeds ordered by `feed_seq`."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from faultlake.operators.dedup import keep_first, keep_last
from faultlake.tables.catalog import Table
from faultlake.tables.constraints import violates_column_constraint
from faultlake.tables.writes import insert_absent, upsert

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedReport:
    """Row counts for a feed load. `refused` counts the distinct rows that violate a column constraint."""

    table: str
    inserted: int
    updated: int
    refused: int


def insert_new_members(
    dimension: Table, feed_df: DataFrame, loaded_at: datetime
) -> FeedReport:
    """Insert the first valid row for each new natural key. Existing members and their IDs never change."""
    deduped_df = keep_first(
        _filter_valid_rows(dimension, feed_df), dimension.spec.key, "feed_seq"
    )
    inserted = insert_absent(
        dimension, deduped_df, loaded_at=loaded_at, id_order=["feed_seq"]
    )
    return _build_feed_report(dimension, feed_df, inserted, updated=0)


def upsert_members(
    dimension: Table,
    feed_df: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    loaded_at: datetime,
) -> FeedReport:
    """Upsert `update_columns` on `keys`. The feed's other columns are ignored, so new members get the defaults."""
    latest_df = get_latest_valid_rows(dimension, feed_df, keys, update_columns)
    counts = upsert(
        dimension, latest_df, keys=keys, loaded_at=loaded_at, id_order=["feed_seq"]
    )
    return _build_feed_report(
        dimension, feed_df.select(*latest_df.columns), counts.inserted, counts.updated
    )


def get_latest_valid_rows(
    dimension: Table, feed_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key whose `columns` satisfy the dimension's constraints."""
    return keep_last(
        _filter_valid_rows(dimension, feed_df.select("feed_seq", *keys, *columns)),
        keys,
        "feed_seq",
    )


def get_rejected_rows(dimension: Table, feed_df: DataFrame) -> DataFrame:
    """Return the distinct feed rows that violate a column constraint, for reporting back to the submitter."""
    return feed_df.filter(
        violates_column_constraint(feed_df, dimension.spec)
    ).distinct()


def _filter_valid_rows(dimension: Table, feed_df: DataFrame) -> DataFrame:
    return feed_df.filter(~violates_column_constraint(feed_df, dimension.spec))


def _build_feed_report(
    dimension: Table, feed_df: DataFrame, inserted: int, updated: int
) -> FeedReport:
    rejected_count = get_rejected_rows(dimension, feed_df).count()
    report = FeedReport(dimension.spec.name, inserted, updated, rejected_count)
    log.log(logging.WARNING if rejected_count else logging.INFO, "%s", report)
    return report
