"""Daily metrics refresh for the gold layer."""

import logging
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.runs import DEFAULT_UPTIME_TARGET, start_date
from faultlake.functions.times import Days, is_in_days
from faultlake.operators.metrics import fleet_summary, gold_rows
from faultlake.scratch import cached
from faultlake.tables.catalog import Table
from faultlake.tables.writes import upsert

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DaySummary:
    """Uptime and compliance across all applications for one refreshed date."""

    metric_date: date
    avg_uptime: float
    compliant_apps: int
    total_apps: int


@dataclass(frozen=True)
class GoldReport:
    """Results of a gold refresh. A matched row counts as updated even if none of its values changed."""

    inserted_rows: int = 0
    updated_rows: int = 0
    days: tuple[DaySummary, ...] = field(default=(), repr=False)


def refresh_dates(
    gold: Table,
    runs_df: DataFrame,
    start_dates: Days,
    loaded_at: datetime,
    target_uptime: float = DEFAULT_UPTIME_TARGET,
) -> GoldReport:
    """Recompute and upsert the metrics for `start_dates` from all their runs in `runs_df`, normally silver.

    Existing rows keep their `metric_id` and `created_at`, and files for other dates are not rewritten.
    """
    date_col = F.col("test_date") if "test_date" in runs_df.columns else start_date()
    with cached(
        gold_rows(runs_df.filter(is_in_days(date_col, start_dates)), target_uptime)
    ) as metrics_df:
        counts = upsert(
            gold,
            metrics_df,
            loaded_at=loaded_at,
            id_order=["metric_date", "app_id"],
            allow_unknown_ids=True,
        )
        summaries = tuple(
            DaySummary(*row) for row in sorted(fleet_summary(metrics_df).collect())
        )
    report = GoldReport(counts.inserted, counts.updated, summaries)
    for entry in (report, *summaries):
        log.info("%s", entry)
    return report
