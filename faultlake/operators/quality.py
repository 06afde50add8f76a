"""Data-quality counters and an overall verdict. They are informational and never block a load."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.runs import STATUSES


@dataclass(frozen=True)
class QualityReport:
    """The verdict is `failed` for an empty input, `warning` if any anomaly is found, and otherwise `passed`."""

    row_count: int
    null_app_ids: int
    null_status: int
    invalid_status_values: int
    invalid_duration: int
    total_anomalies: int
    verdict: str


def _anomaly_counters() -> dict[str, Column]:
    """Build the anomaly counters. A null status counts as both null and invalid; a null duration is not counted."""
    status = F.col("status")
    return {
        "null_app_ids": F.count_if(F.col("app_id").isNull()),
        "null_status": F.count_if(status.isNull()),
        "invalid_status_values": F.count_if(status.isNull() | ~status.isin(*STATUSES)),
        "invalid_duration": F.count_if(F.col("duration_ms") <= 0),
    }


def _quality_report_columns(
    row_count: Column, anomaly_counts: dict[str, Column]
) -> list[Column]:
    total = sum(anomaly_counts.values())
    verdict = (
        F.when(row_count == 0, "failed").when(total > 0, "warning").otherwise("passed")
    )
    columns = {
        "row_count": row_count,
        **anomaly_counts,
        "total_anomalies": total,
        "verdict": verdict,
    }
    return [column.alias(name) for name, column in columns.items()]


def quality_counters() -> list[Column]:
    """Return aggregate expressions for `QualityReport`, in field order."""
    return _quality_report_columns(F.count("*"), _anomaly_counters())


def measure_quality(records: DataFrame) -> QualityReport:
    return QualityReport(*records.agg(*quality_counters()).first())


def quality_by_batch(records: DataFrame) -> DataFrame:
    """Compute quality counters per batch, always including a grand total row with a null `batch_id`.

    The total is summed from the per-batch rows, so both come from one scan and one shuffle.
    """
    batch_counts = records.groupBy("batch_id").agg(*quality_counters())
    totals = {
        name: F.coalesce(F.sum(name), F.lit(0))
        for name in ("row_count", *_anomaly_counters())
    }
    return batch_counts.unionByName(
        batch_counts.agg(*_quality_report_columns(totals.pop("row_count"), totals)),
        allowMissingColumns=True,
    )
