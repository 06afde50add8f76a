"""Predict a planned test's failure probability from its scenario, application and start hour."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.runs import is_failed
from faultlake.models.additive import AdditiveModel, fit_stagewise
from faultlake.scratch import materialize

_FACTORS = ("scenario_id", "app_id", "test_hour")
# Pseudo-count of runs at the expected failure rate, which shrinks the effects of factor levels with few runs.
_PRIOR_RUNS = 15
_PROBABILITY_BINS = 1000


@dataclass(frozen=True)
class RiskModel:
    log_odds: AdditiveModel

    @classmethod
    def fit(cls, runs: DataFrame) -> "RiskModel":
        """Fit each factor level's effect as the difference between its smoothed observed and expected log odds."""
        count_exprs = F.count("*").alias("runs"), F.count_if(is_failed()).alias(
            "failures"
        )
        counts = materialize(_with_hour(runs).groupBy(*_FACTORS).agg(*count_exprs))
        total, failures = F.sum("runs"), F.sum("failures")
        run_count, failure_count = (
            count or 0 for count in counts.agg(total, failures).first()
        )
        baseline = math.log((failure_count + 0.5) / (run_count - failure_count + 0.5))

        expected = F.sum(F.col("runs") * _probability()) / total
        observed = (failures + _PRIOR_RUNS * expected) / (total + _PRIOR_RUNS)
        correction = (
            F.log(observed) - F.log1p(-observed) - F.log(expected) + F.log1p(-expected)
        )
        return cls(fit_stagewise(counts, baseline, _FACTORS, correction))

    def predict(self, planned_runs: DataFrame) -> DataFrame:
        """Add `failure_probability` to rows with a `test_id`, `app_id`, `scenario_id` and `start_time`."""
        scored = self.log_odds.with_score(_with_hour(planned_runs))
        return scored.select(
            *planned_runs.columns, _probability().alias("failure_probability")
        )


def _with_hour(runs: DataFrame) -> DataFrame:
    return runs.withColumn("test_hour", F.hour("start_time"))


def _probability() -> Column:
    return 1 / (1 + F.exp(-F.col("score")))


@dataclass(frozen=True)
class RiskMetrics:
    """Risk model metrics. `auc` is the ROC AUC with ties counted as half, or None unless both outcomes occur."""

    runs: int
    failures: int
    expected_failures: float
    auc: float | None


def evaluate_risk_predictions(predictions: DataFrame) -> RiskMetrics:
    """Evaluate `failure_probability` against `is_failed`, binning the probabilities to three decimal places."""
    bins = (
        predictions.groupBy(F.floor(F.col("failure_probability") * _PROBABILITY_BINS))
        .agg(
            F.count_if("is_failed"),
            F.count_if(~F.col("is_failed")),
            F.sum("failure_probability"),
        )
        .collect()
    )
    failures = passes = concordant_pairs = expected_failures = 0
    for _, bin_failures, bin_passes, probability_sum in sorted(bins):
        concordant_pairs += bin_failures * (passes + bin_passes / 2)
        failures += bin_failures
        passes += bin_passes
        expected_failures += probability_sum
    auc = concordant_pairs / (failures * passes) if failures and passes else None
    return RiskMetrics(failures + passes, failures, expected_failures, auc)
