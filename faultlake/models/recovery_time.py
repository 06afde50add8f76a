"""Predict the recovery time if a test fails.

Recovery times span orders of magnitude, so scenario and application effects are multiplicative (additive in log space).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.runs import APP_SCENARIO_KEYS
from faultlake.models.additive import AdditiveModel, fit_stagewise
from faultlake.scratch import materialize

# Refit the scenario effect last to remove bias from the applications that run it most often.
_FACTORS = ("scenario_id", "app_id", "scenario_id")
# Smoothing pseudo-count of failures with exactly the expected duration, added to each factor level.
_PRIOR_FAILURES = 2


@dataclass(frozen=True)
class RecoveryQuality:
    """Mean absolute error of log duration, for the model and for a constant baseline prediction."""

    failures: int
    model_error: float | None
    baseline_error: float | None


@dataclass(frozen=True)
class RecoveryModel:
    log_duration: AdditiveModel

    @classmethod
    def fit(cls, failures: DataFrame) -> "RecoveryModel":
        """Fit the model on failed runs, whose duration is their time to recovery."""
        duration_stats = materialize(
            failures.groupBy(*APP_SCENARIO_KEYS).agg(
                F.count("*").alias("failures"),
                F.sum(F.log("duration_ms")).alias("log_total"),
            )
        )
        failure_count = F.sum("failures")
        baseline = (
            duration_stats.agg(F.sum("log_total") / failure_count).first()[0] or 0.0
        )
        correction = F.sum(F.col("log_total") - F.col("failures") * F.col("score")) / (
            failure_count + _PRIOR_FAILURES
        )
        return cls(fit_stagewise(duration_stats, baseline, _FACTORS, correction))

    def predict(self, planned_runs: DataFrame) -> DataFrame:
        """Add `predicted_ms` to rows with a `test_id`, `app_id` and `scenario_id`."""
        return self.log_duration.with_score(planned_runs).select(
            *planned_runs.columns, F.exp("score").alias("predicted_ms")
        )

    def quality(self, predictions: DataFrame) -> RecoveryQuality:
        """Evaluate `predicted_ms` against the actual `duration_ms`."""
        actual = F.log("duration_ms")
        errors = (
            F.avg(F.abs(predicted - actual))
            for predicted in (F.log("predicted_ms"), F.lit(self.log_duration.baseline))
        )
        return RecoveryQuality(*predictions.agg(F.count("*"), *errors).first())
