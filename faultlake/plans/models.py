"""Plans that fit models to the stored runs. Predictive models hold out the last week for evaluation."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlake.functions.runs import is_failed
from faultlake.functions.times import as_timestamp_ntz
from faultlake.models import app_profiles, failure_odds, message_groups
from faultlake.models.failure_reason import (
    ReasonModel,
    failures_with_reasons,
    evaluate_reason_predictions,
)
from faultlake.models.failure_risk import RiskModel, evaluate_risk_predictions
from faultlake.models.recovery_time import RecoveryModel
from faultlake.plans.common import WEEK_AGO, midnight, read_stored_runs
from faultlake.scratch import materialize

log = logging.getLogger(__name__)


def _before_cutoff() -> Column:
    return F.col("start_time") < as_timestamp_ntz(midnight(WEEK_AGO))


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted failure probability and actual outcome for each run in the holdout set."""
    runs = read_stored_runs(spark, data_dir)
    predictions = RiskModel.fit(runs.filter(_before_cutoff())).predict(
        runs.filter(~_before_cutoff())
    )
    scored = materialize(
        predictions.select(
            "test_id", "failure_probability", is_failed().alias("is_failed")
        )
    )
    log.info("%s", evaluate_risk_predictions(scored))
    return scored


def recovery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual recovery time for each failure in the holdout set."""
    failures = read_stored_runs(spark, data_dir).filter(is_failed())
    model = RecoveryModel.fit(failures.filter(_before_cutoff()))
    predictions = model.predict(failures.filter(~_before_cutoff()))
    scored = materialize(predictions.select("test_id", "predicted_ms", "duration_ms"))
    log.info("%s", model.quality(scored))
    return scored


def failure_reason_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a reason for failures in the holdout set and for earlier failures with no recorded reason."""
    failures = failures_with_reasons(read_stored_runs(spark, data_dir))
    model = ReasonModel.fit(failures.filter(_before_cutoff()))
    predictions = model.predict(
        failures.filter(~_before_cutoff() | F.col("recorded_reason").isNull())
    )
    scored = materialize(
        predictions.select("test_id", "recorded_reason", "predicted_reason")
    )
    log.info("%s", evaluate_reason_predictions(scored))
    return scored


def adjusted_failure_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the adjusted failure odds ratio for each application and scenario."""
    return failure_odds.adjusted_failure_odds(read_stored_runs(spark, data_dir))


def application_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster applications into four reliability profiles."""
    return app_profiles.application_clusters(read_stored_runs(spark, data_dir))


def error_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error message variants that describe the same fault."""
    return message_groups.error_message_groups(read_stored_runs(spark, data_dir))
