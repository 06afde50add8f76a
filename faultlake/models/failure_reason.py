"""Predict a failure's reason from its error message and scenario using a decision list (Yarowsky, ACL 1994).

Each word and scenario is a feature (the `clue` column) that predicts the reason it most often occurred with. A failure
is classified by its most reliable feature, so an informative word outranks the scenario, and the scenario outranks an
uninformative message. The rules are stored in a DataFrame, so there is no limit on the number of features or reasons.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.runs import is_failed
from faultlake.functions.text import distinct_words
from faultlake.operators.enrichment import with_failure_details
from faultlake.operators.joins import lookup_join
from faultlake.scratch import materialize

# Pseudo-count of misclassifications per feature, so that a feature seen only once is not treated as fully reliable.
_PRIOR_MISSES = 2


def failures_with_reasons(runs: DataFrame) -> DataFrame:
    """Return failed runs with a lower-cased `recorded_reason`, which is null if the metadata has no reason."""
    return with_failure_details(runs.filter(is_failed())).select(
        *runs.columns, F.lower("failure_reason").alias("recorded_reason")
    )


@dataclass(frozen=True)
class ReasonModel:
    """Decision list classifier. `rules` has one row per `clue`, with its `predicted_reason` and `reliability`."""

    rules: DataFrame

    @classmethod
    def fit(cls, failures: DataFrame) -> "ReasonModel":
        """Fit the model on failures that have a `recorded_reason`."""
        feature_counts = (
            _explode_features(failures.dropna(subset="recorded_reason"))
            .groupBy("clue", "recorded_reason")
            .count()
        )
        rules = feature_counts.groupBy("clue").agg(
            F.max(F.struct("count", "recorded_reason"))["recorded_reason"].alias(
                "predicted_reason"
            ),
            (F.max("count") / (F.sum("count") + _PRIOR_MISSES)).alias("reliability"),
        )
        return cls(materialize(rules))

    def predict(self, failures: DataFrame) -> DataFrame:
        """Add `predicted_reason`, which is null only if the model had no labelled training data."""
        matched = lookup_join(
            _explode_features(failures), self.rules, ["clue"], spread_by="test_id"
        )
        passthrough_cols = [
            F.any_value(name).alias(name)
            for name in failures.columns
            if name != "test_id"
        ]
        best_reason = F.max(F.struct("reliability", "predicted_reason"))[
            "predicted_reason"
        ]
        return matched.groupBy("test_id").agg(
            *passthrough_cols, best_reason.alias("predicted_reason")
        )


def _explode_features(failures: DataFrame) -> DataFrame:
    """Return one row per failure and feature, including a constant feature so that a default rule always applies."""
    words = distinct_words(F.coalesce("error_message", F.lit("")))
    context = F.array(
        F.concat(F.lit("scenario "), F.col("scenario_id").cast("string")),
        F.lit("any failure"),
    )
    return failures.withColumn("clue", F.explode(F.concat(words, context)))


@dataclass(frozen=True)
class ReasonMetrics:
    labelled_failures: int
    accuracy: float | None


def evaluate_reason_predictions(predictions: DataFrame) -> ReasonMetrics:
    """Compute the accuracy of `predicted_reason` on failures that have a `recorded_reason`."""
    is_correct = (F.col("predicted_reason") == F.col("recorded_reason")).cast("int")
    return ReasonMetrics(
        *predictions.agg(F.count("recorded_reason"), F.avg(is_correct)).first()
    )
