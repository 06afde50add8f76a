"""Tests that evaluate the models on holdout runs or against a reference implementation."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultlake.functions.text import wording
from faultlake.models import app_profiles, failure_odds, message_groups
from faultlake.models.failure_reason import ReasonModel, failures_with_reasons
from faultlake.models.failure_risk import RiskModel, evaluate_risk_predictions
from faultlake.models.recovery_time import RecoveryModel
from faultlake.plans import models
from faultlake.plans.common import read_stored_runs
from tests import awkward_data
from tests.builders import failure, make_df, run, runs, values, write_dataset
from tests.comparison import assert_same_rows

CUTOFF = datetime(2025, 3, 10)


def test_risk_model_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    scored_df = models.failure_risk_model(spark, medium_dir)
    probability, failed = map(
        np.array, zip(*values(scored_df, "failure_probability", "is_failed"))
    )
    auc = (np.sign(probability[failed][:, None] - probability[~failed]).mean() + 1) / 2
    assert auc >= 0.65
    assert probability.mean() == pytest.approx(failed.mean(), abs=0.03)
    assert evaluate_risk_predictions(scored_df).auc == pytest.approx(auc, abs=0.005)


def test_recovery_model_outperforms_median_baseline(spark, medium_dir):
    training_rows = [
        row
        for row in read_stored_runs(spark, medium_dir).collect()
        if row.start_time < CUTOFF
    ]
    median = np.median(
        [row.duration_ms for row in training_rows if row.status == "failed"]
    )
    predicted, actual = np.log(
        values(
            models.recovery_time_model(spark, medium_dir), "predicted_ms", "duration_ms"
        )
    ).T
    assert (
        np.abs(predicted - actual).mean()
        <= 0.55 * np.abs(np.log(median) - actual).mean()
    )


def test_reason_model_meets_accuracy_threshold(spark, medium_dir):
    rows = models.failure_reason_model(spark, medium_dir).collect()
    assert all(row.predicted_reason for row in rows)
    assert (
        np.mean(
            [
                row.predicted_reason == row.recorded_reason
                for row in rows
                if row.recorded_reason
            ]
        )
        >= 0.85
    )


@pytest.mark.parametrize(
    "plan, prediction, changes",
    [
        (
            models.failure_risk_model,
            "failure_probability",
            {"status": "failed", "duration_ms": 1},
        ),
        (models.recovery_time_model, "predicted_ms", {"duration_ms": 1}),
        (
            models.failure_reason_model,
            "predicted_reason",
            {"metadata_json": '{"failure_reason": "leaked"}'},
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, plan, prediction, changes
):
    original_rows = awkward_data.generate_tables()["bronze_runs"]
    altered_rows = [
        {**row, **changes} if row["start_time"] >= CUTOFF else row
        for row in original_rows
    ]
    predictions = values(plan(spark, awkward_dir), "test_id", prediction)
    assert predictions and all(value is not None for _, value in predictions)
    altered_dir = write_dataset(tmp_path, {"bronze_runs": altered_rows})
    assert_same_rows(
        values(plan(spark, altered_dir), "test_id", prediction), predictions
    )


@pytest.mark.parametrize(
    "training", [[], [run(1)], [failure(1)]], ids=["nothing", "one pass", "one failure"]
)
def test_predictions_are_finite_with_minimal_training_data(spark, training):
    train_df = runs(spark, *training)
    test_df = runs(spark, run(2), run(3, app_id=77, scenario_id=77))
    assert all(
        0 < value < 1
        for value in values(
            RiskModel.fit(train_df).predict(test_df), "failure_probability"
        )
    )
    assert all(
        0 < value < 1e9
        for value in values(
            RecoveryModel.fit(train_df).predict(test_df), "predicted_ms"
        )
    )


@pytest.mark.parametrize(
    "metadata, expected", [(None, None), ('{"failure_reason": "Only One"}', "only one")]
)
def test_reason_model_fits_with_zero_or_one_label(spark, metadata, expected):
    model = ReasonModel.fit(
        failures_with_reasons(runs(spark, failure(1, metadata_json=metadata)))
    )
    assert values(
        model.predict(runs(spark, failure(2, scenario_id=9))), "predicted_reason"
    ) == [expected]


def compute_reference_odds(rows) -> dict:
    """Fit an L2-regularized logistic regression using Newton's method on the full design matrix."""
    factors = [
        [("baseline", 0), ("application", row.app_id), ("scenario", row.scenario_id)]
        for row in rows
    ]
    names = sorted({name for run_factors in factors for name in run_factors})
    design = np.array(
        [[name in run_factors for name in names] for run_factors in factors],
        dtype=float,
    )
    failed = np.array([row.status == "failed" for row in rows])
    penalty = np.diag([float(kind != "baseline") for kind, _ in names])
    weights = np.zeros(len(names))
    for _ in range(60):
        probability = 1 / (1 + np.exp(-design @ weights))
        hessian = (
            design.T @ (design * (probability * (1 - probability))[:, None]) + penalty
        )
        weights -= 0.5 * np.linalg.solve(
            hessian, design.T @ (probability - failed) + penalty @ weights
        )
    return dict(zip(names, zip(design.sum(axis=0), failed @ design, np.exp(weights))))


def assert_odds_match_reference(df):
    result = {
        row[:2]: row[2:] for row in failure_odds.adjusted_failure_odds(df).collect()
    }
    assert result == {
        name: pytest.approx(row, rel=1e-3)
        for name, row in compute_reference_odds(df.collect()).items()
    }


@pytest.mark.parametrize("dataset", ["awkward_dir", "medium_dir"])
def test_failure_odds_match_reference(spark, request, as_if_large, dataset):
    assert_odds_match_reference(
        read_stored_runs(spark, request.getfixturevalue(dataset))
    )


def test_failure_odds_handle_collinearity_and_perfect_separation(spark):
    always_failing = [failure(i, app_id=1, scenario_id=1) for i in range(3000)]
    always_passing = [run(i, app_id=2, scenario_id=2) for i in range(3000, 5000)]
    assert_odds_match_reference(
        runs(
            spark,
            *always_failing,
            *always_passing,
            failure(5000, app_id=3, scenario_id=3),
        )
    )


def test_failure_odds_match_reference_above_coupled_scenario_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(failure_odds, "_COUPLED_SCENARIOS", 3)
    assert_odds_match_reference(read_stored_runs(spark, awkward_dir))


def test_failure_odds_recover_known_factors_from_trillions_of_runs(spark):
    app_factors = {1: 0.5, 2: 2.0}
    scenario_factors = {1: 0.25, 2: 1.0, 3: 4.0}
    run_count = 10**12
    odds = {
        (app, scenario): 0.2 * a * s
        for app, a in app_factors.items()
        for scenario, s in scenario_factors.items()
    }
    rows = [
        (*pair, run_count, round(run_count * value / (1 + value)))
        for pair, value in odds.items()
    ]
    counts_df = make_df(
        spark,
        rows,
        app_id="bigint",
        scenario_id="bigint",
        runs="bigint",
        failures="bigint",
    )
    factors = [
        row.odds_factor
        for row in sorted(failure_odds.odds_from_counts(counts_df).collect())
    ]
    assert factors == pytest.approx(
        [*app_factors.values(), 0.2, *scenario_factors.values()], rel=1e-3
    )


def test_failure_odds_are_empty_for_single_class_input(spark):
    assert (
        failure_odds.adjusted_failure_odds(
            runs(spark, run(1), run(2, app_id=2))
        ).collect()
        == []
    )


@pytest.mark.parametrize("dataset", ["small_dir", "medium_dir"])
def test_application_clusters_have_low_within_cluster_variance(spark, request, dataset):
    profiles = np.array(
        models.application_clusters(spark, request.getfixturevalue(dataset)).collect()
    )
    features = profiles[:, 1:4]
    clusters = profiles[:, 4].astype(int)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_identical_applications_share_one_cluster(spark):
    runs_df = runs(spark, *(run(i, app_id=i) for i in range(3)))
    assert values(app_profiles.application_clusters(runs_df), "cluster_id") == [0, 0, 0]


@pytest.mark.parametrize(
    "suffix",
    [
        "''",
        "' request ' || md5(test_id)",
        "' ' || translate(md5(test_id), '0123456789', 'ghijklmnop')",
    ],
    ids=["as sent", "with a request id", "with a word of its own"],
)
def test_message_groups_match_held_out_reason_labels(spark, medium_dir, suffix):
    runs_df = read_stored_runs(spark, medium_dir).withColumn(
        "error_message", F.concat("error_message", F.expr(suffix))
    )
    labelled_df = failures_with_reasons(runs_df).dropna(subset="recorded_reason")
    grouped_df = labelled_df.withColumn(
        "wording", wording(F.col("error_message"))
    ).join(
        message_groups.error_message_groups(runs_df.drop("metadata_json")), "wording"
    )
    reasons_by_group = defaultdict(Counter)
    for group_id, reason in values(grouped_df, "group_id", "recorded_reason"):
        reasons_by_group[group_id][reason] += 1
    reason_counts = sum(reasons_by_group.values(), Counter())
    assert len(reasons_by_group) <= 1.5 * len(reason_counts)
    assert (
        sum(max(counts.values()) for counts in reasons_by_group.values())
        / reason_counts.total()
        >= 0.8
    )


def test_messages_without_shared_tokens_are_grouped_by_scenario(spark):
    # Synthetic messages, each with six variants.
    templates = {
        1: ["disk is full", "Platte voll", "容量不足"],
        2: ["no route to host", "hôte injoignable"],
    }
    messages = [
        (scenario, f"{text} {letter} {number}")
        for scenario, texts in templates.items()
        for text in texts
        for letter in "abcdef"
        for number in range(5)
    ]
    runs_df = runs(
        spark,
        *(
            failure(n, scenario_id=s, error_message=text)
            for n, (s, text) in enumerate(messages)
        ),
    )
    groups_df = message_groups.error_message_groups(runs_df)
    assert {(row.wording.split()[0], row.group_id) for row in groups_df.collect()} == {
        ("disk", 1),
        ("platte", 1),
        ("容量不足", 1),
        ("no", 2),
        ("hôte", 2),
    }


def generate_random_words(count, seed):
    letters = np.random.default_rng(seed).choice(
        list("abcdefghijklmnopqrstuvwxyz"), (count, 9)
    )
    return " ".join(map("".join, letters))


def test_distinct_faults_are_not_merged_with_many_scenarios_and_long_traces(spark):
    messages = {
        scenario: generate_random_words(500 if scenario <= 2 else 3, scenario)
        for scenario in range(1, 131)
    }
    rows = [
        failure(100 * s + n, scenario_id=s, error_message=text)
        for s, text in messages.items()
        for n in range(15)
    ]
    groups_df = message_groups.error_message_groups(runs(spark, *rows))
    assert values(groups_df, "group_id") == list(range(1, 131))


def test_high_frequency_message_does_not_split_other_groups_in_same_scenarios(spark):
    # Synthetic messages with their failure counts in scenarios 1, 2 and 3.
    counts = {
        "disk is full": (15, 15, 0),
        "Platte voll": (16, 14, 0),
        "timeout": (1000, 1000, 4000),
    }
    messages = [
        (s, text)
        for text, freqs in counts.items()
        for s, count in enumerate(freqs, 1)
        for _ in range(count)
    ]
    runs_df = runs(
        spark,
        *(
            failure(n, scenario_id=s, error_message=text)
            for n, (s, text) in enumerate(messages)
        ),
    )
    groups_df = message_groups.error_message_groups(runs_df)
    assert values(groups_df, "wording", "group_id") == [
        ("disk is full", 2),
        ("platte voll", 2),
        ("timeout", 1),
    ]


def test_many_equally_frequent_messages_in_one_scenario_form_one_group(
    spark, as_if_large
):
    rows = [
        failure(100 * w + n, error_message=generate_random_words(3, w))
        for w in range(60)
        for n in range(12)
    ]
    assert (
        values(message_groups.error_message_groups(runs(spark, *rows)), "group_id")
        == [1] * 60
    )


@pytest.mark.parametrize("count, first_day", [(10, 1), (300, 25)], ids=["rare", "late"])
def test_new_message_in_high_volume_scenario_forms_separate_group(
    spark, count, first_day
):
    # The messages are synthetic.
    baseline = [
        (1 + n % 28, text)
        for n in range(700)
        for text in ("no leader elected", "split vote")
    ]
    new = [(first_day + n % (29 - first_day), "dongle unplugged") for n in range(count)]
    rows = [
        failure(n, datetime(2025, 2, day), error_message=text)
        for n, (day, text) in enumerate(baseline + new)
    ]
    groups_df = message_groups.error_message_groups(runs(spark, *rows))
    assert values(groups_df, "wording", "group_id", "group_first_seen") == [
        ("dongle unplugged", 2, datetime(2025, 2, first_day)),
        ("no leader elected", 1, datetime(2025, 2, 1)),
        ("split vote", 1, datetime(2025, 2, 1)),
    ]
