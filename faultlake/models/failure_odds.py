"""Estimate application and scenario effects on failure odds with L2-regularised logistic regression.

The log odds that a run fails are m + a + s, where `m` is the intercept, `a` the application effect and `s` the scenario
effect. The fit minimises the negative log-likelihood plus half the sum of all squared `a` and `s`.

There are many applications but few scenarios. Given the scenario logits m + s, each application's `a` can be solved
independently on the executors. Tasks return only the gradient and Hessian terms for the scenario logits, and Newton's
method on those converges in a few iterations. No per-application data is collected to the driver.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.runs import APP_SCENARIO_KEYS, is_failed
from faultlake.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = "factor_kind string, factor_id bigint, total_tests bigint, failed_tests bigint, odds_factor double"
# Above this limit, the least-run scenarios share one coupling matrix row. This affects convergence speed, not the optimum.
_COUPLED_SCENARIOS = 256
_TOLERANCE = 1e-4
_MAX_PASSES = 200


def adjusted_failure_odds(runs: DataFrame) -> DataFrame:
    """Return the baseline odds and the odds factor of each application and scenario.

    The result is empty unless there are both passed and failed runs.
    """
    counts = F.count("*").alias("runs"), F.count_if(is_failed()).alias("failures")
    return odds_from_counts(runs.groupBy(*APP_SCENARIO_KEYS).agg(*counts))


def odds_from_counts(counts: DataFrame) -> DataFrame:
    """Compute the adjusted failure odds from `runs` and `failures` counts per application and scenario."""
    spark = counts.sparkSession
    apps = materialize(
        counts.groupBy("app_id").agg(
            F.collect_list(F.struct("scenario_id", "runs", "failures")).alias("cells")
        )
    )
    scenario_counts = (
        apps.select(F.inline("cells"))
        .groupBy("scenario_id")
        .agg(F.sum("runs"), F.sum("failures"))
    )
    sorted_scenarios = sorted(
        scenario_counts.collect(), key=lambda row: (-row[1], row[0])
    )
    scenario_ids, totals, failures = (
        np.array(sorted_scenarios, dtype=np.int64).reshape(-1, 3).T
    )
    if not 0 < failures.sum() < totals.sum():
        return spark.createDataFrame([], _SCHEMA)

    logits = _fit_scenario_effects(
        apps, scenario_ids, start=np.log((failures + 0.5) / (totals - failures + 0.5))
    )
    # The baseline is not penalised, so at the optimum it equals the mean scenario logit.
    baseline = logits.mean()
    driver_batches = [
        _build_factor_batch(
            "baseline", [0], [totals.sum()], [failures.sum()], [baseline]
        ),
        _build_factor_batch(
            "scenario", scenario_ids, totals, failures, logits - baseline
        ),
    ]
    app_factors = apps.mapInArrow(
        partial(_application_factor_batches, scenario_ids, logits), _SCHEMA
    )
    return app_factors.unionByName(
        spark.createDataFrame(pa.Table.from_batches(driver_batches), _SCHEMA)
    )


def _fit_scenario_effects(
    apps: DataFrame, scenario_ids: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Fit the scenario logits by Newton's method, scanning `apps` once per iteration and capping the step size at 1."""
    logits = start
    group_ids = np.minimum(np.arange(len(start)), _COUPLED_SCENARIOS - 1)
    for _ in range(_MAX_PASSES):
        terms = apps.mapInArrow(
            partial(_compute_derivatives, scenario_ids, logits, group_ids),
            "position bigint, term double",
        )
        derivatives = np.array(
            [
                total
                for _, total in sorted(
                    terms.groupBy("position").agg(F.sum("term")).collect()
                )
            ]
        )
        step = _newton_step(logits, group_ids, derivatives)
        logits = logits - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            return logits
    raise RuntimeError(f"The failure odds did not converge in {_MAX_PASSES} passes")


def _newton_step(
    logits: np.ndarray, group_ids: np.ndarray, derivatives: np.ndarray
) -> np.ndarray:
    num_scenarios = len(logits)
    num_groups = group_ids.max() + 1
    gradient, hessian_diag, schur_correction = np.split(
        derivatives, [num_scenarios, 2 * num_scenarios]
    )

    # The Hessian is a diagonal matrix minus `basis @ coupling @ basis.T`, which the Woodbury identity inverts cheaply.
    # The last column represents the baseline, which cancels the penalty on a uniform shift of all logits.
    basis = np.zeros((num_scenarios, num_groups + 1))
    basis[np.arange(num_scenarios), group_ids] = (
        hessian_diag / np.bincount(group_ids, hessian_diag)[group_ids]
    )
    basis[:, -1] = 1
    coupling = np.pad(schur_correction.reshape(num_groups, num_groups), (0, 1))
    coupling[-1, -1] = 1 / num_scenarios

    diagonal = hessian_diag + 1
    step = (gradient + logits - logits.mean()) / diagonal
    scaled_basis = basis / diagonal[:, None]
    inner = np.eye(num_groups + 1) - coupling @ (basis.T @ scaled_basis)
    return step + scaled_basis @ np.linalg.solve(inner, coupling @ (basis.T @ step))


class _FittedApplications:
    """Application effects fitted for one batch, with the scenario logits held fixed."""

    def __init__(
        self, batch: pa.RecordBatch, scenario_ids: np.ndarray, logits: np.ndarray
    ):
        counts = batch.column("cells")
        scenario_id, self.runs, self.failures = (
            field.to_numpy() for field in counts.flatten().flatten()
        )
        sort_order = np.argsort(scenario_ids)
        self.scenario = sort_order[
            np.searchsorted(scenario_ids, scenario_id, sorter=sort_order)
        ]
        self.app = np.repeat(np.arange(len(batch)), counts.value_lengths().to_numpy())
        self.effects = np.zeros(len(batch))
        for _ in range(_MAX_PASSES):
            probability = 1 / (
                1 + np.exp(-logits[self.scenario] - self.effects[self.app])
            )
            self.residual = self.runs * probability - self.failures
            self.weight = self.runs * probability * (1 - probability)
            step = (self.per_app(self.residual) + self.effects) / (
                self.per_app(self.weight) + 1
            )
            if np.abs(step).max() < 1e-13:
                break
            self.effects -= np.clip(step, -1, 1)

    def per_app(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.app, values)


def _compute_derivatives(
    scenario_ids: np.ndarray,
    logits: np.ndarray,
    group_ids: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's gradient, Hessian diagonal and Schur complement correction for the scenario logits."""
    num_scenarios = len(logits)
    num_groups = group_ids.max() + 1
    gradient = np.zeros(num_scenarios)
    hessian_diag = np.zeros(num_scenarios)
    schur_correction = np.zeros((num_groups, num_groups))
    for batch in batches:
        fit = _FittedApplications(batch, scenario_ids, logits)
        gradient += np.bincount(fit.scenario, fit.residual, num_scenarios)
        hessian_diag += np.bincount(fit.scenario, fit.weight, num_scenarios)
        weights = np.zeros((len(batch), num_groups))
        np.add.at(weights, (fit.app, group_ids[fit.scenario]), fit.weight)
        schur_correction += weights.T @ (
            weights / (fit.per_app(fit.weight) + 1)[:, None]
        )
    terms = np.concatenate([gradient, hessian_diag, schur_correction.ravel()])
    yield pa.record_batch({"position": np.arange(len(terms)), "term": terms})


def _application_factor_batches(
    scenario_ids: np.ndarray, logits: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fit = _FittedApplications(batch, scenario_ids, logits)
        app_ids = batch.column("app_id").to_numpy()
        yield _build_factor_batch(
            "application",
            app_ids,
            fit.per_app(fit.runs),
            fit.per_app(fit.failures),
            fit.effects,
        )


def _build_factor_batch(
    kind: str, ids: ArrayLike, runs: ArrayLike, failures: ArrayLike, log_odds: ArrayLike
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "factor_kind": [kind] * len(ids),
            "factor_id": np.array(ids, dtype=np.int64),
            "total_tests": np.array(runs, dtype=np.int64),
            "failed_tests": np.array(failures, dtype=np.int64),
            "odds_factor": np.exp(log_odds),
        }
    )
