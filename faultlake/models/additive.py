"""Additive models whose score is a baseline plus one effect per factor, such as the application or the scenario.

Effects are stored as tables, fitted by aggregation and applied by joins, so a factor can have any number of levels.
Levels unseen during training have an effect of zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.operators.joins import lookup_join
from faultlake.scratch import materialize


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. `effects` pairs each factor's column name with a lookup table of `effect` by level."""

    baseline: float
    effects: tuple[tuple[str, DataFrame], ...]

    def with_score(self, runs: DataFrame) -> DataFrame:
        scored = runs.withColumn("score", F.lit(self.baseline))
        for factor, effect in self.effects:
            scored = _add_effect(scored, factor, effect, spread_by="test_id")
        return scored


def fit_stagewise(
    cells: DataFrame, baseline: float, factors: Sequence[str], effect_agg: Column
) -> AdditiveModel:
    """Fit each factor in turn to the residuals of the preceding factors.

    `cells` holds training totals grouped by all factors. `effect_agg` aggregates the cells of one level, which include
    the current `score`, into that level's score adjustment.
    """
    scored = cells.withColumns({"score": F.lit(baseline), "cell": F.xxhash64(*factors)})
    effects = []
    for factor in factors:
        if effects:
            scored = _add_effect(scored, *effects[-1], spread_by="cell")
        effects.append(
            (
                factor,
                materialize(scored.groupBy(factor).agg(effect_agg.alias("effect"))),
            )
        )
    return AdditiveModel(baseline, tuple(effects))


def _add_effect(
    scored: DataFrame, factor: str, effect: DataFrame, spread_by: str
) -> DataFrame:
    joined = lookup_join(scored, effect, [factor], spread_by=spread_by)
    return joined.withColumn(
        "score", F.col("score") + F.coalesce("effect", F.lit(0.0))
    ).drop("effect")
