from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from faultlake.functions import numbers
from tests.builders import evaluate_expression


def test_half_even_rounding_matches_numpy_on_ties(spark):
    minutes = np.arange(300, 1_800_001, 300) / 60_000
    assert (
        evaluate_expression(spark, numbers.round_half_even, minutes.tolist(), "double")
        == np.round(minutes, 2).tolist()
    )


def test_half_up_rounding_is_exact(spark):
    numerators = range(1601)
    expected = [
        (Decimal(100 * n) / 1600).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for n in numerators
    ]
    assert (
        evaluate_expression(
            spark, lambda n: numbers.percent_half_up(n, F.lit(1600)), numerators, "int"
        )
        == expected
    )


def test_half_up_rounding_does_not_overflow_on_max_bigint(spark):
    (ratio,) = evaluate_expression(
        spark,
        lambda total: numbers.ratio_half_up(total, F.lit(10**12)),
        [2**63 - 1],
        "bigint",
    )
    assert ratio == Decimal("9223372.04")
