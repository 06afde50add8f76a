import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from faultlake.operators import quantiles
from tests.builders import make_df


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return {
        None: [0],
        1: [5, 5, 5, 5],
        2: [0, 2**52],
        3: [rng.randint(0, 3) for _ in range(100)],
        4: [10**9 + rng.randint(0, 500) for _ in range(1001)],
        5: [int(rng.lognormvariate(10, 4)) for _ in range(3000)],
    }


@pytest.fixture
def counts(spark, groups):
    rows = [(group, value) for group, samples in groups.items() for value in samples]
    return quantiles.value_counts(
        make_df(spark, rows, group="int", size="bigint"), ["group"], F.col("size")
    )


def test_nearest_rank_percentiles_match_sorted_reference(counts, groups):
    percents = (1, 50, 90, 99, 100)
    result_df = quantiles.values_at_positions(
        counts, ["group"], **{f"p{p}": quantiles.nearest_rank(p) for p in percents}
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == {
        group: (
            len(samples),
            *(sorted(samples)[math.ceil(p * len(samples) / 100) - 1] for p in percents),
        )
        for group, samples in groups.items()
    }


def test_medians_average_two_middle_values(counts, groups):
    result = dict(quantiles.medians(counts, ["group"], "median").collect())
    assert result == {
        group: statistics.median(samples) for group, samples in groups.items()
    }
