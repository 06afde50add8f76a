"""Daily and weekly uptime trends per application.

Runs are pre-aggregated to one row per application and day or week, so window partition size is bounded by the date
range rather than by run volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlake.functions.numbers import percent_half_up
from faultlake.functions.runs import DEFAULT_UPTIME_TARGET
from faultlake.functions.times import week_start
from faultlake.operators.joins import lookup_join
from faultlake.scratch import materialize


def rolling_uptime(
    gold: DataFrame, window_days: int = 7, target_uptime: float = DEFAULT_UPTIME_TARGET
) -> DataFrame:
    """Compute uptime over the trailing `window_days` for every date whose window contains a run.

    `budget_burn` is the failure rate divided by the rate the target allows; 1 consumes exactly the error budget.
    """
    day_offset = F.col("age")
    total = F.sum("total_tests")
    failed = F.sum("failed_tests")
    return (
        # Repartition before the explode to shuffle one row per day instead of `window_days` rows.
        gold.repartition("app_id")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy("app_id", F.date_add("metric_date", day_offset).alias("metric_date"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("total_tests")).otherwise(0)).alias(
                "day_tests"
            ),
            total.alias("window_tests"),
            failed.alias("window_failed"),
            F.count("*").cast("int").alias("tested_days"),
            (100 * (total - failed) / total).alias("uptime_percentage"),
            (100 * failed / total / (100 - target_uptime)).alias("budget_burn"),
        )
    )


def noncompliance_streaks(gold: DataFrame) -> DataFrame:
    """Find streaks of consecutive non-compliant days per application. Untested days neither end nor extend a streak."""
    date_window = Window.partitionBy("app_id").orderBy("metric_date")
    with_streak_key = gold.withColumns(
        {
            "compliant_so_far": F.count_if("rto_compliant").over(date_window),
            "is_latest": F.lead("metric_date").over(date_window).isNull(),
        }
    )
    return (
        with_streak_key.filter(~F.col("rto_compliant"))
        .groupBy("app_id", "compliant_so_far")
        .agg(
            F.min("metric_date").alias("first_date"),
            F.max("metric_date").alias("last_date"),
            F.count("*").alias("tested_days"),
            F.sum("failed_tests").alias("failed_tests"),
            F.bool_or("is_latest").alias("is_open"),
        )
        .drop("compliant_so_far")
    )


def weekly_regressions(gold: DataFrame) -> DataFrame:
    """Compute each application's week-over-week uptime change and rank the drops within each week."""
    weekly_uptime = gold.groupBy(
        "app_id", week_start(F.col("metric_date")).alias("week_start")
    ).agg(
        F.sum("total_tests").alias("total_tests"),
        percent_half_up(F.sum("passed_tests"), F.sum("total_tests")).alias(
            "uptime_percentage"
        ),
    )
    previous_week = F.col("before")
    uptime = F.col("uptime_percentage")
    week_window = Window.partitionBy("app_id").orderBy("week_start")
    changes = materialize(
        weekly_uptime.withColumn(
            "before",
            F.lag(F.struct("week_start", "total_tests", uptime)).over(week_window),
        )
        .filter(F.datediff("week_start", previous_week["week_start"]) == 7)
        .select(
            "app_id",
            "week_start",
            "total_tests",
            previous_week["total_tests"].alias("previous_tests"),
            uptime,
            previous_week["uptime_percentage"].alias("previous_uptime"),
            (uptime - previous_week["uptime_percentage"])
            .cast("decimal(5,2)")
            .alias("uptime_change"),
        )
    )
    # Rank from value counts: a week can have any number of applications but at most 10,000 distinct drop values.
    count = F.col("count")
    cumulative_count = F.sum(count).over(
        Window.partitionBy("week_start").orderBy("uptime_change")
    )
    is_drop = F.col("uptime_change") < 0
    ranks = (
        changes.filter(is_drop)
        .groupBy("week_start", "uptime_change")
        .count()
        .select(
            "week_start",
            "uptime_change",
            (cumulative_count - count + 1).alias("drop_rank"),
        )
    )
    ranked_drops = lookup_join(
        changes.filter(is_drop),
        ranks,
        ["week_start", "uptime_change"],
        spread_by="app_id",
    )
    return changes.filter(~is_drop.eqNullSafe(True)).unionByName(
        ranked_drops, allowMissingColumns=True
    )
