"""Plans for lakehouse setup, dimension maintenance, constraint enforcement, compaction and reset."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlake.functions.runs import load_date
from faultlake.functions.times import ALL_DAYS
from faultlake.jobs import compaction
from faultlake.jobs.daily import catch_up_gold, catch_up_silver
from faultlake.jobs.dimensions import (
    insert_new_members,
    get_latest_valid_rows,
    upsert_members,
)
from faultlake.jobs.maintenance import count_rows, describe_tables, truncate_fact_tables
from faultlake.operators.metrics import gold_rows
from faultlake.plans import sql_parts as sql
from faultlake.plans.common import (
    TODAY,
    midnight,
    create_lakehouse,
    create_namespace,
    read_new_records,
    read_stored_runs,
)
from faultlake.schemas import SOURCE_FIELDS
from faultlake.scratch import new_scratch_path, rewritten
from faultlake.sources.dataset import read_table
from faultlake.tables.catalog import Table
from faultlake.tables.definitions import APPLICATIONS
from faultlake.tables.lakehouse import Lakehouse
from faultlake.tables.writes import ConstraintViolation, insert, insert_absent, upsert

log = logging.getLogger(__name__)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the five tables after creating them, loading initial data and rerunning the idempotent setup."""
    lake = create_lakehouse(spark, data_dir)
    lake.bronze.append(read_stored_runs(spark, data_dir))
    return describe_tables(Lakehouse(spark, lake.location))


TABLE_DESCRIPTIONS_SQL = """
SELECT 'applications' AS table_role, list_sort(list(column_name)) AS column_names,
    (SELECT count(*) FROM applications) AS row_count, true AS has_comment
FROM (DESCRIBE applications)
UNION ALL
SELECT 'scenarios', list_sort(list(column_name)), (SELECT count(*) FROM scenarios), false FROM (DESCRIBE scenarios)
UNION ALL
SELECT 'bronze', list_sort(list(column_name)), (SELECT count(*) FROM bronze_runs), true FROM (DESCRIBE bronze_runs)
UNION ALL
SELECT 'silver', list_sort(list(column_name) || ['app_name', 'scenario_name']), 0, true FROM (DESCRIBE bronze_runs)
UNION ALL
SELECT 'gold', list_sort([
    'metric_id', 'app_id', 'metric_date', 'total_tests', 'passed_tests', 'failed_tests', 'uptime_percentage',
    'avg_duration_ms', 'mttr_minutes', 'rto_compliant', 'created_at'
]), 0, true
"""


def seed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new members from each dimension's feed and return the union of both dimensions."""
    lake = create_lakehouse(spark, data_dir)
    insert_new_members(
        lake.applications,
        read_table(spark, data_dir, "application_feed"),
        midnight(TODAY),
    )
    insert_new_members(
        lake.scenarios, read_table(spark, data_dir, "scenario_feed"), midnight(TODAY)
    )
    return lake.sql("""
        SELECT 'application' AS dimension, app_id AS member_id, app_name AS member_name, description,
            rto_requirement_minutes, is_critical, owner_team, NULL AS component_tested, created_at
        FROM applications
        UNION ALL
        SELECT 'scenario', scenario_id, scenario_name, scenario_description,
            NULL, NULL, NULL, component_tested, created_at
        FROM scenarios
        """)


_ACCEPTED_APPLICATIONS = """
    SELECT * FROM application_feed
    WHERE length(app_name) <= 255 AND rto_requirement_minutes IS NOT NULL AND coalesce(length(owner_team), 0) <= 255
"""

SEEDED_DIMENSIONS_SQL = f"""
WITH new_applications AS (
    SELECT * FROM ({_ACCEPTED_APPLICATIONS}) ANTI JOIN applications USING (app_name)
    QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY feed_seq) = 1
), new_scenarios AS (
    SELECT * FROM scenario_feed ANTI JOIN scenarios USING (scenario_name)
    WHERE length(scenario_name) <= 255 AND length(component_tested) <= 255
    QUALIFY row_number() OVER (PARTITION BY scenario_name ORDER BY feed_seq) = 1
)
SELECT 'application' AS dimension, app_id AS member_id, app_name AS member_name, description, rto_requirement_minutes,
    is_critical, owner_team, NULL::VARCHAR AS component_tested, created_at
FROM applications
UNION ALL
SELECT 'application', (SELECT coalesce(max(app_id), 0) FROM applications) + row_number() OVER (ORDER BY feed_seq),
    app_name, description, rto_requirement_minutes, is_critical, owner_team, NULL, TIMESTAMP '{TODAY}'
FROM new_applications
UNION ALL
SELECT 'scenario', scenario_id, scenario_name, scenario_description, NULL, NULL, NULL, component_tested, created_at
FROM scenarios
UNION ALL
SELECT 'scenario', (SELECT coalesce(max(scenario_id), 0) FROM scenarios) + row_number() OVER (ORDER BY feed_seq),
    scenario_name, scenario_description, NULL, NULL, NULL, component_tested, TIMESTAMP '{TODAY}'
FROM new_scenarios
"""


def upsert_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert RTO requirements and owner teams from the feed, and return each application with the action applied."""
    existing_df, feed = (
        read_table(spark, data_dir, name)
        for name in ("applications", "application_feed")
    )
    keys = ["app_name"]
    update_columns = ["rto_requirement_minutes", "owner_team"]
    applications = create_namespace(spark).table(APPLICATIONS)
    applications.append(existing_df)
    upsert_members(applications, feed, keys, update_columns, midnight(TODAY))

    existing_keys = existing_df.select(*keys, F.lit(True).alias("known"))
    feed_keys = get_latest_valid_rows(applications, feed, keys, update_columns).select(
        *keys, "feed_seq"
    )
    action = (
        F.when(F.col("feed_seq").isNull(), "untouched")
        .when(F.col("known"), "updated")
        .otherwise("inserted")
    )
    joined_df = (
        applications.read()
        .join(existing_keys, keys, "left")
        .join(feed_keys, keys, "left")
    )
    return joined_df.select(*APPLICATIONS.columns, action.alias("action"))


UPSERTED_APPLICATIONS_SQL = f"""
WITH latest AS (
    SELECT * FROM ({_ACCEPTED_APPLICATIONS})
    QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY feed_seq DESC) = 1
)
SELECT app_id, app_name, coalesce(f.rto_requirement_minutes, a.rto_requirement_minutes) AS rto_requirement_minutes,
    a.is_critical, if(feed_seq IS NULL, a.owner_team, f.owner_team) AS owner_team, a.description,
    created_at, updated_at, if(feed_seq IS NULL, 'untouched', 'updated') AS action
FROM applications a LEFT JOIN latest f USING (app_name)
UNION ALL
SELECT (SELECT coalesce(max(app_id), 0) FROM applications) + row_number() OVER (ORDER BY feed_seq), app_name,
    rto_requirement_minutes, false, owner_team, NULL, TIMESTAMP '{TODAY}', TIMESTAMP '{TODAY}', 'inserted'
FROM latest ANTI JOIN applications USING (app_name)
"""


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze, silver and gold rows derived from the stored runs."""
    bronze = read_stored_runs(spark, data_dir)
    silver = bronze.filter(load_date().isNotNull())
    return count_rows({"bronze": bronze, "silver": silver, "gold": gold_rows(silver)})


LAYER_COUNTS_SQL = """
SELECT 'bronze' AS layer, count(*) AS record_count FROM bronze_runs
UNION ALL SELECT 'silver', count(created_at) FROM bronze_runs
UNION ALL SELECT 'gold', count(DISTINCT (app_id, start_time::DATE)) FROM bronze_runs WHERE created_at IS NOT NULL
"""


def reset_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a lakehouse and return the row counts of its five tables before and after truncating the fact tables."""
    lake = create_lakehouse(spark, data_dir)
    lake.bronze.append(read_stored_runs(spark, data_dir))
    # Match the nightly loads: silver contains only runs that have a load date.
    catch_up_silver(lake, midnight(TODAY), load_days=ALL_DAYS)
    catch_up_gold(lake, midnight(TODAY))
    return truncate_fact_tables(lake)


RESET_ROW_COUNTS_SQL = f"""
SELECT layer AS table_role, record_count AS rows_before, 0::BIGINT AS rows_after FROM ({LAYER_COUNTS_SQL})
UNION ALL SELECT 'applications', count(*), count(*) FROM applications
UNION ALL SELECT 'scenarios', count(*), count(*) FROM scenarios
"""


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append runs to bronze in four batches by start hour, compact the files and return the table's contents."""
    lake = Lakehouse(spark, new_scratch_path(spark, "lakehouse"))
    for first_hour in range(0, 24, 6):
        lake.bronze.append(
            read_stored_runs(spark, data_dir).filter(
                F.hour("start_time").between(first_hour, first_hour + 5)
            )
        )
    compaction.compact_bronze(lake.location)
    return lake.bronze.read()


UNCHANGED_RUNS_SQL = "SELECT * FROM bronze_runs"


def checked_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of an import, an insert and an upsert of unvalidated rows.

    A write that violates a constraint is retried without the violating rows.
    """
    lake = create_lakehouse(spark, data_dir)
    normalized_names = read_table(spark, data_dir, "applications").select(
        "app_id", F.rtrim(F.lower("app_name")).alias("app_name")
    )
    outcomes = [
        _write_outcome(
            "import",
            insert,
            lake.bronze,
            read_new_records(spark, data_dir).select(*SOURCE_FIELDS),
        ),
        _write_outcome(
            "insert_absent",
            insert_absent,
            lake.silver,
            read_stored_runs(spark, data_dir),
        ),
        _write_outcome(
            "upsert",
            partial(upsert, keys=["app_id"]),
            lake.applications,
            normalized_names,
        ),
    ]
    return reduce(DataFrame.unionByName, outcomes)


def _write_outcome(
    write_kind: str,
    write_fn: Callable[[Table, DataFrame], object],
    table: Table,
    df: DataFrame,
) -> DataFrame:
    before_df = rewritten(table.read()) if table.has_partitions() else None
    rejected_count = 0
    try:
        write_fn(table, df)
    except ConstraintViolation as violation:
        log.warning("%s", violation)
        rejected_count = violation.offenders.count()
        write_fn(table, violation.acceptable)
    after_df = table.read()
    return df.agg(
        F.lit(write_kind).alias("write_kind"),
        F.count("*").alias("offered_rows"),
        F.lit(rejected_count).cast("bigint").alias("offending_rows"),
        F.lit("refused" if rejected_count else "written").alias("outcome"),
        F.lit(after_df.count()).cast("bigint").alias("stored_rows"),
        F.lit(
            (after_df if before_df is None else after_df.exceptAll(before_df)).count()
        )
        .cast("bigint")
        .alias("changed_rows"),
    )


_HAS_KNOWN_IDS = "app_id IN (SELECT app_id FROM applications) AND scenario_id IN (SELECT scenario_id FROM scenarios)"

WRITE_OUTCOMES_SQL = f"""
WITH offered AS (
    SELECT 'import' AS write_kind, true AS alters, coalesce(
        {sql.STORABLE} AND duration_ms >= -2147483648 AND status IN ('passed', 'failed') AND {_HAS_KNOWN_IDS}
        AND {sql.parse_timestamp("start_time")} IS NOT NULL AND {sql.parse_timestamp("end_time")} IS NOT NULL
        AND count(*) OVER (PARTITION BY lower(test_id)) = 1, false) AS sound
    FROM run_records
    UNION ALL
    SELECT 'insert_absent', true, {_HAS_KNOWN_IDS} FROM bronze_runs
    UNION ALL
    SELECT 'upsert', app_name != rtrim(lower(app_name), ' '),
        count(*) OVER (PARTITION BY rtrim(lower(app_name), ' ')) = 1
    FROM applications
)
SELECT write_kind, count(sound) AS offered_rows, count(*) FILTER (NOT sound) AS offending_rows,
    if(offending_rows > 0, 'refused', 'written') AS outcome,
    if(write_kind = 'upsert', offered_rows, offered_rows - offending_rows) AS stored_rows,
    count(*) FILTER (sound AND alters) AS changed_rows
FROM (VALUES ('import'), ('insert_absent'), ('upsert')) kinds(write_kind) LEFT JOIN offered USING (write_kind)
GROUP BY write_kind
"""
