"""Import and export plans for JSON Lines files, JDBC databases and ad-hoc SQL."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlake.functions.times import as_timestamp_ntz
from faultlake.jobs.daily import run_daily_load
from faultlake.plans import sql_parts as sql
from faultlake.plans.common import (
    AFTER_LAST_DELIVERY,
    TOMORROW,
    WEEK_AGO,
    read_gold_metrics,
    midnight,
    create_lakehouse,
    read_stored_runs,
)
from faultlake.schemas import INTEGER_FIELDS, SOURCE_FIELDS
from faultlake.scratch import new_scratch_path
from faultlake.sources import jdbc, json_lines
from faultlake.sources.dataset import read_table
from faultlake.sources.sql import run_query

log = logging.getLogger(__name__)

DATABASE_URL_SETTING = "spark.faultlake.database.url"

_RUN_COLUMN_TYPES = "test_id VARCHAR(36), start_time VARCHAR(26), end_time VARCHAR(26), status VARCHAR(50)"

_CREATE_TYPED_RUNS_SQL = """
CREATE TABLE {name} (
    test_id VARCHAR(36) NOT NULL PRIMARY KEY, app_id BIGINT NOT NULL, scenario_id BIGINT NOT NULL,
    start_time TIMESTAMP NOT NULL, end_time TIMESTAMP NOT NULL, duration_ms INTEGER NOT NULL,
    status VARCHAR(50) NOT NULL, error_message {long_text}, metadata_json {long_text},
    created_at TIMESTAMP DEFAULT '{load_time}'
)
"""

_ID_PARTITION_PREDICATES = (
    "test_id < '4'",
    "test_id >= '4' AND test_id < '8'",
    "test_id >= '8' AND test_id < 'c'",
    "test_id >= 'c'",
)

_CREATE_REVIEW_LIST_SQL = """
CREATE TABLE review_list (
    test_id STRING, app_id BIGINT, app_name STRING, scenario_id BIGINT, start_time TIMESTAMP_NTZ, duration_ms INT,
    error_message STRING, note STRING
) USING parquet
"""

_INSERT_REVIEW_LIST_SQL = """
INSERT INTO review_list
SELECT test_id, app_id, app_name, scenario_id, start_time, duration_ms, error_message, :note
FROM bronze_runs ANTI JOIN review_list USING (test_id) LEFT JOIN applications USING (app_id)
WHERE status = :status AND date(start_time) >= :first_date AND date(start_time) <= :last_date
"""

_MESSAGE_SEARCH_QUERY = """
SELECT scenario_id, scenario_name, run_count, matching_runs, latest_match
FROM (
    SELECT scenario_id, count(*) AS run_count, count_if(contains(error_message, :search_text)) AS matching_runs,
        max(start_time) FILTER (WHERE contains(error_message, :search_text)) AS latest_match
    FROM bronze_runs
    WHERE status = :status AND date(start_time) >= :first_date AND date(start_time) <= :last_date
    GROUP BY scenario_id
) LEFT JOIN scenarios USING (scenario_id)
"""


def ingest_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset's JSON lines to daily landing folders and read them back as a typed DataFrame."""
    landing_path = new_scratch_path(spark, "landing")
    json_lines.write_landing_folders(
        read_table(spark, data_dir, "run_lines"), landing_path
    )
    return json_lines.read_landing_folders(spark, landing_path)


_LINE_FIELDS = ", ".join(
    (
        sql.json_integer("document", name)
        if name in INTEGER_FIELDS
        else f"document ->> '$.{name}'"
    )
    + f" AS {name}"
    for name in SOURCE_FIELDS
)

INGESTED_LINES_SQL = f"""
SELECT landing_date, {_LINE_FIELDS}, CASE WHEN document IS NULL THEN line_text END AS corrupt_line
FROM {sql.PARSED_LINES}
"""


def load_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset's JSON lines to landing folders, run the daily load and return the gold metrics."""
    landing_path = new_scratch_path(spark, "landing")
    lake = create_lakehouse(spark, data_dir)
    json_lines.write_landing_folders(
        read_table(spark, data_dir, "run_lines"), landing_path
    )
    run_daily_load(
        json_lines.read_landed_records(spark, landing_path),
        lake,
        midnight(AFTER_LAST_DELIVERY),
    )
    return read_gold_metrics(lake)


LANDED_GOLD_SQL = f"""
WITH run_records AS (SELECT line_id AS arrival_seq, {_LINE_FIELDS} FROM {sql.PARSED_LINES})
{sql.build_gold_query(sql.LOADABLE_RUNS)}
"""


def export_runs_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored runs to daily JSON Lines files and read them back as a downstream consumer would."""
    export_path = new_scratch_path(spark, "export")
    json_lines.export_runs(read_stored_runs(spark, data_dir), export_path)
    return json_lines.read_exported_runs(spark, export_path)


EXPORTED_RUNS_SQL = """
SELECT test_id, start_time::DATE AS test_date, app_id, scenario_id,
    strftime(start_time, '%Y-%m-%dT%H:%M:%S.%f') AS start_time, strftime(end_time, '%Y-%m-%dT%H:%M:%S.%f') AS end_time,
    duration_ms, status, error_message, metadata_json
FROM bronze_runs
"""


def _get_database(spark: SparkSession) -> jdbc.Database:
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    return jdbc.Database(url) if url else jdbc.Database.embedded(spark)


def database_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored runs to a new database table over JDBC and read them back in parallel.

    The JDBC URL comes from `spark.faultlake.database.url`. If it is unset, an embedded database is used. That
    database is visible only to this process, so it requires a single-JVM session.
    """
    database = _get_database(spark)
    name = f"runs_{uuid.uuid4().hex}"
    runs = read_stored_runs(spark, data_dir)
    jdbc.write_table(runs, database, name, _RUN_COLUMN_TYPES)
    return jdbc.read_table(spark, database, name, runs.schema)


STORED_RUNS_SQL = "SELECT * FROM bronze_runs"


def database_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the last week's runs to a typed database table of older runs and return its contents.

    The database is chosen as in `database_roundtrip`. The append is attempted twice; the primary key constraint
    rejects the duplicate batch.
    """
    database = _get_database(spark)
    name = f"runs_{uuid.uuid4().hex}"
    runs = read_stored_runs(spark, data_dir)
    text_type = "CLOB" if database.is_derby else "TEXT"
    database.execute(
        spark,
        _CREATE_TYPED_RUNS_SQL.format(
            name=name, long_text=text_type, load_time=midnight(TOMORROW)
        ),
    )
    is_historical = F.coalesce(
        F.col("created_at") < as_timestamp_ntz(midnight(WEEK_AGO)), F.lit(False)
    )
    jdbc.append_rows(runs.filter(is_historical), database, name)

    batch = runs.filter(~is_historical).select(*SOURCE_FIELDS)
    log.info("Appended %d runs to %s", jdbc.append_rows(batch, database, name), name)
    try:
        jdbc.append_rows(batch, database, name)
    except jdbc.DatabaseRefusal as exc:
        log.info("The batch was refused the second time: %s", exc)
    return jdbc.read_typed_table(
        spark, database, name, runs.schema, _ID_PARTITION_PREDICATES
    )


APPENDED_RUNS_SQL = f"""
SELECT * REPLACE (if(created_at < '{WEEK_AGO}', created_at, TIMESTAMP '{TOMORROW}') AS created_at) FROM bronze_runs
"""


def parameter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per scenario over six weeks, and how many of their error messages contain the search text."""
    params = {
        "status": "failed",
        "first_date": date(2025, 2, 3),
        "last_date": date(2025, 3, 16),
        "search_text": "isn't",
    }
    tables = {
        name: read_table(spark, data_dir, name) for name in ("bronze_runs", "scenarios")
    }
    return run_query(spark, _MESSAGE_SEARCH_QUERY, params, tables)


MESSAGE_SEARCH_SQL = """
SELECT scenario_id, scenario_name, count(*) AS run_count,
    count(*) FILTER (strpos(error_message, 'isn''t') > 0) AS matching_runs,
    max(start_time) FILTER (strpos(error_message, 'isn''t') > 0) AS latest_match
FROM bronze_runs LEFT JOIN scenarios USING (scenario_id)
WHERE status = 'failed' AND start_time::DATE BETWEEN '2025-02-03' AND '2025-03-16'
GROUP BY scenario_id, scenario_name
"""


def parameter_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a failure review table by running a parameterized INSERT for two overlapping date ranges."""
    lake = create_lakehouse(spark, data_dir)
    lake.bronze.append(read_stored_runs(spark, data_dir))
    lake.execute(_CREATE_REVIEW_LIST_SQL)
    for first_date, last_date, note in (
        (date(2025, 2, 3), date(2025, 3, 2), "owner's review; 100% due"),
        (date(2025, 2, 24), date(2025, 3, 16), None),
    ):
        params = {
            "status": "failed",
            "first_date": first_date,
            "last_date": last_date,
            "note": note,
        }
        lake.execute(_INSERT_REVIEW_LIST_SQL, params)
    return lake.sql("SELECT * FROM review_list")


REVIEW_LIST_SQL = """
SELECT test_id, app_id, app_name, scenario_id, start_time, duration_ms, error_message,
    if(start_time::DATE <= '2025-03-02', 'owner''s review; 100% due', NULL) AS note
FROM bronze_runs LEFT JOIN applications USING (app_id)
WHERE status = 'failed' AND start_time::DATE BETWEEN '2025-02-03' AND '2025-03-16'
"""
