"""Schemas and readers for the tables in a data directory, each stored as NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

REQUEST_LOG_SCHEMA = (
    "fetch_id bigint, run_id bigint, page_skip bigint, page_limit int, attempt int, fetched_at timestamp, "
    "http_status int, body string"
)

# Log and config tables have fixed schemas. `recalls` and `recall_feed` evolve with the feed, so theirs are inferred.
SCHEMAS = {
    "feed_pages": REQUEST_LOG_SCHEMA,
    "sync_runs": (
        "run_id bigint, started_at timestamp, api_key string, page_limit string, max_records string, "
        "sync_mode string, last_sync_date string, total_processed bigint, last_cursor bigint"
    ),
    "recall_updates": (
        "update_id bigint, issued_at timestamp, recall_number string, field_name string, new_value string"
    ),
    "recall_deletes": "delete_id bigint, issued_at timestamp, recall_number string",
    "remote_records": "record_id bigint, run_id bigint, record string",
    "remote_faults": "fault_id bigint, run_id bigint, page_skip bigint, attempt int, http_status int",
    "field_rules": (
        "field_name string, value_type string, value_format string, is_exact boolean, "
        "allowed_values array<string>, value_pattern string"
    ),
    "search_requests": (
        "request_id bigint, kind string, field_name string, term string, low_value string, high_value string, "
        "count_field string, page_skip int, page_limit int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
