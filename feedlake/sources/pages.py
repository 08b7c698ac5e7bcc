"""Parse logged responses into pages and records. Parsing requires no shuffle.

A *request* is a row of the request log. It is *answered* if its status is 200 and its body is a valid JSON object,
and it is a *page* if that object has a `results` array. The array's *elements* are usually records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.columns import bind
from feedlake.functions.dates import compact_date
from feedlake.functions.json_cells import (
    cell_to_json,
    flatten_entries,
    integer_value,
    json_type,
    members,
    cell_to_text,
    string_value,
    tag_json,
)
from feedlake.functions.json_text import parse_json
from feedlake.operators.frames import compute_once, repartition_small_scan
from feedlake.operators.pagination import MAX_PAGE_LIMIT
from feedlake.recall import KEY
from feedlake.sources.layout import RECALL_FEED, FeedLayout
from feedlake.sources.tables import REQUEST_LOG_SCHEMA

HTTP_OK = 200
# A record on a later page replaces one on an earlier page.
PAGE_ORDER = ("fetched_at", "fetch_id")
# Sentinel position for a rejected page, which has no elements.
WHOLE_PAGE_POSITION = -1
# Standard column names for a record's key and cursor field, independent of the feed's field names.
RECORD_KEY = "record_key"
RECORD_DAY = "record_day"

SOURCE_FORMATS = ("parquet", "json")
_PAGING_SCHEMA = "meta struct<results struct<skip bigint, limit int>>"


def read_requests(
    spark: SparkSession, source: str, source_format: str = "parquet"
) -> DataFrame:
    """Read landed responses as a request log, from Parquet or from a directory with one JSON file per page."""
    if source_format == "parquet":
        return repartition_small_scan(
            spark.read.schema(REQUEST_LOG_SCHEMA).parquet(source)
        )
    if source_format == "json":
        return files_as_requests(
            spark.read.text(source, wholetext=True, recursiveFileLookup=True)
        )
    raise ValueError(
        f"The source format must be one of {SOURCE_FORMATS}, not {source_format!r}"
    )


def files_as_requests(files: DataFrame) -> DataFrame:
    """Convert whole-text files to request log rows using each file's path, modification time and paging metadata."""
    paging = F.from_json("value", _PAGING_SCHEMA)["meta"]["results"]
    return files.select(
        F.xxhash64("_metadata.file_path").alias("fetch_id"),
        F.lit(0).cast("long").alias("run_id"),
        F.coalesce(paging["skip"], F.lit(0)).alias("page_skip"),
        F.coalesce(paging["limit"], F.lit(MAX_PAGE_LIMIT)).alias("page_limit"),
        F.lit(1).alias("attempt"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("value").alias("body"),
    )


def _parse_envelope(body: Column) -> Column:
    # A non-array `results` fails the full-schema parse even if the body is valid JSON, so fall back to `meta` only.
    without_results = parse_json(body, "struct<meta string>").withField(
        "results", F.lit(None).cast("array<string>")
    )
    return F.coalesce(
        parse_json(body, "struct<meta string, results array<string>>"), without_results
    )


def _with_envelope(requests: DataFrame, body: Column) -> DataFrame:
    """Add an `envelope` struct of `meta` and `results`, which is null unless the request was answered."""
    return compute_once(
        requests,
        "envelope",
        F.when(F.col("http_status") == HTTP_OK, _parse_envelope(body)),
    )


def measure_responses(requests: DataFrame) -> DataFrame:
    """Replace each request's body with an `answered` flag and `records`, the length of `results` (0 if missing)."""
    metrics = {
        "answered": F.col("envelope").isNotNull(),
        "records": F.coalesce(F.array_size("envelope.results"), F.lit(0)),
    }
    return (
        _with_envelope(requests, F.col("body"))
        .withColumns(metrics)
        .drop("body", "envelope")
    )


def _decode_responses(requests: DataFrame) -> DataFrame:
    """Filter to HTTP 200 responses and parse each body into an `envelope` of tagged JSON cells."""
    return _with_envelope(
        requests.filter(F.col("http_status") == HTTP_OK), tag_json("body")
    )


def _reported_total() -> Column:
    paging = members(F.col("envelope.meta"), "results")["results"]
    return bind(members(paging, "total")["total"], integer_value)


def _is_loadable(key: Column, report_date: Column, since: Column | None) -> Column:
    """Check that a record has a key and was reported on or after `since` (YYYYMMDD, ignored if None or null)."""
    return (
        key.isNotNull()
        if since is None
        else key.isNotNull() & F.coalesce(report_date >= since, since.isNull())
    )


def summarize_responses(
    requests: DataFrame, since: Column | None = None, layout: FeedLayout = RECALL_FEED
) -> DataFrame:
    """Return the answered requests with each body replaced by summary columns.

    Adds `is_page`, `records` (element count), `loaded` and `keys` (count and keys of loadable records), `latest`
    (their latest valid report date) and `announced` (the total reported in the envelope).
    """

    def extract_key_and_date(fields: Column) -> Column:
        key = string_value(fields[layout.key])
        report_date = string_value(fields[layout.cursor_field])
        return F.struct(key.alias("key"), report_date.alias("date"))

    results = F.coalesce("envelope.results", F.array())
    key_dates = F.transform(
        results, lambda element: members(element, layout.key, layout.cursor_field)
    )
    key_dates = F.transform(key_dates, extract_key_and_date)
    valid_responses = _decode_responses(requests).filter(F.col("envelope").isNotNull())
    return (
        compute_once(
            valid_responses,
            "loadable",
            F.filter(key_dates, lambda x: _is_loadable(x["key"], x["date"], since)),
        )
        .withColumns(
            {
                "is_page": F.col("envelope.results").isNotNull(),
                "records": F.size(results),
                "loaded": F.size("loadable"),
                "keys": F.col("loadable.key"),
                "latest": F.array_max(F.transform("loadable.date", compact_date)),
                "announced": _reported_total(),
            }
        )
        .drop("body", "envelope", "loadable")
    )


def classify_records(
    elements: DataFrame, since: Column | None = None, layout: FeedLayout = RECALL_FEED
) -> DataFrame:
    """Add a `loads` flag for each `element` cell, plus a `reason` and `raw` text for those to be quarantined.

    RECORD_KEY and RECORD_DAY are populated when the corresponding fields are strings.
    """
    element, fields = F.col("element"), F.col("head")
    key = fields[layout.key]
    reason = (
        F.when(string_value(key).isNotNull(), None)
        .when(fields.isNull(), "not_an_object")
        .when(key.isNull(), "missing_key")
        .otherwise("key_not_text")
    )
    return (
        compute_once(
            elements, "head", members(element, layout.key, layout.cursor_field)
        )
        .withColumns(
            {
                RECORD_KEY: string_value(key),
                RECORD_DAY: string_value(fields[layout.cursor_field]),
            }
        )
        .withColumns(
            {
                "reason": reason,
                "loads": _is_loadable(F.col(RECORD_KEY), F.col(RECORD_DAY), since),
            }
        )
        .withColumn("raw", F.when(F.col("reason").isNotNull(), cell_to_json(element)))
        .drop("head")
    )


def split_records(
    requests: DataFrame, since: Column | None = None, layout: FeedLayout = RECALL_FEED
) -> DataFrame:
    """Explode pages into one row per element. A 200 response with no elements gets one row at WHOLE_PAGE_POSITION.

    Adds `records` (null unless the response is a page), `position`, the `element` cell and the columns from
    `classify_records`. An unparseable response also gets a `reason`, with its body as the `raw` text.
    """
    elements = _decode_responses(requests).select(
        *(name for name in requests.columns if name != "body"),
        F.when(F.col("envelope").isNull(), F.struct("body")).alias("unreadable"),
        F.array_size("envelope.results").alias("records"),
        "envelope.results",
    )
    elements = elements.select(
        "*", F.posexplode_outer("results").alias("position", "element")
    ).drop("results")
    is_element = F.col("position").isNotNull()
    is_unreadable = F.col("unreadable").isNotNull()
    page_level_overrides = {
        "position": F.coalesce("position", F.lit(WHOLE_PAGE_POSITION)),
        "reason": F.when(is_element, F.col("reason")).when(
            is_unreadable, "unreadable_page"
        ),
        "raw": F.when(is_element, F.col("raw")).otherwise(F.col("unreadable.body")),
    }
    return (
        classify_records(elements, since, layout)
        .withColumns(page_level_overrides)
        .drop("unreadable")
    )


def unwrap_results(requests: DataFrame) -> DataFrame:
    """Explode pages into one row per element, with its JSON text, feed offset and envelope metadata."""
    element = F.col("element")
    last_updated = members(F.col("envelope.meta"), "last_updated")["last_updated"]
    pages = _decode_responses(requests).withColumns(
        {
            "source_total": _reported_total(),
            "last_updated": bind(last_updated, string_value),
        }
    )
    return pages.select(
        "*", F.posexplode("envelope.results").alias("position", "element")
    ).select(
        "fetch_id",
        "position",
        "run_id",
        F.try_add("page_skip", "position").alias("record_offset"),
        "source_total",
        "last_updated",
        json_type(element).alias("json_type"),
        bind(members(element, KEY)[KEY], string_value).alias(KEY),
        cell_to_json(element).alias("record"),
    )


def explode_record_cells(requests: DataFrame) -> DataFrame:
    """Explode each result object, keyed or not, into a row per flattened field: `column_name`, `json_type`, `value`."""
    element, cell = F.col("element"), F.col("cell")
    return (
        _decode_responses(requests)
        .select(
            "fetch_id",
            "fetched_at",
            F.posexplode("envelope.results").alias("position", "element"),
        )
        .filter(element.startswith("{"))
        .select(
            "fetch_id",
            "fetched_at",
            "position",
            F.inline(flatten_entries(element)).alias("column_name", "cell"),
        )
        .withColumns({"json_type": json_type(cell), "value": cell_to_text(cell)})
        .drop("cell")
    )
