"""Incrementally sync the recall table from newly landed pages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedlake.sources.layout import FeedLayout
from feedlake.sources.pages import SOURCE_FORMATS, files_as_requests
from feedlake.sources.storage import staged
from feedlake.sources.tables import REQUEST_LOG_SCHEMA
from feedlake.streaming.landing import LandingZone
from feedlake.sync.load import flatten_records, load_records
from feedlake.sync.store import RecallStore


def sync_stream(
    spark: SparkSession,
    landing: LandingZone,
    target: str,
    source_format: str = "parquet",
    layout: FeedLayout | None = None,
) -> None:
    """Merge newly landed pages into the table under `target`, with no cursor filter or record limit.

    Each row tracks its source page, so a late-arriving page cannot overwrite a newer record. Response bodies remain
    strings in the stream's schema, which allows schema evolution in any batch.
    """
    if source_format not in SOURCE_FORMATS:
        raise ValueError(
            f"The source format must be one of {SOURCE_FORMATS}, not {source_format!r}"
        )
    store = RecallStore(spark, target, layout)

    def merge_batch(df: DataFrame, batch_id: int) -> None:
        if batch_id == store.state.last_stream_batch:
            return
        state = replace(store.state, last_stream_batch=batch_id)
        with staged(df) as records:
            load_records(store, records, state.counted)

    if source_format == "json":
        requests = files_as_requests(landing.whole_texts(spark))
    else:
        requests = landing.parquet(spark, REQUEST_LOG_SCHEMA)
    landing.catch_up(
        flatten_records(requests, layout=store.state.layout), store.recalls, merge_batch
    )
