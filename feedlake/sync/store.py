"""Storage for a sync target: the keyed table, its sync state, and quarantined or rejected records."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.columns import quoted
from feedlake.operators.frames import create_literal_df
from feedlake.recall import DELETED, SYNCED_AT
from feedlake.sources.layout import RECALL_FEED, FeedLayout
from feedlake.sources.versioned import VersionedTable
from feedlake.sync.state import SyncState

# Row lineage: the record's source page, its position in that page, and the number of the load that wrote it.
FETCH_ID = "_fetch_id"
POSITION = "_position"
LOAD = "_load"
# Timestamp of the latest page, delivery, update or delete that changed a row; null for rows from an adopted table.
AS_OF = "_as_of"
# The feed's original text for each numeric value in a record, keyed by flattened field name.
NUMBER_TEXTS = "_number_texts"
BOOKKEEPING_COLUMNS = (FETCH_ID, POSITION, LOAD, AS_OF, NUMBER_TEXTS)

_PAGE_LIST_SCHEMA = "fetched_at timestamp, fetch_id bigint"


class RecallStore:
    """The tables under one target folder. A new store uses the recall feed layout unless `layout` is given."""

    def __init__(
        self, spark: SparkSession, target: str, layout: FeedLayout | None = None
    ) -> None:
        if not target:
            raise ValueError("A sync needs a target folder")
        self.spark = spark
        self.path = target.rstrip("/")
        self.recalls = VersionedTable(spark, f"{self.path}/recalls")
        self._first_state = SyncState(layout=layout or RECALL_FEED)
        table_layout = self.state.layout
        if layout and (layout.key, layout.cursor_field) != (
            table_layout.key,
            table_layout.cursor_field,
        ):
            raise ValueError(
                f"The table at {target} has the key {table_layout.key} and the cursor field {table_layout.cursor_field}"
            )

    @property
    def state(self) -> SyncState:
        """The state that was committed with the table's current version."""
        return (
            SyncState.from_dict(self.recalls.version.state)
            if self.recalls.exists
            else self._first_state
        )

    def rows(self) -> DataFrame:
        """Read the table. Before the first write, return an empty DataFrame with the documented columns."""
        if self.recalls.exists:
            return self.recalls.read()
        columns_ddl = ", ".join(
            f"{quoted(name)} string" for name in self.state.layout.text_columns
        )
        return create_literal_df(
            self.spark, [], f"{columns_ddl}, {SYNCED_AT} timestamp, {DELETED} boolean"
        ).limit(0)

    def start_from(self, parquet_path: str, cursor: date | None = None) -> None:
        """Bootstrap the store from the flattened table and date cursor of earlier syncs."""
        self.recalls.adopt(
            parquet_path,
            SyncState(last_sync_date=cursor, layout=self.state.layout).to_dict(),
        )

    def quarantine(self) -> VersionedTable:
        """Return the deduplicated table of unreadable pages and invalid records."""
        return VersionedTable(self.spark, f"{self.path}/quarantine")

    def rejected_operations(self) -> VersionedTable:
        """Return the deduplicated table of deliveries, updates and deletes rejected for a missing key."""
        return VersionedTable(self.spark, f"{self.path}/rejected_operations")

    def page_list(self, name: str) -> DataFrame:
        """Read `fetched_at` and `fetch_id` from a page list written by `write_page_list`."""
        return self.spark.read.schema(_PAGE_LIST_SCHEMA).parquet(f"{self.path}/{name}")

    def write_page_list(self, pages: DataFrame) -> str:
        """Write a page list and return its name. The list has no effect until a committed state references it."""
        name = f"pages_read/{uuid.uuid4().hex}"
        pages.write.parquet(f"{self.path}/{name}")
        return name


def scan_table(
    spark: SparkSession, location: str, view: str | None = None
) -> DataFrame:
    """Read a snapshot of the synced table from a sync's target folder or from plain Parquet.

    If `view` is given, also register the table as a temporary view with that name for use in `spark.sql`.
    """
    table = RecallStore(spark, location).recalls
    df = table.read() if table.exists else spark.read.parquet(location)
    if view:
        df.createOrReplaceTempView(view)
    return df
