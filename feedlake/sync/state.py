"""Sync state that is persisted between runs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Any, NamedTuple

from feedlake.sources.layout import RECALL_FEED, FeedLayout
from feedlake.sync.settings import INCREMENTAL

_DATE_FIELDS = ("last_sync_date", "pending_max", "since")


class PageCursor(NamedTuple):
    """A position in the processing order of landed pages."""

    fetched_micros: int
    fetch_id: int


@dataclass(frozen=True)
class LoadSummary:
    """Metrics for the pages processed by one load.

    `quarantined` counts invalid elements plus `unreadable_pages`. `keys` counts the distinct keys of the `loaded`
    records, and `new_fields` counts their flattened field names that were not yet in the table.
    """

    pages: int = 0
    elements: int = 0
    loaded: int = 0
    quarantined: int = 0
    unreadable_pages: int = 0
    keys: int = 0
    new_fields: int = 0
    latest_report: date | None = None

    @property
    def skipped(self) -> int:
        """The number of valid records dated before the date cursor."""
        return self.elements - self.loaded - (self.quarantined - self.unreadable_pages)

    def __add__(self, other: LoadSummary) -> LoadSummary:
        """Combine two load summaries. A key present in both loads is counted twice."""
        counts = {
            name: value + getattr(other, name)
            for name, value in asdict(self).items()
            if name != "latest_report"
        }
        return LoadSummary(
            **counts, latest_report=_max_date(self.latest_report, other.latest_report)
        )


@dataclass(frozen=True)
class SyncState:
    """A sync checkpoint. A *pass* reads the feed once from start to end, in as many runs as the record budget requires.

    The date cursor advances only when a pass completes. The feed is not sorted by date, so advancing it earlier would
    skip records on unread pages. The cursor never decreases and is never derived from the system clock.
    """

    last_sync_date: date | None = None
    total_processed: int = 0
    loads: int = 0
    last_stream_batch: int | None = None
    layout: FeedLayout = RECALL_FEED
    # Columns typed as string only because all their values have been null so far.
    untyped_columns: tuple[str, ...] = ()
    # The most recent page source, and the name of the stored list of pages already loaded from it.
    source: str | None = None
    pages_read: str | None = None
    # The pass in progress: its date filter, offset, next landed page and latest report date so far.
    since: date | None = None
    last_cursor: int = 0
    next_page: PageCursor | None = None
    pending_max: date | None = None

    def begin(self, source: str, mode: str) -> SyncState:
        """Return a run's initial state. Offsets are per source and date filter, so changing either starts a new pass."""
        since = self.last_sync_date if mode == INCREMENTAL else None
        if source != self.source:
            return replace(self, source=source, pages_read=None)._new_pass(since)
        return self if since == self.since else self._new_pass(since)

    def counted(self, load: LoadSummary) -> SyncState:
        """Return the state with `load` added to its cumulative totals."""
        return replace(
            self,
            total_processed=self.total_processed + load.loaded,
            loads=self.loads + 1,
        )

    def after(
        self, load: LoadSummary, finished: bool, next_page: PageCursor | None = None
    ) -> SyncState:
        """Return the state after `load`. `finished` indicates whether the load completed the current pass."""
        state = replace(
            self.counted(load),
            last_cursor=self.last_cursor + load.elements,
            next_page=next_page,
            pending_max=_max_date(self.pending_max, load.latest_report),
        )
        if not finished:
            return state
        return replace(
            state, last_sync_date=_max_date(state.last_sync_date, state.pending_max)
        )._new_pass(None)

    def _new_pass(self, since: date | None) -> SyncState:
        return replace(
            self, since=since, last_cursor=0, next_page=None, pending_max=None
        )

    def to_dict(self) -> dict[str, Any]:
        """The state as JSON values, days written like 2021-06-30T00:00:00Z."""
        values = asdict(self)
        return values | {
            name: f"{values[name].isoformat()}T00:00:00Z"
            for name in _DATE_FIELDS
            if values[name]
        }

    @staticmethod
    def from_dict(values: Mapping[str, Any]) -> SyncState:
        """Deserialize a state from the output of `to_dict`."""
        parsed_fields = {
            name: date.fromisoformat(values[name][:10])
            for name in _DATE_FIELDS
            if values[name]
        } | {
            "next_page": values["next_page"] and PageCursor(*values["next_page"]),
            "layout": FeedLayout(
                **values["layout"]
                | {"documented": tuple(values["layout"]["documented"])}
            ),
            "untyped_columns": tuple(values["untyped_columns"]),
        }
        return SyncState(**{**values, **parsed_fields})


def _max_date(*values: date | None) -> date | None:
    return max((value for value in values if value is not None), default=None)
