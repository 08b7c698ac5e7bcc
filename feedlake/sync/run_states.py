"""Compute the saved state of many runs at once, using the same rules that `SyncState` applies to a single run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import join_lookup
from feedlake.operators.ordered import OrderedGroups
from feedlake.sources.pages import summarize_responses
from feedlake.sources.storage import materialize
from feedlake.sources.versioned import VersionedTable
from feedlake.sync.paging import is_short_page, page_counts, filter_within_budget
from feedlake.sync.settings import parse_run_settings


def advance_states(requests: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Update each run's state from its pages, write the new states to the table at `path` and return them.

    A run starts from its state in that table, falling back to the state in the run log. If it stops early because of
    its record budget or a missing page, it keeps its date cursor and saves its offset so the next call can resume.
    """
    state_table = VersionedTable(requests.sparkSession, path)
    settings = parse_run_settings(runs).withColumn(
        "saved_pending", F.lit(None).cast("date")
    )
    state_table.replace(
        _compute_next_states(
            requests,
            (
                _with_saved_state(settings, state_table.read())
                if state_table.exists
                else settings
            ),
        )
    )
    return state_table.read()


def _with_saved_state(settings: DataFrame, states: DataFrame) -> DataFrame:
    return settings.join(states, "run_id", "left").select(
        "run_id",
        "budget",
        F.coalesce("last_sync_date", "saved_day").alias("saved_day"),
        F.coalesce("total_processed", "saved_total").alias("saved_total"),
        F.coalesce("last_cursor", "saved_offset").alias("saved_offset"),
        F.when(~F.col("finished"), F.col("pending_max")).alias("saved_pending"),
    )


def _compute_next_states(requests: DataFrame, settings: DataFrame) -> DataFrame:
    run_bounds = settings.select("run_id", "budget", "saved_offset")
    pages = (
        join_lookup(
            page_counts(summarize_responses(requests)),
            run_bounds,
            ["run_id"],
            costly_facts=True,
        )
        .filter(F.col("page_skip") >= F.col("saved_offset"))
        .withColumn(
            "next_skip",
            F.when(
                ~is_short_page(),
                F.try_add("page_skip", F.greatest("page_limit", F.lit(1))),
            ),
        )
    )
    run_progress = (
        filter_within_budget(_follow_page_chain(pages))
        .groupBy("run_id")
        .agg(
            F.bool_or(is_short_page()).alias("finished"),
            F.sum("loaded").alias("loaded"),
            F.max("latest").alias("latest"),
            F.max("next_skip").alias("next_skip"),
        )
    )
    is_finished = F.coalesce("finished", F.lit(False))
    loaded_count = F.coalesce("loaded", F.lit(0))
    pending_max = F.greatest("saved_pending", "latest")
    return settings.join(run_progress, "run_id", "left").select(
        "run_id",
        is_finished.alias("finished"),
        loaded_count.alias("loaded"),
        pending_max.alias("pending_max"),
        F.try_add("saved_total", loaded_count).alias("total_processed"),
        F.when(is_finished, 0)
        .otherwise(F.coalesce("next_skip", "saved_offset"))
        .alias("last_cursor"),
        F.greatest("saved_day", F.when(is_finished, pending_max)).alias(
            "last_sync_date"
        ),
    )


def _follow_page_chain(pages: DataFrame) -> DataFrame:
    """Return the pages reachable from each run's `saved_offset` by following `next_skip`.

    Consecutive pages that each point to the next form a segment, identified by the `stretch` column. Most runs stay
    within their first segment; only a page whose `next_skip` skips over other pages links to another one.
    """
    ordered_pages = OrderedGroups.of(
        materialize(pages), ["run_id"], ["page_skip"]
    ).with_previous("due", F.col("next_skip"))
    is_segment_start = ~F.col("due").eqNullSafe(F.col("page_skip"))
    pages = materialize(
        ordered_pages.running({"stretch": is_segment_start.cast("int")}).rows.drop(
            "due"
        )
    )

    entry_points = pages.select(
        "run_id", "stretch", F.col("page_skip").alias("entry"), "saved_offset"
    )
    reachable = entry_points.filter(F.col("entry") == F.col("saved_offset")).drop(
        "saved_offset"
    )
    segment_exits = pages.groupBy("run_id", "stretch").agg(
        F.max_by("next_skip", "page_skip").alias("entry")
    )
    targets = entry_points.select(
        "run_id", "entry", F.struct("stretch", "entry").alias("target")
    )
    jumps = materialize(segment_exits.join(targets, ["run_id", "entry"]).drop("entry"))

    # Pointer jumping: each iteration doubles the jump length, so a chain of n segments takes log n iterations.
    join_keys = ["run_id", "stretch"]
    while not jumps.isEmpty():
        reachable = materialize(
            reachable.union(
                reachable.join(jumps, join_keys).select("run_id", "target.*")
            )
        )
        first_hops = jumps.select(
            "run_id", F.col("stretch").alias("origin"), "target.stretch"
        )
        doubled_jumps = join_lookup(first_hops, jumps, join_keys).select(
            "run_id", F.col("origin").alias("stretch"), "target"
        )
        jumps = materialize(doubled_jumps)
    return (
        join_lookup(pages, reachable, join_keys)
        .filter(F.col("page_skip") >= F.col("entry"))
        .drop("stretch", "entry")
    )
