"""Weighted source mixing by sampling fixed-length blocks of words into output shards.

Each source's documents are concatenated in a seeded order and split into blocks. Each shard's slots are randomly
allocated to sources. A source fills its slots from a pseudorandom permutation of its block indexes, reshuffled every
epoch, and the blocks are joined by index. Only sizes and indexes are shuffled until the texts are requested.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import bind
from feedlake.llm.documents import (
    WHITESPACE_PATTERN,
    WHITESPACE_CHARS,
    WORD_PATTERN,
    deduplicate_by_doc_id,
    index_range,
    extract_words,
)
from feedlake.operators.joins import salted_join
from feedlake.session import shuffle_partitions
from feedlake.sources.storage import materialize

_RANGE_BITS = 10
_SHUFFLE_ROUNDS = 24
_DRAWS_PER_ROW = 4096


@dataclass(frozen=True)
class MixSettings:
    """Mixture configuration.

    `budget` is the output size as a multiple of the corpus size. Each word is sampled at most `max_epochs` times.
    """

    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "The budget must not be negative, and epochs, block and shard sizes must be positive"
            )


def permuted(index: Column, count: Column, key: Column) -> Column:
    """Map `index` through the permutation of 0..count-1 determined by `key`, without a lookup table.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), in which every round is its own inverse.
    """

    def swap_or_not(position: Column, round_key: Column) -> Column:
        partner = F.pmod(F.pmod(round_key, count) - position, count)
        return F.when(
            F.xxhash64(round_key, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    round_keys = bind(
        key,
        lambda k: F.array(*(F.xxhash64(k, F.lit(i)) for i in range(_SHUFFLE_ROUNDS))),
    )
    return F.aggregate(round_keys, index.cast("long"), swap_or_not)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _with_exclusive_prefix_sum(
    df: DataFrame, value_col: str, order_by: list[Column], range_id: Column
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` per source, computed by range to limit window size."""
    bucketed = df.withColumn("range", range_id)
    totals = bucketed.groupBy("origin", "range").agg(F.sum(value_col).alias("total"))
    range_offset = F.sum("total").over(
        Window.partitionBy("origin").orderBy("range")
    ) - F.col("total")
    local_sum = F.sum(value_col).over(
        Window.partitionBy("origin", "range").orderBy(*order_by)
    ) - F.col(value_col)
    with_offsets = bucketed.join(
        totals.select("origin", "range", range_offset.alias("base")),
        ["origin", "range"],
    )
    return with_offsets.withColumn("before", F.col("base") + local_sum).drop(
        "range", "base"
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each source's `source_size` and `target` word count, redistributing the excess from capped sources."""
    valid_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_null_safe_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(valid_weights, "origin", "left")
    )
    cap = F.col("source_size") * settings.max_epochs
    weight = F.col("weight")
    global_window = Window.partitionBy()
    # Water-filling: with sources ordered by cap / weight, `level` is the words per unit of weight assuming all earlier
    # sources are capped. It peaks at the first uncapped source.
    cap_window = Window.orderBy((cap / weight).asc_nulls_last(), "origin")
    remaining_budget = settings.budget * F.sum("source_size").over(global_window) - (
        F.sum(cap).over(cap_window) - cap
    )
    level = remaining_budget / F.sum(weight).over(
        cap_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    target = F.least(
        cap, F.coalesce(weight * F.max("level").over(global_window), F.lit(0.0))
    )
    return sources.withColumn("level", level).select(
        "origin", "source_size", target.alias("target")
    )


def _sample_shard_sources(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Randomly allocate slots to sources, returning the `slots` and their `count` per shard and source.

    Each slot picks a source with probability equal to its share of all blocks. Sampling is conditioned on per-source
    totals, so shard composition is random but targets are always met and the epoch limit is never exceeded.
    """
    size = F.col("source_size")
    quota = F.col("quota")
    draws = F.col("draws")
    num_blocks = _integer_divide(size + settings.block_words - 1, settings.block_words)
    extra_blocks = _integer_divide(
        quota % size + settings.block_words - 1, settings.block_words
    )
    quotas = sources.withColumn("quota", F.round("target").cast("long")).filter(
        quota > 0
    )
    quotas = quotas.withColumns(
        {
            "blocks": num_blocks,
            "draws": _integer_divide(quota, size) * num_blocks + extra_blocks,
        }
    )
    quotas = quotas.withColumns(
        {
            "first": F.sum(draws).over(Window.orderBy("origin")) - draws,
            "all": F.sum(draws).over(Window.partitionBy()),
        }
    )
    batches = quotas.withColumn(
        "batch", F.explode(index_range(F.ceil(draws / _DRAWS_PER_ROW)))
    )
    batches = batches.repartition(shuffle_partitions(sources.sparkSession))
    batch_offset = F.col("batch") * _DRAWS_PER_ROW
    exploded = batches.withColumn(
        "lot",
        F.explode(index_range(F.least(draws - batch_offset, F.lit(_DRAWS_PER_ROW)))),
    )
    assigned = exploded.withColumn(
        "slot",
        permuted(
            F.col("first") + batch_offset + F.col("lot"),
            F.col("all"),
            F.lit(settings.seed),
        ),
    )
    shard = _integer_divide(F.col("slot"), settings.shard_blocks).alias("shard")
    slots = F.sort_array(F.collect_list(F.col("slot") % settings.shard_blocks)).alias(
        "slots"
    )
    return assigned.groupBy("origin", "source_size", "quota", "blocks", shard).agg(
        slots, F.count("*").alias("count")
    )


def _assign_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign a source, `epoch` and `block` to each (`shard`, `slot`). `due` is the source's remaining word quota."""
    counts = materialize(_sample_shard_sources(sources, settings))
    counts = _with_exclusive_prefix_sum(
        counts, "count", [F.col("shard")], F.shiftright("shard", _RANGE_BITS)
    )
    slots = counts.select("*", F.posexplode("slots").alias("nth", "slot"))
    draw_index = F.col("before") + F.col("nth")
    epoch = _integer_divide(draw_index, F.col("blocks"))
    epoch_offset = draw_index % F.col("blocks")
    # Keep the partial block last in each epoch, so that a partial epoch has exactly the planned word count.
    full_blocks = _integer_divide(F.col("source_size"), settings.block_words)
    key = F.xxhash64(F.lit(settings.seed), "origin", epoch)
    block = F.when(
        epoch_offset < full_blocks, permuted(epoch_offset, full_blocks, key)
    ).otherwise(epoch_offset)
    remaining = (
        F.col("quota")
        - epoch * F.col("source_size")
        - epoch_offset * settings.block_words
    )
    return slots.select(
        "shard",
        "slot",
        "origin",
        epoch.alias("epoch"),
        block.alias("block"),
        remaining.alias("due"),
    )


def _build_blocks(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Split each source's documents at block boundaries, returning one row per piece."""
    sort_key = F.xxhash64(F.lit(settings.seed), "doc_id")
    order_by = [sort_key, F.col("doc_id")]
    range_id = F.shiftright(sort_key, 64 - _RANGE_BITS)
    doc_offsets = _with_exclusive_prefix_sum(
        sizes.filter(F.col("size") > 0), "size", order_by, range_id
    )
    doc_start = F.col("before")
    doc_stop = F.col("before") + F.col("size")
    block_words = settings.block_words
    pieces = doc_offsets.withColumn(
        "block",
        F.explode(
            F.sequence(
                _integer_divide(doc_start, block_words),
                _integer_divide(doc_stop - 1, block_words),
            )
        ),
    )
    piece_start = F.greatest(doc_start, F.col("block") * block_words)
    return pieces.select(
        "origin",
        "block",
        (piece_start % block_words).alias("offset"),
        "doc_id",
        (piece_start - doc_start).alias("start"),
        (F.least(doc_stop, (F.col("block") + 1) * block_words) - piece_start).alias(
            "length"
        ),
    )


class Mixture:
    """A mixture of `docs` (doc_id, text, source) sampled by `weights` (source, weight). Sizes are word counts.

    The budget is allocated to sources by weight. Each target is capped at `max_epochs` times the source's size, and
    the excess is redistributed. A source's last sampled block is truncated to meet its target exactly. The result
    depends only on the input rows and settings, not on partitioning. Targets are computed in a single task from one
    row per source.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and if a source has several
    weights the maximum is used. Null and blank texts have size 0 and are never sampled. Input rows first go through
    `deduplicate_by_doc_id`, and other columns do not affect sampling. The constructor eagerly computes word counts and
    materializes them to shared storage.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
    ) -> None:
        self._docs = deduplicate_by_doc_id(docs)
        self._settings = settings
        word_count = F.size(extract_words("text")).cast("long").alias("size")
        self._sizes = materialize(
            self._docs.select("doc_id", _null_safe_source_key(), word_count)
        )
        self._sources = materialize(
            _compute_source_targets(self._sizes, weights, settings)
        )

    def pieces(self) -> DataFrame:
        """Return the sampled pieces: `length` words of `doc_id` from word `start`, at `offset` in (`shard`, `slot`)."""
        pieces = _assign_slots(self._sources, self._settings).join(
            _build_blocks(self._sizes, self._settings), ["origin", "block"]
        )
        pieces = pieces.withColumn(
            "length", F.least("length", F.col("due") - F.col("offset"))
        ).filter("length > 0")
        return pieces.select(
            "shard",
            "slot",
            "offset",
            "origin.source",
            "epoch",
            "block",
            "doc_id",
            "start",
            "length",
        )

    def usage(self) -> DataFrame:
        """Return the sampled word count (`taken`) per `doc_id`, with `size`, `source`, `source_size` and `target`."""
        sampled = self.pieces().groupBy("doc_id").agg(F.sum("length").alias("taken"))
        usage = salted_join(self._sizes, self._sources, ["origin"], "doc_id").join(
            sampled, "doc_id", "left"
        )
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        ).fillna({"taken": 0})

    def documents(self) -> DataFrame:
        """Return one `docs` row per sampled document and epoch, with `text` reduced to the sampled words."""
        spans = F.sort_array(F.collect_list(F.struct("start", "length"))).cast(
            "array<struct<start: int, length: int>>"
        )
        sampled = (
            self.pieces()
            .groupBy("doc_id", "epoch")
            .agg(spans.alias("spans"), F.sum("length").alias("taken"))
        )
        sampled = sampled.join(self._sizes.select("doc_id", "size"), "doc_id")

        def extract_spans(words: Column) -> Column:
            word_slices = F.transform(
                "spans", lambda span: F.slice(words, span["start"] + 1, span["length"])
            )
            return F.btrim(
                F.array_join(F.flatten(word_slices), ""), F.lit(WHITESPACE_CHARS)
            )

        text = F.col("row.text")
        excerpt = bind(
            F.regexp_extract_all(
                text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            ),
            extract_spans,
        )
        output_row = F.col("row").withField(
            "text", F.when(F.col("taken") == F.col("size"), text).otherwise(excerpt)
        )
        doc_rows = self._docs.select("doc_id", F.struct("*").alias("row"))
        return doc_rows.join(sampled.hint("shuffle_hash"), "doc_id").select(
            F.inline(F.array(output_row))
        )
