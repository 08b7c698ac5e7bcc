"""Convert conversation logs to training text.

Chat services often log the whole conversation again after every exchange. Rendering all those snapshots would repeat
the early turns many times, so any conversation that is a prefix of a longer one is dropped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.documents import index_range, text_or_empty
from feedlake.operators.joins import join_lookup
from feedlake.operators.ordered import OrderedGroups
from feedlake.sources.storage import materialize

_HASH_HALVES = ("high", "low")
_TURN_ORDER = ("turn", "role", "opening", "digest")
_PREFIX_LENGTH = 16


@dataclass(frozen=True)
class ChatTemplate:
    """The turn delimiters (ChatML by default) and the role whose turns the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def head(self, turn: Column) -> Column:
        """Render the role header that precedes a turn's text."""
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def body(self, turn: Column) -> Column:
        """Render a turn's text followed by its end marker."""
        return F.concat(turn["text"], F.lit(self.after_text))


def _turn_sort_columns(turn_number: Column, role: Column, text: Column) -> list[Column]:
    """Return the compact sort keys that order and identify a turn, followed by its text."""
    sort_keys = (
        turn_number,
        role,
        F.substring(text, 1, _PREFIX_LENGTH),
        F.unhex(F.sha1(text)),
    )
    return [
        *(
            column.alias(name)
            for column, name in zip(sort_keys, _TURN_ORDER, strict=True)
        ),
        text.alias("text"),
    ]


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Drop turns without a conv_id, fill nulls, and add the sort keys, including a digest of the text."""
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(0))
    columns = _turn_sort_columns(
        turn_number, text_or_empty("role"), text_or_empty("text")
    )
    return turns.filter(F.col("conv_id").isNotNull()).select("conv_id", *columns)


def _turn_hash_term(half: str) -> Column:
    """Return a turn's contribution to one half of the rolling hash, as a decimal so that the sum does not overflow."""
    return F.xxhash64(F.lit(half), "position", "role", "digest").cast("decimal(20, 0)")


def _prefixes(hashed_turns: DataFrame) -> DataFrame:
    """Compute each distinct turn's 1-based `position` and a 128-bit hash of the conversation prefix ending there.

    The rolling hash is a running sum, so a conversation of any length can be hashed in slices.
    """
    distinct_turns = materialize(hashed_turns.drop("text").distinct())
    numbered = OrderedGroups.of(distinct_turns, ["conv_id"], _TURN_ORDER).numbered(
        "position"
    )
    return numbered.running({half: _turn_hash_term(half) for half in _HASH_HALVES}).rows


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    """Deduplicate conversations, keeping the smallest conv_id, and drop those that are a prefix of a longer one.

    Both sides of the anti join have one row per hash.
    """
    last_turns = prefixes.groupBy("conv_id").agg(
        F.max(F.struct("position", *_HASH_HALVES)).alias("end")
    )
    by_hash = last_turns.select("conv_id", "end.*").groupBy("position", *_HASH_HALVES)
    deduplicated = by_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.select(
        *((F.col(half) - _turn_hash_term(half)).alias(half) for half in _HASH_HALVES)
    ).distinct()
    return deduplicated.join(proper_prefixes, list(_HASH_HALVES), "left_anti")


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["stop"] + F.length(template.head(turn))
        stop = start + F.length(template.body(turn))
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(stop.alias("stop"), spans.alias("spans"))

    initial_value = F.expr(
        "CAST(struct(0, array()) AS struct<stop: int, spans: array<struct<start: int, stop: int>>>)"
    )
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations in `turns` (conv_id, turn, role, text) that are not a prefix of a longer one.

    Conversations are compared by their sequence of roles and full texts, ignoring turn numbers. Among duplicates, the
    smallest conv_id is kept. Returns `conv_id`, `part`, `n_copies`, `n_turns`, `text` and `trained_spans`: the
    character ranges (0-based, `stop` exclusive) of the trained role's texts, including end markers. To bound row size,
    a conversation with more than `turns_per_part` turns is split into consecutive parts; others have only part 0.

    A null role or text is treated as empty, and a null turn number as 0. Turns with the same number are ordered by
    role, text prefix and text digest, and duplicate rows count once. Rows without a conv_id are dropped, and no other
    column is read. Full texts are shuffled only for rendering.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn")
    hashed_turns = _hash_turns(turns)
    part = F.floor((F.col("position") - 1) / turns_per_part)
    prefixes = materialize(_prefixes(hashed_turns))
    retained_parts = _drop_prefix_conversations(prefixes).select(
        "conv_id", "n_copies", F.explode(index_range(part + 1)).alias("part")
    )

    part_lookup = prefixes.filter(part > 0).select(
        "conv_id", *_TURN_ORDER, part.alias("part")
    )
    turns_with_part = join_lookup(
        hashed_turns, part_lookup, ["conv_id", *_TURN_ORDER], "left"
    ).fillna({"part": 0})
    # Digests do not compress, so recompute them after the shuffle instead of shuffling them with the texts.
    distinct_turns = F.collect_set(F.struct("turn", "role", "text"))
    sorted_turns = F.sort_array(
        F.transform(
            distinct_turns,
            lambda turn: F.struct(
                *_turn_sort_columns(turn["turn"], turn["role"], turn["text"])
            ),
        )
    )
    parts = turns_with_part.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    rendered = F.transform(
        "turns", lambda turn: F.concat(template.head(turn), template.body(turn))
    )
    return parts.join(
        materialize(retained_parts).hint("shuffle_hash"), ["conv_id", "part"]
    ).select(
        "conv_id",
        "part",
        "n_copies",
        F.size("turns").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        _loss_mask_spans(F.col("turns"), template).alias("trained_spans"),
    )
