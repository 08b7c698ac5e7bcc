"""Near-duplicate detection for strings at edit distance 1, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import as_column
from feedlake.operators.frames import repartition_small_scan


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return all pairs of rows, as structs `a` and `b`, whose strings have a Levenshtein distance of 1.

    The strings must be distinct; `a` holds the one that sorts first. Each blocking key (`gap`) hashes the prefix and
    suffix around one position, with the character at that position either kept or deleted. Two strings are one edit
    apart if and only if they share such a prefix and suffix, so every joined pair is a match and block size is bounded
    by the alphabet size. Only hashes are shuffled per key; the strings are compared at the end to rule out collisions.
    """
    text, position = as_column(column), F.col("place")
    text_hash = F.xxhash64(text)

    def build_blocking_key(num_deleted: int) -> Column:
        return F.xxhash64(
            position, F.left(text, position), F.substr(text, position + 1 + num_deleted)
        )

    positions = F.explode(F.sequence(F.lit(0), F.length(text)))
    keys_df = repartition_small_scan(df).select(
        text, text_hash.alias("id"), positions.alias("place")
    )
    keys_df = keys_df.select(
        "id",
        F.explode(
            F.array_distinct(F.array(build_blocking_key(0), build_blocking_key(1)))
        ).alias("gap"),
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast an oversized side.
    joined_df = keys_df.toDF("a_id", "gap").join(
        keys_df.toDF("b_id", "gap").hint("merge"), "gap"
    )
    candidates = joined_df.select("a_id", "b_id").distinct()

    for side in "ab":
        candidates = candidates.join(
            df.select(text_hash.alias(f"{side}_id"), F.struct("*").alias(side)),
            f"{side}_id",
        )
    text_a = F.col("a")[column]
    text_b = F.col("b")[column]
    return candidates.filter(
        (text_a < text_b) & (F.levenshtein(text_a, text_b, 1) == 1)
    ).select("a", "b")
