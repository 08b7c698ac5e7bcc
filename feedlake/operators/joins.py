"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.slicing import frequent_values
from feedlake.session import shuffle_partitions
from feedlake.sources.storage import materialize

BROADCAST_BYTES_SETTING = "spark.feedlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, that these operators will broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that conservatively estimates size as each row's string bytes plus per-field overhead."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        df.columns
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _fits_broadcast(df: DataFrame) -> bool:
    return df.agg(estimate_total_bytes(df)).first()[0] <= get_broadcast_threshold(
        df.sparkSession
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialise a lookup table and, if it is small, add a broadcast hint to avoid shuffling the other join side."""
    lookup = materialize(lookup)
    return F.broadcast(lookup) if _fits_broadcast(lookup) else lookup


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    costly_facts: bool = False,
) -> DataFrame:
    """Join facts to a lookup table with one row per key and matching key types. `how` is 'inner' or 'left'.

    A lookup within the broadcast threshold is broadcast. Otherwise only its rows for the facts' hot keys are
    broadcast, and the remaining facts use a shuffle join. Spark's built-in skew handling does not apply when the
    lookup is an aggregate on the join keys, which is the usual case here. The hot-key path scans the facts several
    times; set `costly_facts` to materialise them first on that path.
    """
    lookup, keys = materialize(lookup), list(keys)
    if _fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)

    if costly_facts:
        facts = materialize(facts)
    key_hash = F.xxhash64(*keys)
    hot_key_hashes = frequent_values(facts, key_hash)
    if not hot_key_hashes:
        return facts.join(lookup, keys, how)
    is_hot_key = key_hash.isin(hot_key_hashes)
    hot_joined_df = facts.filter(is_hot_key).join(
        F.broadcast(lookup.filter(is_hot_key)), keys, how
    )
    return hot_joined_df.unionByName(facts.filter(~is_hot_key).join(lookup, keys, how))


def compute_salt(df: DataFrame, spread_by: str) -> Column:
    """Return a deterministic salt: the hash of `spread_by` modulo the number of shuffle partitions."""
    return F.pmod(F.hash(spread_by), F.lit(shuffle_partitions(df.sparkSession)))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join facts to a lookup table with few rows per key, without broadcasting. `how` is 'inner' or 'left'.

    Facts are salted on their `spread_by` column, and each lookup row is replicated only for the salts that occur
    with its key. The facts are scanned twice.
    """
    salted_facts = facts.withColumn("_salt", compute_salt(facts, spread_by))
    salted_lookup = lookup.join(
        salted_facts.select(*keys, "_salt").distinct(), list(keys)
    )
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
