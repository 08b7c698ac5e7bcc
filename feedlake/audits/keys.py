"""Primary key uniqueness checks for the recall number."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import salted_join
from feedlake.recall import KEY
from feedlake.sources.storage import materialize

_PRODUCT_KEY = ("event_id", "product_description")


def key_collisions(recalls: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find recall numbers that multiple products share (causing overwrites) or that collide after normalization.

    `versions` counts a key's stored row and distinct deliveries. `products` counts their distinct (event, description)
    pairs where both are non-null. `spellings` counts the keys with the same `plain_key`, which is the recall number
    trimmed and uppercased.
    """
    stored = recalls.select(KEY, *_PRODUCT_KEY, F.lit(True).alias("is_stored"))
    delivered = deliveries.select(
        "delivery_id", KEY, *_PRODUCT_KEY, F.lit(False).alias("is_stored")
    ).distinct()
    versions = stored.unionByName(delivered.drop("delivery_id")).filter(
        F.col(KEY).isNotNull()
    )
    product_stats = versions.groupBy(KEY, *_PRODUCT_KEY).agg(
        F.count("*").alias("versions"), F.max("is_stored").alias("is_stored")
    )
    key_stats = product_stats.groupBy(KEY).agg(
        F.sum("versions").alias("versions"),
        F.count_if(
            F.col("event_id").isNotNull() & F.col("product_description").isNotNull()
        ).alias("products"),
        F.max("is_stored").alias("is_stored"),
    )
    normalized_key = F.translate(
        F.btrim(KEY, F.lit(" \t\r\n")), ascii_lowercase, ascii_uppercase
    )
    key_stats = materialize(key_stats.withColumn("plain_key", normalized_key))
    variant_counts = key_stats.groupBy("plain_key").agg(F.count("*").alias("spellings"))
    return (
        salted_join(key_stats, variant_counts, ["plain_key"], spread_by=KEY)
        .filter("products > 1 OR spellings > 1")
        .select(KEY, "plain_key", "versions", "products", "spellings", "is_stored")
    )
