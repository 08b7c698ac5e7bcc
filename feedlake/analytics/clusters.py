"""Cluster sizes for firms and events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import join_lookup
from feedlake.sources.storage import materialize


def with_clusters(members: DataFrame, components: DataFrame, id_col: str) -> DataFrame:
    """Add `root`, `cluster_members` and `cluster_recalls` to `members`, which must contain `id_col` and `recalls`.

    `components` is the output of `find_member_components`. Cluster sizes may be skewed, with most members in one cluster.
    """
    members = materialize(
        members.join(components, id_col, "left").withColumn(
            "root", F.coalesce("root", id_col)
        )
    )
    cluster_sizes = members.groupBy("root").agg(
        F.count("*").alias("cluster_members"), F.sum("recalls").alias("cluster_recalls")
    )
    return join_lookup(members, cluster_sizes, ["root"])
