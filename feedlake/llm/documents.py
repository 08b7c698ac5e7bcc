"""Tokenization and document identity helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import ColumnOrName
from feedlake.operators.joins import compute_salt

# ASCII whitespace: space and the control characters from tab to carriage return.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: ColumnOrName) -> Column:
    """Split text into words on whitespace. Null produces an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def index_range(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per doc_id, for operators that use it as a unique key.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is kept; the other
    columns break ties. Only ids are shuffled unless there are duplicates.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().agg(F.max("count")).first()[0] in (
        None,
        1,
    ):
        return docs_with_id
    row = F.struct("*")
    window = Window.partitionBy("doc_id").orderBy(
        F.desc_nulls_last("row.text"), F.col("row").cast("string")
    )
    ranked = docs_with_id.select("doc_id", row.alias("row")).withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked.filter(F.col("rank") == 1).select("row.*")


def find_duplicates_by_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName = "doc_id"
) -> DataFrame:
    """Return the rows with duplicate keys, adding `group_size` and the group's minimum `order_by` value as `first`.

    To avoid skew, groups are counted by partial aggregation and joined back with a salt derived from `doc_id`, so no
    single task receives all rows of a large group. The input is read twice.
    """
    salted = df.withColumn("salt", compute_salt(df, "doc_id"))
    groups = salted.groupBy(*keys).agg(
        F.min(order_by).alias("first"),
        F.count("*").alias("group_size"),
        F.collect_set("salt").alias("salt"),
    )
    duplicate_groups = groups.filter(F.col("group_size") > 1).withColumn(
        "salt", F.explode("salt")
    )
    return salted.join(duplicate_groups, [*keys, "salt"]).drop("salt")
