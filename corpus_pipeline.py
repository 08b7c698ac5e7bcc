"""Pipeline that turns raw documents into packed training sequences using the `feedlake.llm` operators.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory. All stages but the last preserve the
input columns, including extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.cli import main
from feedlake.llm.documents import WORD_PATTERN
from feedlake.llm.jaccard_join import drop_near_duplicates
from feedlake.llm.jobs import (
    END_ID,
    MIX_SETTINGS,
    SEQUENCE_LENGTH,
    assign_source_weights,
    get_tokenizer_path,
)
from feedlake.llm.line_dedup import remove_repeated_lines
from feedlake.llm.mixing import Mixture
from feedlake.llm.packing import pack_documents
from feedlake.llm.toxicity import drop_toxic, train_toxicity_model
from feedlake.sources.storage import work_folder
from feedlake.sources.tables import load_table


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Rows are scored independently, with or without an id. Null and empty texts are kept. Nothing is dropped if the
    labels lack either toxic or clean examples.
    """
    model = train_toxicity_model(
        load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents left without words.

    Texts that were already null or blank are kept. From this stage on, rows without an id are excluded and rows with
    the same id are treated as one document.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    valid_df = deduped_df.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return _recompute_n_chars(
        valid_df.select(
            F.col("row").withField("text", F.col("text")).alias("row")
        ).select("row.*")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest doc_id per near-duplicate cluster. Texts without words are not clustered or dropped."""
    return drop_near_duplicates(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target size.

    Returns one row per document and epoch that samples it, containing the sampled words. Texts without words are dropped.
    """
    return _recompute_n_chars(
        Mixture(docs, assign_source_weights(docs), MIX_SETTINGS).documents()
    )


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into sequences. A null or empty text yields only the end token."""
    return pack_documents(docs, get_tokenizer_path(), END_ID, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_duplicates),
    ("mixing", mixed_to_weights),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage's output is written to shared storage and read back."""
    docs = load_table(spark, sf_dir, "documents")
    work_dir = work_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    main(job=run)
