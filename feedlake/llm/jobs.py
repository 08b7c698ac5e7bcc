"""Named jobs that run the corpus operators on the tables in a data directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.chat import format_chats
from feedlake.llm.documents import deduplicate_by_doc_id
from feedlake.llm.exact_dedup import find_exact_duplicates, normalized_text
from feedlake.llm.jaccard_join import JaccardJoin
from feedlake.llm.language import identify_languages, train_language_model
from feedlake.llm.line_dedup import remove_repeated_lines
from feedlake.llm.mixing import MixSettings, Mixture
from feedlake.llm.packing import pack_documents
from feedlake.llm.quality import apply_quality_rules, learn_quality_rules
from feedlake.llm.toxicity import score_toxicity, train_toxicity_model
from feedlake.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, train_url_model
from feedlake.sources.tables import load_table

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# Weights assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = MixSettings(budget=1.5, max_epochs=2)
TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048


def get_tokenizer_path() -> str:
    """Return the production tokenizer's path, in the directory set by the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return os.path.join(tokenizer_dir, TOKENIZER_NAME)


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the distinct sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return docs.select("source").distinct().withColumn("weight", weight)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents (Jaccard similarity >= 0.75 on 5-word shingles)."""
    return JaccardJoin(load_table(spark, data_dir, "documents")).components()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows across the corpus, keeping the first occurrence."""
    deduplicated = remove_repeated_lines(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "text",
        "n_removed_lines",
        F.size("removed_lines").alias("n_removed_spans"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations with their training spans, dropping any that are a prefix of another."""
    return format_chats(load_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a tree model trained on the labelled URLs."""
    model = train_url_model(load_table(spark, data_dir, "url_labels"))
    return classify_urls(load_table(spark, data_dir, "pages"), model, URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mixture 1.5 times the corpus size."""
    docs = load_table(spark, data_dir, "documents")
    return Mixture(docs, assign_source_weights(docs), MIX_SETTINGS).usage()


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization, adding the SHA-256 that other systems use as an ID."""
    docs = deduplicate_by_doc_id(load_table(spark, data_dir, "documents"))
    digests = docs.select(
        "doc_id", F.sha2(normalized_text("text"), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents, then predict on all of them."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected, using the fixed quality rules and rules learned from the labels."""
    docs = load_table(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, load_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on three quarters of the labels, then score all documents."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = train_toxicity_model(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position and checksum of each piece."""
    pieces = pack_documents(
        load_table(spark, data_dir, "documents"),
        get_tokenizer_path(),
        END_ID,
        SEQUENCE_LENGTH,
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
