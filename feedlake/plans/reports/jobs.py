"""Jobs for the overview and detail reports and each of their components. Soft-deleted rows are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.analytics import reports
from feedlake.functions import text
from feedlake.operators.facets import value_counts
from feedlake.operators.profile import PREVIEW_LENGTH
from feedlake.recall import KEY, with_year
from feedlake.sources.tables import load_table, table_path
from feedlake.sync import store


def _load_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "recalls")


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the synced table with all its columns."""
    return store.scan_table(spark, table_path(data_dir, "recalls"))


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table's row count, columns, sample records, hazard classes, statuses and latest recalls."""
    return reports.overview_report(scan_table(spark, data_dir))


def detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all columns, top states, product types, initiators, years, latest descriptions and JSON-like values."""
    return reports.detail_report(scan_table(spark, data_dir))


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored recalls."""
    return _load_recalls(spark, data_dir).agg(F.count("*").alias("count"))


def count_by_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls by hazard class, highest count first."""
    return value_counts(_load_recalls(spark, data_dir), "classification")


def count_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls by status, highest count first."""
    return value_counts(_load_recalls(spark, data_dir), "status")


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls by the firm's state and return the top ten."""
    return value_counts(_load_recalls(spark, data_dir), "state", top=reports.TOP_STATES)


def count_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls by product type, highest count first."""
    return value_counts(_load_recalls(spark, data_dir), "product_type")


def count_by_initiator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voluntary versus mandated recalls, highest count first."""
    return value_counts(_load_recalls(spark, data_dir), "voluntary_mandated")


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls by report year, latest year first."""
    return reports.count_by_year(_load_recalls(spark, data_dir))


def recent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently reported recalls."""
    return reports.recent_records(_load_recalls(spark, data_dir))


def recent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product and reason for the three latest recalls that have a description."""
    return reports.recent_descriptions(_load_recalls(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of three rows with all columns."""
    return reports.sample_rows(_load_recalls(spark, data_dir))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recalls with a non-null report date. Empty strings are kept."""
    return _load_recalls(spark, data_dir).filter(F.col("report_date").isNotNull())


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns shown in a recall listing, with shorter aliases."""
    return _load_recalls(spark, data_dir).selectExpr(
        KEY,
        "recalling_firm AS firm",
        "product_description AS product",
        "report_date",
        "classification",
    )


def year_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recall with the year that the reports group it by."""
    return with_year(_load_recalls(spark, data_dir)).select(KEY, "report_date", "year")


def truncate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each recall's long text fields to the preview lengths used in the reports."""
    return _load_recalls(spark, data_dir).select(
        KEY,
        text.truncate_text("product_description", reports.SHORT_PREVIEW_LENGTH).alias(
            "product_description"
        ),
        text.truncate_text("reason_for_recall", PREVIEW_LENGTH).alias(
            "reason_for_recall"
        ),
        text.truncate_text("code_info", PREVIEW_LENGTH, always_dots=False).alias(
            "code_info"
        ),
    )
