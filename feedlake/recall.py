"""The recall record schema: its fields, primary key and enumerated values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.dates import year_prefix

KEY = "recall_number"
CURSOR_FIELD = "report_date"

# The feed's top-level string fields, in table column order.
FIELDS = (
    "recall_number",
    "event_id",
    "status",
    "classification",
    "product_type",
    "recalling_firm",
    "address_1",
    "address_2",
    "city",
    "state",
    "postal_code",
    "country",
    "voluntary_mandated",
    "initial_firm_notification",
    "distribution_pattern",
    "product_description",
    "product_quantity",
    "product_code",
    "reason_for_recall",
    "code_info",
    "more_code_info",
    "recall_initiation_date",
    "center_classification_date",
    "report_date",
    "termination_date",
)
VALUE_FIELDS = tuple(field for field in FIELDS if field != KEY)
DATE_FIELDS = (
    "recall_initiation_date",
    "center_classification_date",
    "report_date",
    "termination_date",
)
INTEGER_FIELDS = ("event_id",)

# Fields of the nested product identifier struct, in table column order. All but one are arrays.
IDENTIFIER_PREFIX = "openfda_"
IDENTIFIER_MEMBERS = (
    "application_number",
    "brand_name",
    "generic_name",
    "is_original_packager",
    "manufacturer_name",
    "nui",
    "original_packager_product_ndc",
    "package_ndc",
    "pharm_class_cs",
    "pharm_class_epc",
    "pharm_class_pe",
    "pharm_class_moa",
    "product_ndc",
    "product_type",
    "route",
    "rxcui",
    "spl_id",
    "spl_set_id",
    "substance_name",
    "unii",
    "upc",
)
IDENTIFIER_COLUMNS = tuple(IDENTIFIER_PREFIX + member for member in IDENTIFIER_MEMBERS)
LIST_COLUMNS = tuple(
    name
    for name in IDENTIFIER_COLUMNS
    if name != IDENTIFIER_PREFIX + "is_original_packager"
)

SYNCED_AT = "_synced_at"
DELETED = "_deleted"
TEXT_COLUMNS = FIELDS + IDENTIFIER_COLUMNS
TABLE_COLUMNS = (*TEXT_COLUMNS, SYNCED_AT, DELETED)

# Values documented by the feed. Hazard classes are ordered from most to least severe.
HAZARD_CLASSES = ("Class I", "Class II", "Class III")
STATUSES = ("Pending", "On-Going", "Completed", "Terminated")
TERMINATED = "Terminated"

# A later delivery of a recall replaces an earlier one.
DELIVERY_ORDER = ("received_at", "delivery_id")

# The columns that the reports group by.
DIMENSIONS = (
    "classification",
    "status",
    "state",
    "product_type",
    "voluntary_mandated",
    "year",
)


def active(recalls: DataFrame) -> DataFrame:
    """Filter out soft-deleted recalls."""
    return recalls.filter(~F.col(DELETED))


def with_year(recalls: DataFrame) -> DataFrame:
    """Add the `year` column used by the reports: the report date's prefix, even if the date is invalid."""
    return recalls.withColumn("year", year_prefix(CURSOR_FIELD))


def is_class_one() -> Column:
    """Return whether a row is Class I, the most severe hazard class, or null if its classification is null."""
    return F.col("classification") == HAZARD_CLASSES[0]


def add_sync_metadata(df: DataFrame, synced_at: Column) -> DataFrame:
    """Add the sync timestamp and a deleted flag set to false, overwriting any existing columns with those names."""
    return df.withColumns({SYNCED_AT: synced_at, DELETED: F.lit(False)})
