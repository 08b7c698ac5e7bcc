"""Skip/limit pagination and top-k queries over a stable sort order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import ColumnOrName
from feedlake.operators.ordered import OrderedGroups

# The feed's default and maximum page sizes.
DEFAULT_PAGE_LIMIT = 1
MAX_PAGE_LIMIT = 1000


@dataclass(frozen=True)
class PageRequest:
    """A client's pagination parameters. Both are optional."""

    skip: int | None = None
    limit: int | None = None


def effective_skip(skip: Column) -> Column:
    """Return the page's start offset, treating a null or negative `skip` as 0."""
    return F.greatest(skip, F.lit(0))


def effective_limit(limit: Column) -> Column:
    """Return the page size clamped to [0, `MAX_PAGE_LIMIT`], or the default if `limit` is null."""
    return F.least(
        F.greatest(F.coalesce(limit, F.lit(DEFAULT_PAGE_LIMIT)), F.lit(0)),
        F.lit(MAX_PAGE_LIMIT),
    )


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first k rows with a 1-based `position`. Each task keeps only its local top k."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def paginate(df: DataFrame, key: str, limit: int = MAX_PAGE_LIMIT) -> DataFrame:
    """Assign each row to a page by ascending unique key, adding `page_skip`, `position`, `page_rows` and `total`."""
    if not 1 <= limit <= MAX_PAGE_LIMIT:
        raise ValueError(f"A page holds 1 to {MAX_PAGE_LIMIT} rows, not {limit}")
    ordered = OrderedGroups.of(df, [], [key])
    offset = F.col("_number") - 1
    total = F.lit(ordered.row_count).cast("long")
    position = offset % limit
    page_columns = {
        "page_skip": offset - position,
        "position": position.cast("int"),
        "page_rows": F.least(total - (offset - position), F.lit(limit)).cast("int"),
        "total": total,
    }
    return ordered.numbered("_number").rows.withColumns(page_columns).drop("_number")


def take_pages(df: DataFrame, key: str, requests: Sequence[PageRequest]) -> DataFrame:
    """Return the rows on each requested page, paginating by ascending unique key.

    Adds page metadata: `request` (1-based), the effective `page_skip` and `page_limit`, `result_offset` and `total`.
    """
    pages = F.array(
        *(
            F.struct(
                F.lit(request_number).alias("request"),
                effective_skip(F.lit(request.skip)).alias("page_skip"),
                effective_limit(F.lit(request.limit)).alias("page_limit"),
            )
            for request_number, request in enumerate(requests, start=1)
        )
    )
    max_row_number = (
        max(max(request.skip or 0, 0) for request in requests) + MAX_PAGE_LIMIT
    )
    ordered = OrderedGroups.of(df, [], [key])
    offset_in_page = F.col("result_offset") - F.col("page_skip")
    numbered_df = ordered.numbered("result_offset", up_to=max_row_number).rows
    return (
        numbered_df.withColumn("result_offset", F.col("result_offset") - 1)
        .select(
            "*", F.lit(ordered.row_count).cast("long").alias("total"), F.inline(pages)
        )
        .filter((offset_in_page >= 0) & (offset_in_page < F.col("page_limit")))
    )
