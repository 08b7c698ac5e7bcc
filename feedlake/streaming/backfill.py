"""Backfill a streaming job from an existing table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.sources.storage import Folder, work_folder
from feedlake.streaming.landing import LandingZone


def backfill(
    df: DataFrame,
    id_column: str,
    job: Callable[[LandingZone], None],
    batches_per_run: tuple[int, ...] = (1, 2),
) -> None:
    """Land all rows unchanged in a new work directory, running `job` after each group of batches.

    The job runs once per entry in `batches_per_run`, resuming from its checkpoint each time.
    Rows are hash-partitioned on `id_column`, so batches are evenly sized and in arbitrary order.
    """
    work_dir = work_folder(df.sparkSession, "backfill")
    batch_id = F.pmod(F.xxhash64(id_column), F.lit(sum(batches_per_run)))
    df.withColumn("batch", batch_id).write.partitionBy("batch").parquet(
        f"{work_dir}/waiting"
    )

    folder = Folder(df.sparkSession, work_dir)
    folder.make("landing")
    start = 0
    for num_batches in batches_per_run:
        file_counts = {
            i: folder.file_count(f"waiting/batch={i}")
            for i in range(start, start + num_batches)
        }
        for i in filter(file_counts.get, file_counts):
            folder.move(f"waiting/batch={i}", f"landing/{i}")
        job(
            LandingZone(
                f"{work_dir}/landing",
                max(math.ceil(sum(file_counts.values()) / num_batches), 1),
            )
        )
        start += num_batches
