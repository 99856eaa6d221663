"""Incremental processing of a delivery, partitioned by the year in which its rows were received."""

from collections import Counter
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.session import run_concurrently
from duebook.sources.versions import VersionedFolder
from duebook.workspace import scratch_folder

WHOLE_BOOK = "book"


def iter_pending_years(
    output: str, delivery: str, *tables: DataFrame
) -> Iterator[tuple[int, list[DataFrame]]]:
    """Yield each ``received_at`` year not yet checkpointed in ``output``, oldest first, with each table's rows for it.

    Each table is scanned once and materialized by year, so a batch reads only its own partition; pass only the
    columns that are needed. A year is checkpointed when the caller requests the next one. Deliveries with different
    names may cover the same year, but replaying a completed year with a different row count raises an error
    instead of being skipped.
    """
    spark = tables[0].sparkSession
    checkpoints = VersionedFolder(spark, f"{output}/finished_years")
    committed_counts = dict(
        version.label.rsplit("_", 1) for version in checkpoints.committed()
    )
    partitioned, counts = zip(
        *run_concurrently(
            spark, *(partial(_materialize_by_year, table) for table in tables)
        )
    )
    for year, row_count in sorted(sum(counts, Counter()).items()):
        batch_key = f"{delivery}_{year}"
        if batch_key not in committed_counts:
            with checkpoints.new_version(
                is_full=False, label=f"{batch_key}_{row_count}"
            ):
                yield year, [
                    table.filter(F.col("year") == year).drop("year")
                    for table in partitioned
                ]
        elif int(committed_counts[batch_key]) != row_count:
            raise ValueError(
                f"Delivery {delivery} had {committed_counts[batch_key]} rows of {year}, but now has {row_count}; "
                "pass the new rows as a delivery with its own name"
            )


def _materialize_by_year(table: DataFrame) -> tuple[DataFrame, Counter]:
    df = table.withColumn("year", F.year("received_at"))
    folder = scratch_folder(table.sparkSession, "delivery")
    df.write.partitionBy("year").parquet(folder)
    materialized = table.sparkSession.read.schema(df.schema).parquet(folder)
    return materialized, Counter(dict(materialized.groupBy("year").count().collect()))
