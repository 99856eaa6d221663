"""Reject reports that show the CSV feed providers which lines could not be loaded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.layouts import LOANS, SPENDING
from duebook.operators import feeds
from duebook.sources import text
from duebook.sources.versions import VersionedFolder
from duebook.workspace import materialize, write_and_read_back


@dataclass(frozen=True)
class RejectReport:
    """Rejected lines with their location and reject reason, and per-file line counts by outcome."""

    rejected_lines: DataFrame
    line_counts: DataFrame


def report_rejected_lines(
    loan_lines: DataFrame, spend_lines: DataFrame, output: str
) -> RejectReport:
    """Write ``quarantine`` and ``line_counts`` for the numbered lines of both feeds."""
    classified = feeds.classify_lines(loan_lines, LOANS).union(
        feeds.classify_lines(spend_lines, SPENDING)
    )
    is_rejected = F.col("outcome") == "rejected"
    detail_cols = ("line_no", "reason", "raw_line")
    # Parse lines only once: rejected lines keep their details, and the rest are aggregated to counts per file.
    masked = classified.withColumns(
        {name: F.when(is_rejected, F.col(name)) for name in detail_cols}
    )
    summary = materialize(masked.groupBy(*classified.columns).count(), "judged-lines")
    copy_index = F.explode(F.sequence(F.lit(1), "count"))
    lines = (
        summary.filter(is_rejected)
        .select("feed", "file_name", *detail_cols, copy_index.alias("copy"))
        .drop("copy")
    )
    counts = (
        summary.groupBy("feed", "file_name")
        .pivot("outcome", ["accepted", "blank", "rejected"])
        .sum("count")
    )
    with VersionedFolder(classified.sparkSession, output).new_version() as folder:
        return RejectReport(
            write_and_read_back(lines, f"{folder}/quarantine"),
            write_and_read_back(counts.fillna(0), f"{folder}/line_counts"),
        )


def reject_report(
    spark: SparkSession, loans_path: str, spend_path: str, output: str
) -> RejectReport:
    """Report the lines of both CSV feeds that cannot be loaded, with file, line number and reason."""
    return report_rejected_lines(
        text.read_numbered_lines(spark, loans_path),
        text.read_numbered_lines(spark, spend_path),
        output,
    )
