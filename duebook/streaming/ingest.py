"""Streaming ingestion of installments into typed tables. Both jobs append through Spark's exactly-once file sink."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duebook.domain import DUE, PAID
from duebook.layouts import LOANS
from duebook.operators import cleaning, feeds
from duebook.operators.corrections import RECORD_COLUMNS
from duebook.sources import text
from duebook.sources.quarantine import QuarantineResult, split_outcomes, with_outcome
from duebook.streaming.job import StreamJob, deduplicate_stream

_PAYMENT_FIELDS = "due_amount_in_usd bigint, due_date date, payment_date date, payment_amount_in_usd bigint"


class _QuarantineJob(StreamJob):
    """Writes accepted and quarantined rows as partitions of one sink, so each batch commits both atomically."""

    schema: str
    evidence: tuple[str, ...]

    @abstractmethod
    def judge(self, stream_df: DataFrame) -> DataFrame:
        """Validate rows and return them with the ``evidence`` audit columns and a ``reason`` for invalid ones."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        output_df = with_outcome(self.judge(stream_df), self.evidence)
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", f"{self.folder}/rows")
        )

    def stored(self) -> QuarantineResult:
        """Read the accepted and quarantined rows from the sink."""
        string_fields = ", ".join(
            f"{name} string" for name in (*self.evidence, "reason", "outcome")
        )
        stored_df = self.spark.read.schema(f"{self.schema}, {string_fields}").parquet(
            f"{self.folder}/rows"
        )
        return split_outcomes(stored_df, self.evidence)


class CsvIngest(_QuarantineJob):
    """Ingests each installment CSV file exactly once on arrival and reports control totals per file."""

    schema = (
        "file_name string, customer_id string, first_name string, last_name string, loan_id string, "
        f"loan_category string, nr_of_months int, {_PAYMENT_FIELDS}"
    )
    evidence = ("raw_line",)

    def judge(self, lines: DataFrame) -> DataFrame:
        return feeds.parse_lines(lines, LOANS)

    def result(self) -> DataFrame:
        stored = self.stored()
        accepted = stored.accepted.select(
            "file_name", DUE, PAID, F.lit(True).alias("is_accepted")
        )
        rejected = stored.quarantined.select(
            "file_name", F.lit(0), F.lit(0), F.lit(False)
        )
        return (
            accepted.union(rejected)
            .groupBy("file_name")
            .agg(
                F.count_if("is_accepted").alias("accepted"),
                F.count_if(~F.col("is_accepted")).alias("rejected"),
                F.sum(DUE).alias("total_due"),
                F.sum(PAID).alias("total_paid"),
            )
        )


def read_landing_stream(
    spark: SparkSession, folder: str, max_bytes_per_trigger: int = 256 * 2**30
) -> DataFrame:
    """Stream the data lines of the CSV files in a landing folder, as input for ``CsvIngest``."""
    return text.read_data_lines(
        spark.readStream.option("maxBytesPerTrigger", max_bytes_per_trigger), folder
    )


class InstallmentDedup(_QuarantineJob):
    """Deduplicates installments by ``record_id``, however late they arrive. State holds one ID per record."""

    schema = f"record_id bigint, customer_id string, loan_id string, {_PAYMENT_FIELDS}"
    evidence = ("raw_due_date", "raw_payment_date")

    def judge(self, installments: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_stream(
            installments.select(*RECORD_COLUMNS), "record_id"
        )
        raw_dates = {name: F.col(name.removeprefix("raw_")) for name in self.evidence}
        rejection_reasons = (
            F.when(F.col(name).isNull(), f"no valid {name}")
            for name in cleaning.PAYMENT_COLUMNS
        )
        parsed_df = cleaning.parse_installments(deduplicated_df.withColumns(raw_dates))
        return parsed_df.withColumn("reason", F.coalesce(*rejection_reasons))

    def result(self) -> DataFrame:
        return self.stored().accepted
