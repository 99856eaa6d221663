"""Export tables in the layouts that downstream jobs read. Each export returns the rows read back from its files."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import DAY_FIRST_FORMAT
from duebook.functions.text import trim
from duebook.layouts import CUSTOMERS, Layout
from duebook.operators import accounts, feeds, schedule
from duebook.operators.calendar import build_month_calendar
from duebook.session import run_concurrently
from duebook.sources import avro, text
from duebook.sources.quarantine import QuarantineResult
from duebook.sources.versions import VersionedFolder
from duebook.workspace import write_and_read_back

FORMATS = ("csv", "avro")

# CSV options for a lossless round trip: whitespace is preserved, and nulls are distinct from empty strings.
_LOSSLESS_CSV = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\\N",
    "dateFormat": DAY_FIRST_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _write_quarantine(validated: DataFrame, folder: str) -> DataFrame:
    return write_and_read_back(
        validated.dropna(subset="reason").drop("line"), f"{folder}/quarantine"
    )


def _filter_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull())


def export_csv(df: DataFrame, layout: Layout, output: str) -> QuarantineResult:
    """Overwrite the export in ``output`` with unquoted CSV ``files``, in the format the report job reads.

    Rows with a comma, quote or line break in a value are quarantined. Exported lines are returned as ``csv_line``.
    """
    spark = df.sparkSession
    validated = feeds.format_lines(df, layout.names, separator=",", reserved=',"\r\n')
    with VersionedFolder(spark, output).new_version() as folder:
        _, quarantined = run_concurrently(
            spark,
            lambda: text.write_lines(
                _filter_valid_rows(validated).select("line"),
                f"{folder}/files",
                layout.header,
            ),
            lambda: _write_quarantine(validated, folder),
        )
    # No data line can equal the header, which has column names in the layout's numeric fields.
    lines = spark.read.text(f"{folder}/files").filter(F.col("value") != layout.header)
    return QuarantineResult(lines.toDF("csv_line"), quarantined)


def export_avro(
    df: DataFrame, layout: Layout, output: str, delivery: str | None = None
) -> QuarantineResult:
    """Append a version of Avro ``files`` to ``output``, with a ``quarantine`` for rows that violate the schema.

    Pass only rows that have not been exported yet. An interrupted run commits nothing, and rerunning a named
    ``delivery`` is idempotent. The result covers all committed runs.
    """
    spark = df.sparkSession
    label = f"delivery-{delivery or uuid.uuid4().hex}"
    versions = VersionedFolder(spark, output)
    validated = df.withColumn("reason", feeds.schema_violation(layout))
    if all(version.label != label for version in versions.committed()):
        with versions.new_version(is_full=False, label=label) as folder:
            run_concurrently(
                spark,
                lambda: avro.write_records(
                    _filter_valid_rows(validated), f"{folder}/files", layout
                ),
                lambda: _write_quarantine(validated, folder),
            )
    folders = [version.path for version in versions.committed()]
    return QuarantineResult(
        spark.read.load(
            [f"{folder}/files" for folder in folders],
            avro.AVRO,
            layout.delivered_schema,
        ),
        spark.read.schema(validated.schema).parquet(
            *(f"{folder}/quarantine" for folder in folders)
        ),
    )


def export_dimensions(
    borrowers: DataFrame, output: str, years: int, end_year: int | None = None
) -> QuarantineResult:
    """Overwrite the headerless ``customers`` and ``dates`` text files; the calendar spans whole years."""
    spark = borrowers.sparkSession
    dates = build_month_calendar(spark, years, end_year).select(
        F.date_format("month", DAY_FIRST_FORMAT)
    )
    trimmed = borrowers.withColumns({name: trim(name) for name in CUSTOMERS.names})
    validated = feeds.format_lines(
        trimmed, CUSTOMERS.names, separator=", ", reserved=",\r\n"
    )
    with VersionedFolder(spark, output).new_version() as folder:

        def write(lines: DataFrame, dimension: str) -> DataFrame:
            lines.write.text(f"{folder}/{dimension}")
            written = spark.read.text(f"{folder}/{dimension}")
            return written.select(
                F.lit(dimension).alias("dimension"), F.col("value").alias("text_line")
            )

        lines = write(_filter_valid_rows(validated).select("line"), "customers").union(
            write(dates, "dates")
        )
        return QuarantineResult(lines, _write_quarantine(validated, folder))


def _write_table(df: DataFrame, path: str, file_format: str) -> DataFrame:
    if file_format not in FORMATS:
        raise ValueError(f"The format must be one of {FORMATS}, not {file_format!r}")
    data_source, options = (
        (avro.AVRO, {}) if file_format == "avro" else ("csv", _LOSSLESS_CSV)
    )
    df.write.save(path, data_source, **options)
    return df.sparkSession.read.load(path, data_source, df.schema, **options)


def export_schedule(
    contracts: DataFrame, calendar: DataFrame, output: str, file_format: str
) -> QuarantineResult:
    """Export the contracts' installment schedule as CSV or Avro, quarantining invalid contracts."""
    with VersionedFolder(contracts.sparkSession, output).new_version() as folder:
        installments = _write_table(
            schedule.build_installment_schedule(contracts, calendar),
            f"{folder}/files",
            file_format,
        )
        return QuarantineResult(
            installments,
            _write_quarantine(
                contracts.withColumn("reason", schedule.contract_reject_reason()),
                folder,
            ),
        )


def export_panel(
    borrowers: DataFrame,
    calendar: DataFrame,
    statements: DataFrame,
    output: str,
    file_format: str,
) -> DataFrame:
    """Export one row per registered customer and calendar month, with the current statement, as CSV or Avro."""
    with VersionedFolder(borrowers.sparkSession, output).new_version() as folder:
        panel = accounts.build_customer_month_panel(borrowers, calendar, statements)
        return _write_table(panel, f"{folder}/files", file_format)
