"""Batch jobs that compute penalty points from input files. Each run replaces its output (see ``sources.versions``)."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from duebook.domain import BALANCE
from duebook.functions.text import split_csv, trim_all
from duebook.layouts import LOANS, SPENDING, Layout
from duebook.operators import cleaning, feeds, quality, report, scoring
from duebook.operators.ranking import with_rank
from duebook.operators.rules import AS_CODED, Rules
from duebook.session import Result, run_concurrently
from duebook.sources import avro, text
from duebook.sources.quarantine import HEADER, write_with_quarantine
from duebook.sources.versions import VersionedFolder
from duebook.workspace import checkpoint_rows, materialize, write_and_read_back

# Fields used by the scoring rules. An invalid value in any other field does not exclude a row from scoring.
SCORED_FIELDS = {
    LOANS: ("customer_id", *cleaning.PAYMENT_COLUMNS),
    SPENDING: ("customer_id", BALANCE, "month"),
}


def _read_both_feeds(
    spark: SparkSession,
    read_feed: Callable[[str, Layout], Result],
    loans: str,
    spend: str,
) -> list[Result]:
    return run_concurrently(
        spark, lambda: read_feed(loans, LOANS), lambda: read_feed(spend, SPENDING)
    )


def _write_report(
    installments: DataFrame, statements: DataFrame, version_dir: str, rules: Rules
) -> DataFrame:
    scores = scoring.scorecard(installments, statements, rules)
    report_df = write_and_read_back(
        report.penalty_report(scores, rules), f"{version_dir}/points"
    )
    text.write_lines(
        report_df.select("report_line"), f"{version_dir}/report", report.REPORT_HEADER
    )
    return report_df


def penalty_report(
    spark: SparkSession, loans: str, spend: str, output: str, rules: Rules = AS_CODED
) -> DataFrame:
    """Write a report of penalty points and their reasons from the two unquoted CSV feeds.

    The version directory contains the ``report`` shards, the same rows in the ``points`` table, and the
    accepted and quarantined lines under ``loans`` and ``spend``.
    """
    with VersionedFolder(spark, output).new_version() as version_dir:

        def load_csv_feed(path: str, layout: Layout) -> DataFrame:
            fields = SCORED_FIELDS[layout]
            parsed = feeds.parse_lines(
                text.read_data_lines(spark.read, path),
                layout,
                quoted=False,
                only=fields,
            )
            return write_with_quarantine(
                parsed, f"{version_dir}/{layout.feed}"
            ).accepted

        installments, statements = _read_both_feeds(spark, load_csv_feed, loans, spend)
        return _write_report(
            cleaning.with_due_month(installments), statements, version_dir, rules
        )


def avro_penalty_report(
    spark: SparkSession, loans: str, spend: str, output: str, rules: Rules = AS_CODED
) -> DataFrame:
    """Write a report of penalty points and their reasons from the two Avro feeds.

    Corrupt files, and loan files whose legacy schema has no payment amount, are listed under ``refused_files``
    with a rejection reason instead of being scored as unpaid.
    """
    with VersionedFolder(spark, output).new_version() as version_dir:

        def load_avro_feed(path: str, layout: Layout) -> DataFrame:
            rejects_path = f"{version_dir}/refused_files/feed={layout.feed}"
            return avro.read_layout(
                spark, path, layout, rejects_path, SCORED_FIELDS[layout]
            ).accepted

        payments, accounts = _read_both_feeds(spark, load_avro_feed, loans, spend)
        installments = cleaning.complete_installments(payments)
        statements = cleaning.dated_statements(accounts)
        return _write_report(installments, statements, version_dir, rules)


def _load_and_profile_feed(
    spark: SparkSession, path: str, layout: Layout, version_dir: str
) -> tuple[DataFrame, ...]:
    """Read a feed once and return its accepted rows, a profile of all data lines, and each file's header."""
    is_data = ~F.col("is_header")
    scored_fields = SCORED_FIELDS[layout]
    observation = Observation()
    parsed = feeds.parse_lines(
        text.read_lines_with_header_flag(spark.read, path),
        layout,
        required=scored_fields,
    )
    non_null_counts = (
        F.count(F.when(is_data, F.col(name))).alias(name) for name in layout.names
    )
    reason = F.when(is_data, F.col("reason")).otherwise(HEADER)
    observed = parsed.observe(
        observation, F.count_if(is_data).alias("lines"), *non_null_counts
    )
    observed = observed.select(
        "file_name", "raw_line", *scored_fields, reason.alias("reason")
    )
    accepted = write_with_quarantine(observed, f"{version_dir}/{layout.feed}").accepted
    header_names = trim_all(split_csv("raw_line"))
    headers = spark.read.schema(
        "file_name string, raw_line string, outcome string"
    ).parquet(f"{version_dir}/{layout.feed}")
    headers = headers.filter(F.col("outcome") == HEADER).select(
        F.lit(layout.feed).alias("feed"),
        "file_name",
        header_names.alias("names"),
        (header_names != F.lit(layout.names)).alias("drifted"),
    )
    counts = {
        name: F.lit(observation.get.get(name, 0)).cast("long")
        for name in ("lines", *layout.names)
    }
    profile_cols = quality.profile_rows(
        layout.feed, parsed.select(*layout.names).dtypes, counts["lines"], counts.get
    )
    return accepted, spark.range(0, 1, numPartitions=1).select(profile_cols), headers


def write_ranked_scorecard(
    spark: SparkSession, loans: str, spend: str, output: str, rules: Rules = AS_CODED
) -> DataFrame:
    """Write the analyst's ranked scorecard from the two CSV feeds, counting funded shortfalls by pair.

    The version directory contains the ``scorecard``; a ``profile`` of valid values per input column, including
    rejected lines; each file's trimmed ``headers``, flagged for schema drift; and the accepted and quarantined
    lines under ``loans`` and ``spend``. Fields are read by position, regardless of the header.
    """
    with VersionedFolder(spark, output).new_version() as version_dir:
        feed_results = _read_both_feeds(
            spark,
            lambda path, layout: _load_and_profile_feed(
                spark, path, layout, version_dir
            ),
            loans,
            spend,
        )
        (installments, statements), profiles, headers = zip(*feed_results)
        pair_rules = replace(rules, count_shortfalls_by="pair")
        unranked = scoring.scorecard(
            cleaning.with_due_month(installments), statements, pair_rules
        )
        scores, *_ = run_concurrently(
            spark,
            lambda: materialize(unranked, "scores"),
            lambda: DataFrame.union(*profiles).write.parquet(f"{version_dir}/profile"),
            lambda: DataFrame.union(*headers).write.parquet(f"{version_dir}/headers"),
        )
        ranked = checkpoint_rows(
            scoring.sort_by_points(with_rank(scores, "sum_points", "points_rank"))
        )
        ranked.write.parquet(f"{version_dir}/scorecard")
        return ranked
