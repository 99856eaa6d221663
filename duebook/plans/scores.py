"""Penalty scoring: scorecards, per-rule points and what-if analysis of rule settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.domain import BALANCE
from duebook.functions.arithmetic import sum_columns
from duebook.operators import (
    cleaning,
    corrections,
    identity,
    report,
    score_analysis,
    scoring,
    single_rules,
)
from duebook.operators.extra_rules import chronic_shortfall_rule, late_and_well_short
from duebook.operators.rules import AS_CODED, CAUSES, DOCUMENTED, RowRule, Rules
from duebook.sources.book import Book
from duebook.workspace import materialize


def _scores(book: Book, rules: Rules = AS_CODED) -> DataFrame:
    return scoring.scorecard(book.installments(), book.statements(), rules)


def _score_with_remapped_ids(book: Book, id_mapping: DataFrame) -> DataFrame:
    """Compute scores with remapped IDs, pre-aggregating by customer and month to avoid skew in the mapping join."""
    activity = scoring.aggregate_monthly_activity(
        book.installments(), book.statements()
    )
    return scoring.scorecard_from_activity(
        identity.replace_ids(activity, materialize(id_mapping, "id-replacements"))
    )


def _select_base_and_custom_points(scores: DataFrame, *measures: str) -> DataFrame:
    base_points = sum_columns(map(F.col, CAUSES)).alias("base_points")
    return scores.select(
        "customer_id", base_points, *measures, "custom_points", "sum_points"
    )


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's points under the four rules, sorted by descending total."""
    return scoring.sort_by_points(_scores(Book(spark, data_dir)))


def scorecard_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores under the documented policy: underpayers are debtors, and a balance must exceed the amount due."""
    return scoring.sort_by_points(_scores(Book(spark, data_dir), DOCUMENTED))


def cleaned_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard excluding duplicates, superseded records and unregistered IDs."""
    book = Book(spark, data_dir)
    installments = (
        book.table("installments")
        .transform(cleaning.complete_installments)
        .transform(
            cleaning.current_installments,
            only=["customer_id", *cleaning.PAYMENT_COLUMNS],
        )
    )
    statements = (
        book.table("account_months")
        .transform(cleaning.dated_statements)
        .transform(cleaning.current_statements, only=[BALANCE])
    )
    scores = scoring.scorecard(installments, statements, statements_are_current=True)
    # The borrower filter applies to whole customers, so it is cheapest after aggregating to one row per customer.
    return scores.transform(cleaning.registered_only, book.table("borrowers"))


def repaired_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard after remapping each mistyped ID that matches exactly one registered ID."""
    book = Book(spark, data_dir)
    ids = (
        book.table("installments")
        .select("customer_id")
        .union(book.table("account_months").select("customer_id"))
    )
    repairs = identity.repair_ids(ids, book.table("borrowers"))
    return _score_with_remapped_ids(
        book, repairs.select("customer_id", "repaired_id").dropna()
    )


def linked_group_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers who share loans as a single group, keyed by the group's smallest customer ID."""
    book = Book(spark, data_dir)
    groups = identity.find_linked_groups(
        book.table("installments"), book.table("loan_contracts")
    )
    return _score_with_remapped_ids(book, groups.select("customer_id", "group_id"))


def loan_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points per customer and loan, so that one loan cannot offset another."""
    book = Book(spark, data_dir)
    return scoring.loan_scorecard(book.installments(), book.statements())


def penalty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report line and total for each customer with points, directly from the source tables."""
    return report.penalty_report(_scores(Book(spark, data_dir)))


def top_penalised_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by points, with their names."""
    book = Book(spark, data_dir)
    return report.get_top_penalised(
        _scores(book), book.table("installments"), count=100
    )


def debtor_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's due, paid and outstanding totals and debtor rule points."""
    return single_rules.debtor_points(Book(spark, data_dir).installments())


def skipper_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missed payment counts and skipper rule points per customer."""
    return single_rules.skipper_points(Book(spark, data_dir).installments())


def late_payment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count installments and late payments per customer."""
    return single_rules.late_payment_points(Book(spark, data_dir).installments())


def not_full_paid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score short payments below the available balance, counted by month and by installment-statement pair."""
    book = Book(spark, data_dir)
    return single_rules.not_full_paid_points(book.installments(), book.statements())


def rule_points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores in long format: one row per customer and cause."""
    book = Book(spark, data_dir)
    return report.build_points_ledger(book.installments(), book.statements())


def summarize_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the penalty report from the points ledger, as is done after ledger adjustments."""
    return report.summarize_causes(rule_points_ledger(spark, data_dir))


def merge_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scorecard by merging four separately computed rule tables."""
    return single_rules.merge_rule_scores(
        debtors=debtor_points(spark, data_dir),
        skippers=skipper_points(spark, data_dir),
        late_payments=late_payment_points(spark, data_dir),
        not_full_paid=not_full_paid_points(spark, data_dir).withColumnRenamed(
            "points_by_month", "points"
        ),
    )


def custom_row_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores with one extra point per payment over three days late and under 90% of the amount due."""
    rule = RowRule(
        "custom_points", late_and_well_short, {"grace_days": 3, "min_percent": 90}
    )
    return _select_base_and_custom_points(
        _scores(Book(spark, data_dir), AS_CODED.plus(rule))
    )


def custom_aggregate_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores with two extra points for underpaying in six consecutive months."""
    rule = chronic_shortfall_rule("custom_points", months=6, points=2)
    return _select_base_and_custom_points(
        _scores(Book(spark, data_dir), AS_CODED.plus(rule)), *rule.measures
    )


def rule_preset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose points differ between the ``AS_CODED`` and ``DOCUMENTED`` rule presets."""
    book = Book(spark, data_dir)
    return score_analysis.compare_presets(book.installments(), book.statements())


def rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers flagged under each of 27 threshold combinations."""
    book = Book(spark, data_dir)
    return score_analysis.compute_threshold_sensitivity(
        book.installments(), book.statements()
    )


def trailing_year_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly scores over a trailing 12-month window."""
    book = Book(spark, data_dir)
    return score_analysis.trailing_scores(
        book.installments(), book.statements(), book.calendar(), months=12
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by total points, to help choose a review threshold."""
    return score_analysis.score_distribution(_scores(Book(spark, data_dir)))


def score_backtest(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Backtest how well points accrued before ``year`` predict missed payments in that year."""
    book = Book(spark, data_dir)
    return score_analysis.backtest(book.installments(), book.statements(), year)


def rescore_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose total points change after the corrections feed is applied."""
    book = Book(spark, data_dir)
    return corrections.compute_score_changes(
        book.table("installments"),
        book.table("installment_corrections"),
        book.statements(),
    )
