"""Score reporting: a points ledger by cause, formatted report lines and a review list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.arrays import explode_records
from duebook.functions.text import trim
from duebook.operators.cleaning import complete_installments
from duebook.operators.ranking import top_rows
from duebook.operators.relational import get_latest_records
from duebook.operators.rules import AS_CODED, CAUSES, Rules
from duebook.operators.scoring import customer_counters, points_from_counters

REPORT_HEADER = "customer_id, cause-points, total points"


def _cause_labels(rules: Rules) -> dict[str, str]:
    return CAUSES | {rule.name: rule.name for rule in rules.custom}


def _format_cause_entry(cause: Column, points: Column) -> Column:
    return F.when(
        points != 0, F.concat(cause, F.lit("-"), points.cast("string"), F.lit(" "))
    )


def _build_report(scores: DataFrame, entries: Column) -> DataFrame:
    total = F.col("sum_points")
    line = F.concat_ws(
        ", ", "customer_id", F.concat_ws("", entries), total.cast("string")
    )
    return scores.filter(total > 0).select(
        "customer_id", total.alias("total_points"), line.alias("report_line")
    )


def penalty_report(scores: DataFrame, rules: Rules = AS_CODED) -> DataFrame:
    """Format a report line such as ``000000006X, skipper-1 late payment-4 , 5`` for each customer with points."""
    entries = [
        _format_cause_entry(F.lit(cause), F.col(name))
        for name, cause in _cause_labels(rules).items()
    ]
    return _build_report(scores, F.array(*entries))


def build_points_ledger(
    installments: DataFrame, statements: DataFrame, rules: Rules = AS_CODED
) -> DataFrame:
    """Return one ``customer_id, cause, points`` row per customer and applicable rule, including zero points.

    ``skippers`` requires a missed payment and ``not_full_paid`` a funded shortfall; the other rules always apply.
    """
    counters = customer_counters(installments, statements, rules)
    scores = points_from_counters(counters, ["customer_id", "missed", "funded"], rules)
    preconditions = {
        "skippers": F.col("missed") > 0,
        "not_full_paid": F.col("funded") > 0,
    }
    entries = explode_records(
        {
            "cause": cause,
            "points": F.col(name),
            "applies": preconditions.get(name, True),
        }
        for name, cause in _cause_labels(rules).items()
    )
    return scores.select("customer_id", entries).filter("applies").drop("applies")


def summarize_causes(ledger: DataFrame) -> DataFrame:
    """Build the penalty report from a points ledger, which may include manual adjustments and custom causes.

    Points are summed per customer and cause. Built-in causes are listed first, then any others sorted by name.
    """
    builtin_position = F.array_position(F.lit(list(CAUSES.values())), F.col("cause"))
    sort_key = F.when(builtin_position > 0, builtin_position).otherwise(len(CAUSES) + 1)
    entry = F.struct(
        sort_key,
        "cause",
        _format_cause_entry(F.col("cause"), F.col("points")).alias("text"),
    )
    customers = (
        ledger.groupBy("customer_id", "cause")
        .agg(F.sum("points").alias("points"))
        .groupBy("customer_id")
        .agg(
            F.sum("points").alias("sum_points"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
    )
    return _build_report(customers, F.col("entries.text"))


def get_top_penalised(
    scores: DataFrame, raw_installments: DataFrame, count: int = 100
) -> DataFrame:
    """Return the top ``count`` customers ranked by points, with names from their latest complete installment."""
    flagged = scores.filter(F.col("sum_points") > 0).select("customer_id", "sum_points")
    top = top_rows(flagged, count, F.desc("sum_points"), "customer_id")
    latest = get_latest_records(
        complete_installments(raw_installments.join(F.broadcast(top), "customer_id")),
        top.columns,
        "record_id",
    )
    name_cols = [trim(name).alias(name) for name in ("first_name", "last_name")]
    return (
        latest.select("place", "customer_id", *name_cols, "sum_points")
        .orderBy("place")
        .limit(count)
    )
