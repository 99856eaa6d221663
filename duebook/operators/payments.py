"""Installment-level payment flags and joins to the account statements for each due month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.domain import BALANCE, DUE, PAID, SPEND
from duebook.functions.arithmetic import integer_divide
from duebook.functions.dates import customer_month_key, calendar_months_between
from duebook.functions.loans import is_late, is_missed, is_underpaid
from duebook.operators.cleaning import (
    parse_dated_installments,
    dated_statements,
    parse_installments,
    widen_amounts,
)
from duebook.operators.relational import get_latest_records, lookup_join
from duebook.operators.rules import AS_CODED, Rules
from duebook.operators.scoring import (
    CUSTOMER_MONTH,
    funded_installments,
    select_known_balances,
)


def flag_installments(raw_installments: DataFrame) -> DataFrame:
    """Parse dates and add payment flags to every raw row. A flag is null if any of its inputs is null."""
    return parse_installments(raw_installments).select(
        "record_id",
        "customer_id",
        "due_date",
        "payment_date",
        "due_month",
        customer_month_key("customer_id", "due_date").alias("month_key"),
        is_missed().alias("missed"),
        is_underpaid().alias("short_paid"),
        is_late().cast("int").alias("late_payment_point"),
    )


def classify_payments_by_tolerance(
    installments: DataFrame, percent: int = 10
) -> DataFrame:
    """Classify payments as missed, or below, within or above a whole-dollar tolerance band around the amount due."""
    lower, upper = (
        integer_divide(F.col(DUE) * (100 + delta), 100) for delta in (-percent, percent)
    )
    status = (
        F.when(is_missed(), "missed")
        .when(F.col(PAID) < lower, "below")
        .when(F.col(PAID) > upper, "above")
        .otherwise("within")
    )
    amounts = widen_amounts(
        installments.select("record_id", "loan_id", DUE, PAID)
    ).dropna(subset=[DUE, PAID])
    return amounts.withColumns(
        {"lower_bound": lower, "upper_bound": upper, "status": status}
    )


def funded_shortfalls(
    installments: DataFrame, statements: DataFrame, rules: Rules = AS_CODED
) -> DataFrame:
    """Return each funded underpayment with its shortfall and whether the balance exceeded the full amount due."""
    return funded_installments(installments, statements, rules).select(
        "record_id",
        "customer_id",
        "loan_id",
        "due_date",
        DUE,
        PAID,
        BALANCE,
        (F.col(DUE) - F.col(PAID)).alias("shortfall"),
        (F.col(BALANCE) > F.col(DUE)).alias("covers_due"),
    )


def join_account_month(installments: DataFrame, statements: DataFrame) -> DataFrame:
    """Left join underpayments to statements on customer and due month.

    Spark splits skewed partitions only on the left side of a left join. Either side may be skewed here, so this
    unions an inner join with the unmatched rows. Both joins apply the same filter to the payments, so they
    share one scan and shuffle.
    """
    join_keys = list(CUSTOMER_MONTH)
    has_keys = F.col("customer_id").isNotNull() & F.col("due_month").isNotNull()
    underpaid = installments.filter(is_underpaid() & has_keys).select(
        "record_id", *join_keys, DUE, PAID
    )
    accounts = statements.withColumnRenamed("month", "due_month").select(
        *join_keys, "statement_id", SPEND, BALANCE
    )
    statement_keys = (
        accounts.select(*join_keys).distinct().withColumn("stated", F.lit(True))
    )
    unmatched = lookup_join(underpaid, statement_keys, join_keys).filter(
        F.col("stated").isNull()
    )
    joined = underpaid.join(accounts, join_keys).unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.select(*underpaid.columns, "statement_id", SPEND, BALANCE)


def cogroup_customer_month(installments: DataFrame, statements: DataFrame) -> DataFrame:
    """Collect sorted arrays of underpayments and balances for each customer and month in either input.

    Amounts are shuffled as counts per distinct value and expanded only in the output row, so aggregation state
    for a very large customer is bounded by their number of distinct amounts.
    """
    payments = installments.filter(is_underpaid()).select(
        "customer_id",
        F.col("due_month").alias("month"),
        F.col(PAID).alias("amount"),
        F.lit(True).alias("is_payment"),
    )
    balances = select_known_balances(statements).select(
        *CUSTOMER_MONTH, BALANCE, F.lit(False)
    )

    def collect_amounts(condition: Column) -> Column:
        value_counts = F.sort_array(
            F.collect_list(F.when(condition, F.struct("amount", "count")))
        )
        return F.flatten(
            F.transform(
                value_counts,
                lambda x: F.array_repeat(x["amount"], x["count"].cast("int")),
            )
        )

    histogram = payments.union(balances).groupBy(*payments.columns).count()
    return histogram.groupBy("customer_id", "month").agg(
        collect_amounts(F.col("is_payment")).alias("short_payments"),
        collect_amounts(~F.col("is_payment")).alias("balances"),
    )


def find_missing_account_months(
    installments: DataFrame, raw_statements: DataFrame
) -> DataFrame:
    """Find installments with no balance for their due month, labelled by what is missing: balance, month or account."""
    months = (
        dated_statements(raw_statements)
        .groupBy("customer_id", F.col("month").alias("due_month"))
        .agg(F.count(BALANCE).alias("balances"))
    )
    accounts = (
        raw_statements.select("customer_id")
        .distinct()
        .withColumn("has_account", F.lit(True))
    )
    has_statement = F.col("balances").isNotNull()
    missing_balance = lookup_join(installments, months, CUSTOMER_MONTH).filter(
        ~has_statement | (F.col("balances") == 0)
    )
    reason = (
        F.when(has_statement, "null_balance")
        .when(F.col("has_account"), "no_month")
        .otherwise("no_account")
    )
    return lookup_join(missing_balance, accounts, ["customer_id"]).select(
        "record_id",
        "customer_id",
        "loan_id",
        "due_month",
        reason.alias("reason"),
        is_underpaid().alias("short_paid"),
    )


def join_balance_as_of(raw_installments: DataFrame, statements: DataFrame) -> DataFrame:
    """Join each installment record to the customer's last known balance as of the due month.

    Balances are forward-filled over one row per customer and month, then joined back to the records.
    """
    records = parse_dated_installments(
        raw_installments.select("record_id", "customer_id", "due_date").distinct()
    )
    known_balances = statements.filter(F.col(BALANCE).isNotNull()).select(
        "customer_id", F.col("month").alias("due_month"), "statement_id", BALANCE
    )
    combined = known_balances.unionByName(
        records.select(*CUSTOMER_MONTH), allowMissingColumns=True
    )
    window = (
        Window.partitionBy("customer_id")
        .orderBy("due_month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = get_latest_records(combined, CUSTOMER_MONTH, "statement_id").select(
        *CUSTOMER_MONTH,
        F.max(F.when(F.col(BALANCE).isNotNull(), F.col("due_month")))
        .over(window)
        .alias("balance_month"),
        F.last(BALANCE, ignorenulls=True).over(window).alias(BALANCE),
    )
    return lookup_join(records, filled, CUSTOMER_MONTH).select(
        "record_id",
        *filled.columns,
        calendar_months_between("due_month", "balance_month").alias("months_stale"),
    )
