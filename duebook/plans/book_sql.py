"""DuckDB SQL fragments for the cleaned tables and penalty rules, shared by the ``*_sql`` modules."""

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
TIERS = "('Low', 'Medium', 'High')"


def day(expr: str) -> str:
    """Return SQL that parses a day-first date string, yielding null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
        f"AND {expr} NOT LIKE '%-0000' THEN try_strptime({expr}, '%d-%m-%Y')::DATE END"
    )


def month(expr: str) -> str:
    """Return SQL that parses a day-first date string and truncates it to the month, yielding null if it is invalid."""
    return f"date_trunc('month', {day(expr)})::DATE"


def trim_sql(expr: str) -> str:
    return f"trim({expr}, {WHITE_SPACE})"


def typed_installments_sql(table: str) -> str:
    """Return SQL that selects installment records, adding short amount aliases and parsed dates."""
    return f"""
        SELECT *, due_amount_in_usd::BIGINT AS due, payment_amount_in_usd::BIGINT AS paid,
               {day("due_date")} AS due_on, {day("payment_date")} AS paid_on, {month("due_date")} AS due_month
        FROM {table}"""


def points(
    table: str, keys: str = "customer_id", debtor: str = ">", needed: str = "paid"
) -> str:
    """Return the scorecard SQL for installment rows that include their month's maximum ``balance``."""
    return f"""
        SELECT *, debtors + skippers + late_payments + not_full_paid AS sum_points FROM (
            SELECT {keys},
                   (CASE WHEN sum(paid) {debtor} sum(due) THEN 3 ELSE 0 END)::BIGINT AS debtors,
                   (count(*) FILTER (paid = 0) > 2)::BIGINT AS skippers,
                   count(*) FILTER (paid_on > due_on) AS late_payments,
                   count(DISTINCT due_month) FILTER (paid < due AND {needed} < balance) // 3 AS not_full_paid
            FROM {table} GROUP BY {keys})"""


IS_COMPLETE = "due IS NOT NULL AND paid IS NOT NULL AND due_on IS NOT NULL AND paid_on IS NOT NULL"

WITH_BOOK = f"""
WITH RECURSIVE typed AS (
    SELECT *, CASE WHEN loan_category IN ('Personal', 'Auto', 'Student') THEN loan_category ELSE 'Other' END
              AS category
    FROM ({typed_installments_sql("installments")})),
complete AS (SELECT * FROM typed WHERE {IS_COMPLETE}),
kept AS (
    SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY loan_id, due_month ORDER BY record_id DESC) = 1),
statements AS (
    SELECT * FROM (
        SELECT * REPLACE ({month("month")} AS month),
               spend_money_in_usd::BIGINT AS spend, available_money_in_usd::BIGINT AS balance
        FROM account_months)
    WHERE month IS NOT NULL),
kept_statements AS (
    SELECT * FROM statements
    QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY statement_id DESC) = 1),
balances AS (SELECT customer_id, month AS due_month, max(balance) AS balance FROM statements GROUP BY ALL),
judged AS (SELECT * FROM complete LEFT JOIN balances USING (customer_id, due_month)),
scores AS ({points("judged")}),
calendar AS (
    SELECT * FROM (SELECT DISTINCT {month("month")} AS month FROM calendar_months) WHERE month IS NOT NULL)
"""
