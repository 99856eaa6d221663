"""DuckDB SQL equivalents of the ``plans.updates`` queries, each computed as a batch over the full dataset."""

from duebook.plans.book_sql import WITH_BOOK, points
from duebook.plans.scores_sql import CORRECTED_RECORDS_CTES, SCORECARD

MERGE_INSTALLMENT_CORRECTIONS = f"""WITH {CORRECTED_RECORDS_CTES}
SELECT * REPLACE (
    due_amount_in_usd::BIGINT AS due_amount_in_usd, payment_amount_in_usd::BIGINT AS payment_amount_in_usd)
FROM corrected"""

UPSERT_ACCOUNT_MONTHS = f"""{WITH_BOOK}
SELECT customer_id, month, statement_id, spend_rate, available_money_rate, spend AS spend_money_in_usd,
       balance AS available_money_in_usd
FROM kept_statements"""

INCREMENTAL_SCORE_REFRESH = f"""{WITH_BOOK},
years AS (
    SELECT year(received_at)::INT AS delivery_year FROM installments
    UNION SELECT year(received_at)::INT FROM account_months),
balances_so_far AS (
    SELECT delivery_year, customer_id, month AS due_month, max(balance) AS balance
    FROM statements JOIN years ON year(received_at) <= delivery_year GROUP BY ALL),
so_far AS (
    SELECT * FROM complete JOIN years ON year(received_at) <= delivery_year
    LEFT JOIN balances_so_far USING (delivery_year, customer_id, due_month))
SELECT delivery_year, customer_id,
       lag(sum_points) OVER (PARTITION BY customer_id ORDER BY delivery_year) AS previous_points, sum_points
FROM ({points("so_far", "delivery_year, customer_id")}) QUALIFY previous_points IS DISTINCT FROM sum_points"""

SCORE_HISTORY = f"""{WITH_BOOK},
so_far AS (
    SELECT * FROM judged JOIN (SELECT DISTINCT customer_id, due_month AS as_of_month FROM judged) USING (customer_id)
    WHERE due_month <= as_of_month)
{points("so_far", "customer_id, as_of_month")}"""

STREAM_SCORECARD = SCORECARD

STREAM_DEDUP_INSTALLMENTS = f"""{WITH_BOOK}
SELECT DISTINCT record_id, customer_id, loan_id, due AS due_amount_in_usd, due_on AS due_date,
       paid_on AS payment_date, paid AS payment_amount_in_usd
FROM complete"""

STREAM_MONTHLY_COLLECTIONS = f"""{WITH_BOOK}
SELECT due_month, category, count(*) AS installment_count, sum(due)::BIGINT AS total_due,
       sum(paid)::BIGINT AS total_paid, count(*) FILTER (paid = 0) AS missed,
       count(*) FILTER (paid_on > due_on) AS late
FROM kept GROUP BY due_month, category"""

STREAM_SKIPPER_ALERTS = f"""{WITH_BOOK}
SELECT customer_id, count(*) AS missed_payments, list(due_on ORDER BY due_on)[3] AS third_miss_date,
       max(due_on) AS last_miss_date
FROM (SELECT DISTINCT record_id, customer_id, due_on FROM complete WHERE paid = 0)
GROUP BY customer_id HAVING missed_payments > 2"""

STREAM_FUNDED_SHORTFALLS = f"""{WITH_BOOK}
SELECT DISTINCT record_id, statement_id, i.customer_id, due_month, due AS due_amount_in_usd,
       paid AS payment_amount_in_usd, balance AS available_money_in_usd
FROM complete i JOIN statements s ON s.customer_id = i.customer_id AND s.month = i.due_month
WHERE paid < due AND paid < balance
  AND s.received_at BETWEEN i.received_at - INTERVAL 2160 HOUR AND i.received_at + INTERVAL 2160 HOUR"""

STREAM_LATEST_BALANCE = f"""{WITH_BOOK}
SELECT customer_id, month, statement_id, available_money_rate, balance AS available_money_in_usd
FROM statements WHERE balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY month DESC, statement_id DESC) = 1"""
