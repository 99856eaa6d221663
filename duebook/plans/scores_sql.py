"""DuckDB SQL equivalents of the queries in ``plans.scores``."""

from duebook.plans.book_sql import (
    IS_COMPLETE,
    WITH_BOOK,
    points,
    trim_sql,
    typed_installments_sql,
)
from duebook.plans.quality_sql import LINKED_CUSTOMER_GROUPS, id_repairs_sql


def _remapped_scores_sql(id_mapping_sql: str, new_id_column: str) -> str:
    return f"""{WITH_BOOK},
replacements AS ({id_mapping_sql}),
moved AS (
    SELECT coalesce({new_id_column}, customer_id) AS customer_id, due, paid, due_on, paid_on, due_month
    FROM complete LEFT JOIN replacements USING (customer_id)),
pooled AS (
    SELECT coalesce({new_id_column}, customer_id) AS customer_id, due_month, max(balance) AS balance
    FROM balances LEFT JOIN replacements USING (customer_id) GROUP BY 1, 2)
{points("moved LEFT JOIN pooled USING (customer_id, due_month)")}"""


REPORT_FROM_SCORES = """
SELECT customer_id, sum_points AS total_points,
       concat(customer_id, ', ',
              'debtor-' || nullif(debtors, 0) || ' ',
              'skipper-' || nullif(skippers, 0) || ' ',
              'late payment-' || nullif(late_payments, 0) || ' ',
              'not full paid-' || nullif(not_full_paid, 0) || ' ',
              ', ', sum_points) AS report_line
FROM scores WHERE sum_points > 0"""

_RECORD_COLUMNS = "record_id, customer_id, loan_id, due_amount_in_usd, due_date, payment_date, payment_amount_in_usd"

CORRECTED_RECORDS_CTES = f"""
originals AS (SELECT DISTINCT {_RECORD_COLUMNS} FROM installments),
decisions AS (
    SELECT * FROM installment_corrections WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY correction_id DESC) = 1),
corrected AS (
    SELECT *, 'original' AS origin FROM originals ANTI JOIN decisions USING (record_id)
    UNION ALL
    SELECT {_RECORD_COLUMNS}, CASE WHEN record_id IN (SELECT record_id FROM originals) THEN 'updated' ELSE 'inserted' END
    FROM decisions WHERE change_type = 'upsert')"""

SCORECARD = f"{WITH_BOOK} SELECT * FROM scores ORDER BY sum_points DESC, customer_id"

SCORECARD_DOCUMENTED = f"""{WITH_BOOK}
{points("judged", debtor="<", needed="due")} ORDER BY sum_points DESC, customer_id"""

CLEANED_SCORECARD = f"""{WITH_BOOK},
cleaned AS (
    SELECT k.*, s.balance
    FROM kept k LEFT JOIN kept_statements s ON s.customer_id = k.customer_id AND s.month = k.due_month
    WHERE k.customer_id IN (SELECT customer_id FROM borrowers))
{points("cleaned")}"""

REPAIRED_SCORECARD = _remapped_scores_sql(
    id_repairs_sql(
        "(SELECT customer_id FROM installments UNION ALL SELECT customer_id FROM account_months)"
    ),
    "repaired_id",
)

LINKED_GROUP_SCORECARD = _remapped_scores_sql(LINKED_CUSTOMER_GROUPS, "group_id")

LOAN_SCORECARD = WITH_BOOK + points("judged", "customer_id, loan_id")

PENALTY_REPORT = WITH_BOOK + REPORT_FROM_SCORES

SUMMARIZE_CAUSES = PENALTY_REPORT

MERGE_RULE_SCORES = SCORECARD

TOP_PENALISED_CUSTOMERS = f"""{WITH_BOOK},
newest AS (
    SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_id DESC) = 1)
SELECT row_number() OVER (ORDER BY sum_points DESC, customer_id)::INT AS place, customer_id,
       {trim_sql("first_name")} AS first_name, {trim_sql("last_name")} AS last_name, sum_points
FROM scores JOIN newest USING (customer_id) WHERE sum_points > 0 ORDER BY place LIMIT 100"""

DEBTOR_POINTS = f"""{WITH_BOOK}
SELECT customer_id, sum(due)::BIGINT AS total_due, sum(paid)::BIGINT AS total_paid,
       sum(due - paid)::BIGINT AS outstanding, 3 * (sum(paid) > sum(due))::BIGINT AS points
FROM complete GROUP BY customer_id"""

SKIPPER_POINTS = f"""{WITH_BOOK}
SELECT customer_id, count(*) AS missed_payments, (count(*) > 2)::BIGINT AS points
FROM complete WHERE paid = 0 GROUP BY customer_id"""

LATE_PAYMENT_POINTS = f"""{WITH_BOOK}
SELECT customer_id, count(*) AS installment_count, count(*) FILTER (paid_on > due_on) AS points
FROM complete GROUP BY customer_id"""

NOT_FULL_PAID_POINTS = f"""{WITH_BOOK}
SELECT i.customer_id, count(DISTINCT due_month) AS funded_months, count(*) AS funded_pairs,
       funded_months // 3 AS points_by_month, funded_pairs // 3 AS points_by_pair
FROM complete i JOIN statements s ON s.customer_id = i.customer_id AND s.month = i.due_month
WHERE paid < due AND paid < balance GROUP BY i.customer_id"""

RULE_POINTS_LEDGER = f"""{WITH_BOOK}
SELECT customer_id, 'debtor' AS cause, debtors AS points FROM scores
UNION ALL SELECT customer_id, 'late payment', late_payments FROM scores
UNION ALL SELECT customer_id, 'skipper', skippers FROM scores
          WHERE customer_id IN (SELECT customer_id FROM judged WHERE paid = 0)
UNION ALL SELECT customer_id, 'not full paid', not_full_paid FROM scores
          WHERE customer_id IN (SELECT customer_id FROM judged WHERE paid < due AND paid < balance)"""

CUSTOM_ROW_RULE = f"""{WITH_BOOK},
custom AS (
    SELECT customer_id, count(*) FILTER (paid_on - due_on > 3 AND paid * 100 < due * 90) AS custom_points
    FROM complete GROUP BY customer_id)
SELECT customer_id, s.sum_points AS base_points, custom_points, s.sum_points + custom_points AS sum_points
FROM scores s JOIN custom USING (customer_id)"""

CUSTOM_AGGREGATE_RULE = f"""{WITH_BOOK},
short_months AS (
    SELECT customer_id,
           due_month - to_months(row_number() OVER (PARTITION BY customer_id ORDER BY due_month)::INT) AS run
    FROM complete GROUP BY customer_id, due_month HAVING sum(paid) < sum(due)),
longest AS (
    SELECT customer_id, max(n) AS n
    FROM (SELECT customer_id, count(*) AS n FROM short_months GROUP BY customer_id, run) GROUP BY customer_id)
SELECT customer_id, s.sum_points AS base_points, coalesce(n, 0) AS longest_run,
       2 * (longest_run >= 6)::BIGINT AS custom_points, s.sum_points + custom_points AS sum_points
FROM scores s LEFT JOIN longest USING (customer_id)"""

RULE_PRESET_COMPARISON = f"""{WITH_BOOK},
documented AS ({points("judged", debtor="<", needed="due")})
SELECT customer_id, c.debtors AS debtors_coded, d.debtors AS debtors_documented,
       c.not_full_paid AS not_full_paid_coded, d.not_full_paid AS not_full_paid_documented,
       d.sum_points - c.sum_points AS points_change
FROM scores c JOIN documented d USING (customer_id)
WHERE c.debtors <> d.debtors OR c.not_full_paid <> d.not_full_paid"""

RULE_SENSITIVITY = f"""{WITH_BOOK},
grid AS (
    SELECT * FROM (VALUES (0), (3), (7)) g(grace_days), (VALUES (1), (2), (3)) a(allowed_misses),
                  (VALUES (2), (3), (4)) m(months_per_point)),
rescored AS (
    SELECT grace_days, allowed_misses, months_per_point,
           3 * (sum(paid) > sum(due))::INT + (count(*) FILTER (paid = 0) > allowed_misses)::INT
           + count(*) FILTER (paid_on - due_on > grace_days)
           + count(DISTINCT due_month) FILTER (paid < due AND paid < balance) // months_per_point AS points
    FROM judged, grid GROUP BY grace_days, allowed_misses, months_per_point, customer_id)
SELECT grace_days, allowed_misses, months_per_point, count(*) FILTER (points > 0) AS flagged_customers,
       coalesce(sum(points), 0)::BIGINT AS total_points
FROM grid LEFT JOIN rescored USING (grace_days, allowed_misses, months_per_point) GROUP BY ALL"""

TRAILING_YEAR_SCORE = f"""{WITH_BOOK},
periods AS (
    SELECT j.*, c.month AS as_of_month, count(*) OVER (PARTITION BY customer_id, c.month) AS installment_count
    FROM judged j JOIN calendar c ON date_diff('month', j.due_month, c.month) BETWEEN 0 AND 11)
SELECT customer_id, as_of_month, installment_count, sum_points
FROM ({points("periods", "customer_id, as_of_month, installment_count")})"""

SCORE_DISTRIBUTION = f"""{WITH_BOOK}
SELECT sum_points, count(*) AS customers,
       sum(count(*)) OVER (ORDER BY sum_points DESC)::BIGINT AS customers_at_or_above,
       customers_at_or_above / sum(count(*)) OVER () AS share_at_or_above
FROM scores GROUP BY sum_points"""

SCORE_BACKTEST = f"""{WITH_BOOK},
earlier AS ({points("(SELECT * FROM judged WHERE year(due_on) < 2024)")}),
outcomes AS (SELECT customer_id, bool_or(paid = 0) AS bad FROM complete WHERE year(due_on) = 2024 GROUP BY ALL),
totals AS (
    SELECT sum_points, count(*) AS customers, count(*) FILTER (bad) AS bad_customers
    FROM earlier JOIN outcomes USING (customer_id) GROUP BY sum_points)
SELECT *, bad_customers / customers AS bad_rate,
       sum(bad_customers) OVER (ORDER BY sum_points DESC) / nullif(sum(bad_customers) OVER (), 0)
       AS captured_share
FROM totals"""

RESCORE_AFTER_CORRECTIONS = f"""{WITH_BOOK}, {CORRECTED_RECORDS_CTES},
sides AS (
    SELECT {_RECORD_COLUMNS}, 'before' AS side FROM originals UNION ALL SELECT {_RECORD_COLUMNS}, 'after' FROM corrected),
judged_sides AS (
    SELECT * FROM ({typed_installments_sql("sides")}) LEFT JOIN balances USING (customer_id, due_month) WHERE {IS_COMPLETE})
SELECT customer_id, coalesce(max(sum_points) FILTER (side = 'before'), 0) AS points_before,
       coalesce(max(sum_points) FILTER (side = 'after'), 0) AS points_after
FROM ({points("judged_sides", "customer_id, side")})
GROUP BY customer_id HAVING points_before <> points_after"""
