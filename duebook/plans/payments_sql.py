"""DuckDB SQL equivalents of the queries in ``plans.payments``."""

from duebook.plans.book_sql import WITH_BOOK

INSTALLMENT_FLAGS = f"""{WITH_BOOK}
SELECT record_id, customer_id, due_on AS due_date, paid_on AS payment_date, due_month,
       customer_id || '/' || strftime(due_on, '%m%Y') AS month_key,
       paid = 0 AS missed, paid < due AS short_paid, (paid_on > due_on)::INT AS late_payment_point
FROM typed"""

PAYMENT_TOLERANCE = f"""{WITH_BOOK}
SELECT record_id, loan_id, due AS due_amount_in_usd, paid AS payment_amount_in_usd,
       trunc(due * 0.9)::BIGINT AS lower_bound, trunc(due * 1.1)::BIGINT AS upper_bound,
       CASE WHEN paid = 0 THEN 'missed' WHEN paid < lower_bound THEN 'below'
            WHEN paid > upper_bound THEN 'above' ELSE 'within' END AS status
FROM typed WHERE due IS NOT NULL AND paid IS NOT NULL"""

FUNDED_SHORTFALLS = f"""{WITH_BOOK}
SELECT record_id, customer_id, loan_id, due_on AS due_date, due AS due_amount_in_usd,
       paid AS payment_amount_in_usd, balance AS available_money_in_usd, due - paid AS shortfall,
       balance > due AS covers_due
FROM judged WHERE paid < due AND paid < balance"""

JOIN_ACCOUNT_MONTH = f"""{WITH_BOOK}
SELECT record_id, i.customer_id, due_month, due AS due_amount_in_usd, paid AS payment_amount_in_usd,
       statement_id, spend AS spend_money_in_usd, balance AS available_money_in_usd
FROM complete i LEFT JOIN statements s ON s.customer_id = i.customer_id AND s.month = i.due_month
WHERE paid < due"""

COGROUP_CUSTOMER_MONTH = f"""{WITH_BOOK},
payment_lists AS (
    SELECT customer_id, due_month AS month, list(paid ORDER BY paid) AS amounts
    FROM complete WHERE paid < due GROUP BY ALL),
balance_lists AS (
    SELECT customer_id, month, list(balance ORDER BY balance) AS amounts
    FROM statements WHERE balance IS NOT NULL GROUP BY ALL)
SELECT customer_id, month, coalesce(p.amounts, []) AS short_payments, coalesce(b.amounts, []) AS balances
FROM payment_lists p FULL JOIN balance_lists b USING (customer_id, month)"""

MISSING_ACCOUNT_MONTHS = f"""{WITH_BOOK}
SELECT record_id, customer_id, loan_id, due_month,
       CASE WHEN EXISTS (FROM statements s WHERE s.customer_id = j.customer_id AND s.month = j.due_month)
                THEN 'null_balance'
            WHEN customer_id NOT IN (SELECT customer_id FROM account_months) THEN 'no_account'
            ELSE 'no_month' END AS reason,
       paid < due AS short_paid
FROM judged j WHERE balance IS NULL"""

BALANCE_AS_OF = f"""{WITH_BOOK}
SELECT record_id, i.customer_id, due_month, s.month AS balance_month, balance AS available_money_in_usd,
       date_diff('month', s.month, due_month)::INT AS months_stale
FROM typed i
LEFT JOIN statements s ON s.customer_id = i.customer_id AND s.month <= due_month AND balance IS NOT NULL
WHERE due_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY s.month DESC, statement_id DESC) = 1"""
