"""DuckDB SQL equivalents of the queries in ``plans.portfolio``, computed without approximation."""

from duebook.plans.book_sql import TIERS, WITH_BOOK

_LOAN_WINDOW = "WINDOW loan AS (PARTITION BY loan_id ORDER BY due_month)"

_STATEMENT_JOIN = "kept k LEFT JOIN kept_statements s ON s.customer_id = k.customer_id AND s.month = k.due_month"

_TRANSITION_CTES = f"""
states AS (
    SELECT loan_id, due_month, category,
           CASE WHEN due > 0 THEN least(3, greatest(0, floor(sum(due - paid) OVER loan / due))) ELSE 0 END::INT
           AS state
    FROM kept {_LOAN_WINDOW}),
moves AS (
    SELECT a.category, a.state AS from_state, b.state AS to_state
    FROM states a JOIN states b USING (loan_id) WHERE date_diff('month', a.due_month, b.due_month) = 1)"""

_DEBTS_CTE = f"""
debts AS (
    SELECT loan_id, due_on, paid_on, greatest(due, 0) AS due, greatest(paid, 0) AS paid,
           sum(greatest(due, 0)) OVER loan AS target
    FROM kept {_LOAN_WINDOW})"""

PORTFOLIO_ROLLUP = f"""{WITH_BOOK}
SELECT c.category, due_period, count(*) AS installment_count, count(DISTINCT customer_id) AS customers,
       sum(due)::BIGINT AS total_due, sum(paid)::BIGINT AS total_paid, count(*) FILTER (paid = 0) AS missed,
       count(*) FILTER (paid_on > due_on) AS late, count(*) FILTER (paid < due) AS short_paid,
       total_paid / nullif(total_due, 0) AS collection_rate
FROM kept k, unnest([k.category, 'All']) c(category),
     unnest([strftime(due_on, '%Y-%m'), strftime(due_on, '%Y'), 'All']) p(due_period)
GROUP BY c.category, due_period"""

PAYMENT_DELAY_PERCENTILES = f"""{WITH_BOOK},
delays AS (
    SELECT category, year(due_on)::INT AS due_year, count(*) AS payments,
           list_sort(list((paid_on - due_on)::INT)) AS days
    FROM kept WHERE paid > 0 GROUP BY ALL)
SELECT category, due_year, payments, days[(payments * 50 + 99) // 100] AS p50,
       days[(payments * 90 + 99) // 100] AS p90, days[(payments * 99 + 99) // 100] AS p99, days[-1] AS max_delay
FROM delays"""

MONTHLY_DEBT_BURDEN = f"""{WITH_BOOK}
SELECT k.customer_id, due_month, count(*) AS loans, sum(due)::BIGINT AS total_due,
       sum(paid)::BIGINT AS total_paid, spend AS spend_money_in_usd, balance AS available_money_in_usd,
       CASE WHEN balance > 0 THEN total_due / balance END AS burden, balance > total_due AS affordable
FROM {_STATEMENT_JOIN} GROUP BY k.customer_id, due_month, spend, balance"""

REPAYMENT_BY_TIER = f"""{WITH_BOOK}
SELECT CASE WHEN s.spend_rate IN {TIERS} THEN s.spend_rate ELSE 'Unknown' END AS spend_rate,
       CASE WHEN s.available_money_rate IN {TIERS} THEN s.available_money_rate ELSE 'Unknown' END
       AS available_money_rate,
       count(*) AS installment_count, avg((paid = 0)::INT) AS missed_share,
       avg((paid_on > due_on)::INT) AS late_share, avg((paid < due)::INT) AS short_share
FROM {_STATEMENT_JOIN} GROUP BY 1, 2"""

AUDIT_SAMPLE = f"""{WITH_BOOK},
loans AS (
    SELECT loan_id, arg_max(category, record_id) AS category, bool_or(paid = 0) AS has_missed
    FROM kept GROUP BY loan_id)
SELECT *, count(*) OVER stratum AS stratum_loans, stratum_loans / least(stratum_loans, 25) AS weight
FROM loans WINDOW stratum AS (PARTITION BY category, has_missed)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit:' || loan_id)) <= 25"""

ARREARS_LEDGER = f"""{WITH_BOOK}
SELECT loan_id, due_month, (row_number() OVER loan)::INT AS installment_no,
       (sum(due) OVER loan)::BIGINT AS due_to_date, (sum(paid) OVER loan)::BIGINT AS paid_to_date,
       due_to_date - paid_to_date AS arrears
FROM kept {_LOAN_WINDOW}"""

INSTALLMENT_SETTLEMENT = f"""{WITH_BOOK}, {_DEBTS_CTE},
receipts AS (SELECT loan_id, paid_on, sum(paid) OVER (PARTITION BY loan_id ORDER BY paid_on) AS total FROM debts)
SELECT loan_id, due_on AS due_date, min(r.paid_on) FILTER (total >= target) AS settled_on,
       CASE WHEN settled_on < due_on THEN 0 ELSE settled_on - due_on END::INT AS days_late,
       least(due, greatest(0, target - max(total)))::BIGINT AS unpaid
FROM debts JOIN receipts r USING (loan_id) WHERE due > 0 GROUP BY loan_id, due_on, due, target"""

ARREARS_AGING = f"""{WITH_BOOK}, {_DEBTS_CTE},
receipts AS (
    SELECT loan_id, coalesce(sum(paid) FILTER (paid_on <= DATE '2024-06-30'), 0) AS total
    FROM debts GROUP BY loan_id)
SELECT loan_id, greatest(0, sum(due) - total)::BIGINT AS overdue_amount,
       coalesce(DATE '2024-06-30' - min(due_on) FILTER (target > total), 0)::INT AS days_past_due,
       CASE WHEN days_past_due = 0 THEN 'current' WHEN days_past_due <= 30 THEN '1-30'
            WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' ELSE '91+' END AS age_band
FROM debts JOIN receipts USING (loan_id) WHERE due_on <= DATE '2024-06-30' GROUP BY loan_id, total"""

DELINQUENCY_ROLL_RATES = f"""{WITH_BOOK}, {_TRANSITION_CTES}
SELECT category, from_state, to_state, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY category, from_state) AS share
FROM moves GROUP BY category, from_state, to_state"""

DEFAULT_PROBABILITY_CURVE = f"""{WITH_BOOK}, {_TRANSITION_CTES},
all_states AS (SELECT * FROM (VALUES (0), (1), (2), (3)) t(state)),
chances AS (
    SELECT from_state, to_state, count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS chance
    FROM moves WHERE from_state < 3 GROUP BY from_state, to_state
    UNION ALL
    SELECT state, state, 1 FROM all_states WHERE state = 3 OR state NOT IN (SELECT from_state FROM moves)),
curve AS (
    SELECT state AS from_state, 0 AS months_ahead, (state = 3)::DOUBLE AS probability FROM all_states
    UNION ALL
    SELECT c.from_state, months_ahead + 1, sum(chance * probability)
    FROM chances c JOIN curve ON curve.from_state = c.to_state WHERE months_ahead < 50 GROUP BY ALL)
SELECT * FROM curve WHERE from_state < 3 AND months_ahead > 0"""

VINTAGE_CURVES = f"""{WITH_BOOK},
aged AS (
    SELECT due_month, min(due_month) OVER loan AS first_month, sum((paid = 0)::INT) OVER loan AS missed,
           sum(due) OVER loan AS due_to_date, sum(paid) OVER loan AS paid_to_date
    FROM kept {_LOAN_WINDOW})
SELECT date_trunc('quarter', first_month)::DATE AS cohort,
       date_diff('month', first_month, due_month)::INT AS months_on_book, count(*) AS loans,
       count(*) FILTER (missed > 2) AS skipper_loans,
       sum(paid_to_date) / nullif(sum(due_to_date), 0) AS collection_rate
FROM aged GROUP BY ALL"""

MISSED_PAYMENT_STREAKS = f"""{WITH_BOOK},
misses AS (
    SELECT *, due_month - to_months((row_number() OVER loan)::INT) AS run FROM kept WHERE paid = 0 {_LOAN_WINDOW}),
streaks AS (
    SELECT loan_id, min(due_month) AS first_month, max(due_month) AS last_month, count(*)::INT AS months_missed,
           sum(due)::BIGINT AS amount_missed
    FROM misses GROUP BY loan_id, run)
SELECT *, EXISTS (FROM kept k WHERE k.loan_id = s.loan_id AND k.due_month > last_month AND paid > 0) AS resumed
FROM streaks s"""

APPROX_HEAVY_CUSTOMERS = """
SELECT customer_id, count(*) AS estimated_rows, (SELECT count(*) FROM installments) AS total_rows
FROM installments GROUP BY customer_id HAVING count(*) * 200 >= (SELECT count(*) FROM installments)"""
