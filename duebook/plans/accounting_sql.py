"""DuckDB reference queries for ``plans.accounting``. The journal diffs full loan book snapshots between closes."""

from duebook.plans.book_sql import IS_COMPLETE, WITH_BOOK, month, typed_installments_sql

_RECORD_COLUMNS = "record_id, loan_id, due_amount_in_usd, due_date, payment_date, payment_amount_in_usd"

MONTH_END_CLOSE = f"""
WITH events AS (
    SELECT *, date_trunc('month', received_at)::DATE AS received FROM (
        SELECT {_RECORD_COLUMNS}, received_at, NULL AS correction_id, 'upsert' AS change_type FROM installments
        UNION ALL
        SELECT {_RECORD_COLUMNS}, received_at, correction_id, change_type
        FROM installment_corrections WHERE change_type IN ('upsert', 'delete'))),
closes AS (
    SELECT close_month, lead(close_month) OVER (ORDER BY close_month) AS next_close
    FROM (SELECT DISTINCT received AS close_month FROM events)),
decided AS (
    SELECT * FROM ({typed_installments_sql("events")}) JOIN closes ON received <= close_month
    QUALIFY row_number() OVER (PARTITION BY close_month, record_id ORDER BY correction_id DESC NULLS LAST) = 1),
books AS (
    SELECT * FROM decided WHERE change_type = 'upsert' AND {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY close_month, loan_id, due_month ORDER BY record_id DESC) = 1),
sides AS (
    SELECT close_month, loan_id, due_month, due, paid, 1 AS sign FROM books
    UNION ALL SELECT next_close, loan_id, due_month, due, paid, -1 FROM books WHERE next_close IS NOT NULL)
SELECT close_month, loan_id, due_month,
       CASE sum(sign) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' ELSE 'restated' END AS entry,
       sum(sign * due)::BIGINT AS due_change, sum(sign * paid)::BIGINT AS paid_change
FROM sides GROUP BY 1, 2, 3 HAVING sum(sign) <> 0 OR due_change <> 0 OR paid_change <> 0"""


def _positions_sql(as_of: str) -> str:
    return f"""
    SELECT loan_id, nr_of_months * amount - receipts AS exposure, start <= DATE '{as_of}' AND exposure > 0 AS is_open,
           least(3, greatest(0, (least(nr_of_months, date_diff('month', start, DATE '{as_of}') + 1) * amount - receipts)
                                // amount))::INT AS state
    FROM (SELECT *, (SELECT coalesce(sum(paid), 0)::BIGINT FROM kept
                     WHERE kept.loan_id = terms.loan_id AND paid_on <= DATE '{as_of}') AS receipts FROM terms)"""


LOAN_LOSS_PROVISION = f"""{WITH_BOOK},
terms AS (
    SELECT loan_id, {month("start_month")} AS start, nr_of_months, due_amount_in_usd::BIGINT AS amount
    FROM loan_contracts WHERE start IS NOT NULL AND nr_of_months > 0 AND amount > 0),
earlier AS ({_positions_sql("2023-06-30")}),
later AS ({_positions_sql("2024-06-30")}),
rates AS (
    SELECT earlier.state, avg((later.state = 3)::INT) AS rate
    FROM earlier JOIN later USING (loan_id) WHERE earlier.is_open GROUP BY 1)
SELECT loan_id, state, exposure, if(state = 3, 1, rate) AS default_rate, exposure * default_rate AS provision
FROM later LEFT JOIN rates USING (state) WHERE is_open"""

PUBLISH_LOAN_WAREHOUSE = f"""{WITH_BOOK},
last_facts AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY due_month DESC) = 1),
held AS (
    SELECT coalesce(f.customer_id, c.customer_id) AS customer_id, count(*) AS loans, count(c.loan_id) AS contracts
    FROM last_facts f FULL JOIN loan_contracts c ON f.loan_id = c.loan_id GROUP BY 1),
ids AS (
    SELECT customer_id FROM borrowers UNION SELECT customer_id FROM loan_contracts
    UNION SELECT customer_id FROM kept UNION SELECT customer_id FROM kept_statements)
SELECT customer_id, customer_id IN (SELECT customer_id FROM borrowers) AS registered, coalesce(loans, 0) AS loans_held,
       coalesce(loans - contracts, 0) AS uncontracted_loans, coalesce(facts, 0) AS installment_count,
       coalesce(owed, 0)::BIGINT AS total_due, coalesce(received, 0)::BIGINT AS total_paid,
       coalesce(months, 0) AS statement_count
FROM ids LEFT JOIN held USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS facts, sum(due) AS owed, sum(paid) AS received FROM kept GROUP BY 1)
USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS months FROM kept_statements GROUP BY 1) USING (customer_id)"""
