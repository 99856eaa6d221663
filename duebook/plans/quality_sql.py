"""DuckDB SQL equivalents of the queries in ``plans.quality``."""

from duebook.plans.book_sql import WITH_BOOK, month, trim_sql


def _profile_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, name AS column_name, (cid + 1)::INT AS column_no,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END AS data_type,
       (SELECT count(*) FROM {table}) AS row_count, non_null
FROM pragma_table_info('{table}')
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME name VALUE non_null) USING (name)"""


_IS_WELL_FORMED_ID = "regexp_full_match(customer_id, '[0-9]{9}[0-9X]')"
_CHECKSUM = " + ".join(
    f"{pos} * (instr('0123456789X', customer_id[{pos}]) - 1)" for pos in range(1, 11)
)
_IS_VALID_ID = f"({_IS_WELL_FORMED_ID} AND ({_CHECKSUM}) % 11 = 0)"

_CUSTOMER_NAME_ROWS = """
    SELECT customer_id, first_name, last_name, 'borrowers' AS source FROM borrowers
    UNION ALL SELECT customer_id, first_name, last_name, 'installments' FROM installments
    UNION ALL SELECT customer_id, first_name, last_name, 'account_months' FROM account_months"""

OWED_MONTHS_CTE = f"""
owed AS (
    SELECT l.*, c.month AS due_month, date_diff('month', {month("start_month")}, c.month) + 1 AS installment_no
    FROM loan_contracts l, calendar c WHERE installment_no BETWEEN 1 AND nr_of_months)"""

TABLE_PROFILE = (
    f"{_profile_sql('installments')} UNION ALL {_profile_sql('account_months')}"
)

INSTALLMENT_HEAD_TAIL = """
WITH records AS (
    SELECT DISTINCT * EXCLUDE (received_at) REPLACE (
        due_amount_in_usd::BIGINT AS due_amount_in_usd, payment_amount_in_usd::BIGINT AS payment_amount_in_usd)
    FROM installments),
ends AS (
    (SELECT 'head' AS side, * FROM records ORDER BY record_id LIMIT 2)
    UNION ALL (SELECT 'tail', * FROM records ORDER BY record_id DESC LIMIT 2))
SELECT side, row_number() OVER (PARTITION BY side ORDER BY record_id)::INT AS place, * EXCLUDE (side) FROM ends"""

VALIDATE_LOANS = f"""{WITH_BOOK},
loans AS (
    SELECT loan_id,
           count(*) FILTER (nr_of_months IS NULL OR nr_of_months NOT BETWEEN 6 AND 50) AS term,
           count(*) FILTER (t.category = 'Other') AS category,
           count(*) FILTER (due IS NULL OR due < 100 OR due > CASE t.category
               WHEN 'Personal' THEN 200 WHEN 'Auto' THEN 300 WHEN 'Student' THEN 400 END) AS due_amount,
           count(*) FILTER (due_on IS NULL OR day(due_on) NOT BETWEEN 22 AND 26) AS due_day,
           count(*) FILTER (paid_on IS NULL OR day(paid_on) > 28) AS payment_day,
           CASE WHEN count(DISTINCT due_month) <> max(nr_of_months) THEN count(*) END AS length,
           CASE WHEN count(DISTINCT due) > 1 THEN count(*) END AS due_varies
    FROM typed t GROUP BY loan_id)
SELECT * FROM loans
UNPIVOT (bad_rows FOR violation IN (term, category, due_amount, due_day, payment_day, length, due_varies))
WHERE bad_rows > 0"""

DUPLICATE_INSTALLMENTS = f"""{WITH_BOOK}
SELECT loan_id, due_month, count(*) AS row_count, count(DISTINCT record_id) AS records,
       max(record_id) AS latest_record_id,
       CASE WHEN records = 1 THEN 'redelivered'
            WHEN count(DISTINCT (customer_id, due, paid, due_on, paid_on)) = 1 THEN 'resent'
            ELSE 'restated' END AS kind
FROM typed WHERE due_on IS NOT NULL GROUP BY loan_id, due_month HAVING row_count > 1"""

LATE_ARRIVAL_AUDIT = f"""{WITH_BOOK},
lags AS (
    SELECT DISTINCT record_id, customer_id, due_month, received_at::DATE - due_on AS days
    FROM typed WHERE due_on IS NOT NULL)
SELECT due_month, count(*) AS records, count(*) FILTER (days > 30) AS late_records,
       count(DISTINCT customer_id) FILTER (days > 30) AS late_customers, avg(days) AS mean_lag_days,
       max(days)::INT AS max_lag_days
FROM lags GROUP BY due_month"""

SCHEDULE_RECONCILIATION = f"""{WITH_BOOK}, {OWED_MONTHS_CTE},
delivered AS (
    SELECT loan_id, due_month, record_id, due FROM typed WHERE due_month IN (SELECT month FROM calendar)
    QUALIFY row_number() OVER (PARTITION BY loan_id, due_month ORDER BY record_id DESC) = 1),
compared AS (
    SELECT loan_id, due_month,
           CASE WHEN record_id IS NULL THEN 'missing'
                WHEN loan_id NOT IN (SELECT loan_id FROM loan_contracts) THEN 'no_contract'
                WHEN installment_no IS NULL THEN 'unexpected'
                WHEN due IS DISTINCT FROM due_amount_in_usd THEN 'amount' END AS issue,
           due_amount_in_usd::BIGINT AS expected_amount, due AS delivered_amount
    FROM owed FULL JOIN delivered USING (loan_id, due_month))
SELECT * FROM compared WHERE issue IS NOT NULL"""

VALIDATE_CUSTOMER_IDS = f"""
WITH ids AS (
    SELECT customer_id, count(*) FILTER (source = 'installments') AS installment_rows,
           count(*) FILTER (source = 'account_months') AS account_rows,
           NOT {_IS_WELL_FORMED_ID} AS format, {_IS_WELL_FORMED_ID} AND NOT {_IS_VALID_ID} AS check_digit,
           count(*) FILTER (source = 'borrowers') = 0 AS unregistered,
           count(DISTINCT (first_name, last_name)) FILTER (source = 'borrowers') > 1 AS shared
    FROM ({_CUSTOMER_NAME_ROWS}) GROUP BY customer_id)
SELECT customer_id, problem, installment_rows, account_rows
FROM ids UNPIVOT (found FOR problem IN (format, check_digit, unregistered, shared)) WHERE found"""

# levenshtein counts bytes, so first replace each non-ASCII character with a placeholder that no valid ID contains.


def id_repairs_sql(relation: str) -> str:
    """Build a query that fuzzy-matches each invalid customer ID in ``relation`` to registered IDs."""
    return f"""
WITH invalid AS (SELECT customer_id, count(*) AS n FROM {relation} WHERE NOT {_IS_VALID_ID} GROUP BY customer_id),
register AS (SELECT DISTINCT customer_id AS registered FROM borrowers WHERE {_IS_VALID_ID})
SELECT customer_id, count(registered) AS candidates,
       CASE WHEN candidates = 1 THEN min(registered) END AS repaired_id, n AS installment_rows
FROM invalid LEFT JOIN register ON levenshtein(regexp_replace(customer_id, '[^ -~]', '?', 'g'), registered) = 1
GROUP BY customer_id, n"""


REPAIR_CUSTOMER_IDS = id_repairs_sql("installments")

CUSTOMER_NAME_CONFLICTS = f"""
WITH spelt AS (
    SELECT customer_id, {trim_sql("first_name")} || ' ' || {trim_sql("last_name")} AS spelling, count(*) AS n
    FROM ({_CUSTOMER_NAME_ROWS}) WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT customer_id, count(*) AS spellings, first(spelling ORDER BY n DESC, spelling) AS usual_name,
       max(n) AS usual_rows, (sum(n) - max(n))::BIGINT AS other_rows
FROM spelt GROUP BY customer_id HAVING spellings > 1"""

LINKED_CUSTOMER_GROUPS = """
WITH RECURSIVE holdings AS (
    SELECT customer_id, loan_id FROM installments UNION SELECT customer_id, loan_id FROM loan_contracts),
links AS (SELECT DISTINCT a.customer_id, b.customer_id AS other FROM holdings a JOIN holdings b USING (loan_id)),
reached AS (
    SELECT * FROM links
    UNION SELECT r.customer_id, l.other FROM reached r JOIN links l ON l.customer_id = r.other),
members AS (SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id),
loans AS (
    SELECT group_id, count(DISTINCT loan_id) AS group_loans
    FROM members JOIN holdings USING (customer_id) GROUP BY group_id)
SELECT customer_id, group_id, group_size, group_loans FROM members JOIN loans USING (group_id)
WHERE group_size > 1"""
