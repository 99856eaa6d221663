"""DuckDB reference queries for ``plans.feeds``, excluding the query that requires reading Avro."""

from duebook.plans.book_sql import TIERS, WITH_BOOK, day, trim_sql
from duebook.plans.quality_sql import OWED_MONTHS_CTE

LOAN_FIELDS = (
    "customer_id, first_name, last_name, loan_id, loan_category, nr_of_months, due_amount_in_usd, due_date, "
    "payment_date, payment_amount_in_usd"
)
SPEND_FIELDS = (
    "customer_id, first_name, last_name, spend_rate, available_money_rate, spend_money_in_usd, "
    "available_money_in_usd, month"
)


def csv_fields(table: str) -> str:
    """Return a subquery that parses each CSV line into the field list ``f``, handling quoted fields."""
    unquoted_field = f"""CASE WHEN regexp_full_match(x, '"([^"]|"")*"')
                        THEN {trim_sql('''replace(x[2:-2], '""', '"')''')} ELSE x END"""
    open_quote_pattern = r'[\s\v]*"(?:[^"]|"")*'
    raw_fields = rf"""regexp_extract_all(raw_line || ',', '({open_quote_pattern}"[\s\v]*|[^,]*),', 1)"""
    unclosed_quote_flags = f"""[regexp_full_match(array_to_string(p[i + 1:], ','), '{open_quote_pattern}')
                    FOR i IN range(len(p)) IF '"' IN p[i + 1]]"""
    return f"""(
        SELECT *, CASE WHEN list_contains({unclosed_quote_flags}, true) THEN []
                       ELSE [{unquoted_field} FOR x IN [{trim_sql("y")} FOR y IN p]] END AS f
        FROM (SELECT *, {raw_fields} AS p FROM {table}))"""


def integers(*positions: int) -> str:
    """Return a SQL predicate that checks whether the fields at ``positions`` are all integers."""
    return " AND ".join(
        f"regexp_full_match(f[{position}], '[+-]?[0-9]{{1,9}}')"
        for position in positions
    )


def dates(*positions: int) -> str:
    """Return a SQL predicate that checks whether the fields at ``positions`` are all valid dates."""
    return " AND ".join(
        f"{day(f'f[{position}]')} IS NOT NULL" for position in positions
    )


def _validated_lines_sql(
    table: str, count: int, has_ids: str, has_numbers: str, has_dates: str
) -> str:
    return f"""(
        SELECT *, CASE WHEN len(f) <> {count} THEN 'field_count' WHEN NOT ({has_ids}) THEN 'id'
                       WHEN NOT ({has_numbers}) THEN 'number' WHEN NOT ({has_dates}) THEN 'date' END AS reason
        FROM {csv_fields(table)} WHERE line_no <> 1 AND {trim_sql("raw_line")} <> '')"""


def _csv_lines_sql(table: str, fields: str) -> str:
    values = ", ".join(f"coalesce({name}::VARCHAR, '')" for name in fields.split(", "))
    return rf"""SELECT concat_ws(',', {values}) AS csv_line FROM {table}
                WHERE NOT regexp_matches(concat({values}), '[,"\r\n]')"""


JUDGED_LOAN_LINES = _validated_lines_sql(
    "loan_csv_lines", 10, "f[1] <> '' AND f[4] <> ''", integers(6, 7, 10), dates(8, 9)
)
JUDGED_SPEND_LINES = _validated_lines_sql(
    "spend_csv_lines", 8, "f[1] <> ''", integers(6, 7), dates(8)
)

CSV_REJECT_REPORT = f"""
SELECT feed, file_name, line_no, reason, raw_line
FROM (SELECT 'loans' AS feed, * FROM {JUDGED_LOAN_LINES} UNION ALL SELECT 'spend', * FROM {JUDGED_SPEND_LINES})
WHERE reason IS NOT NULL"""

INFER_CSV_SCHEMA = rf"""
WITH lines AS (
    SELECT 'loans' AS feed, * FROM {csv_fields("loan_csv_lines")}
    UNION ALL SELECT 'spend', * FROM {csv_fields("spend_csv_lines")}),
headers AS (
    SELECT feed, file_name, f AS header, unnest(f) AS column_name, generate_subscripts(f, 1)::INT AS column_no
    FROM lines WHERE line_no = 1),
cells AS (
    SELECT feed, file_name, column_no, column_name, CASE WHEN f <> header THEN nullif(f[column_no], '') END AS cell
    FROM headers JOIN lines USING (feed, file_name) WHERE len(f) = len(header))
SELECT feed, file_name, column_no, column_name,
       CASE WHEN count(cell) = 0 OR ends_with(column_name, '_id') THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS non_null
FROM cells GROUP BY feed, file_name, column_no, column_name"""

EXPORT_INSTALLMENTS_CSV = _csv_lines_sql("installments", LOAN_FIELDS)

EXPORT_ACCOUNT_MONTHS_CSV = _csv_lines_sql("account_months", SPEND_FIELDS)

EXPORT_INSTALLMENTS_AVRO = f"""
SELECT * FROM (SELECT {LOAN_FIELDS} FROM installments WHERE loan_category IN ('Personal', 'Auto', 'Student'))
WHERE COLUMNS(*) IS NOT NULL"""

EXPORT_ACCOUNT_MONTHS_AVRO = f"""
SELECT * FROM (
    SELECT {SPEND_FIELDS} FROM account_months WHERE spend_rate IN {TIERS} AND available_money_rate IN {TIERS})
WHERE COLUMNS(*) IS NOT NULL"""

EXPORT_DIMENSION_TEXT = rf"""
WITH customers AS (
    SELECT [coalesce({trim_sql("x")}, '') FOR x IN [customer_id, first_name, last_name]] AS f FROM borrowers)
SELECT 'customers' AS dimension, array_to_string(f, ', ') AS text_line
FROM customers WHERE NOT regexp_matches(array_to_string(f, ''), '[,\r\n]')
UNION ALL
SELECT 'dates', printf('01-%02d-%d', m, y) FROM range(2016, 2026) years(y), range(1, 13) months(m)"""

INSTALLMENT_SCHEDULE = f"""{WITH_BOOK}, {OWED_MONTHS_CTE}
SELECT loan_id, installment_no::INT AS installment_no, customer_id, loan_category, nr_of_months,
       make_date(year(due_month), month(due_month), least(due_day, day(last_day(due_month)))) AS due_date,
       due_amount_in_usd::BIGINT AS due_amount_in_usd
FROM owed WHERE due_day BETWEEN 1 AND 31 AND due_amount_in_usd IS NOT NULL"""

CUSTOMER_MONTH_PANEL = f"""{WITH_BOOK}
SELECT customer_id, month, statement_id IS NOT NULL AS observed, spend_rate, available_money_rate,
       spend AS spend_money_in_usd, balance AS available_money_in_usd
FROM (SELECT DISTINCT customer_id, month FROM borrowers, calendar)
LEFT JOIN kept_statements USING (customer_id, month)"""
