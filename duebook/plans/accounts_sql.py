"""DuckDB reference queries for ``plans.accounts``, excluding approximate results."""

from duebook.plans.book_sql import TIERS, WITH_BOOK


def _tier_sql(amount_col: str) -> str:
    return (
        f"CASE WHEN {amount_col} BETWEEN 10 AND 500 THEN 'Low' WHEN {amount_col} BETWEEN 501 AND 2000 THEN 'Medium' "
        f"WHEN {amount_col} BETWEEN 2001 AND 10000 THEN 'High' END"
    )


_TRANSITION_CTES = f"""
tiers AS (
    SELECT customer_id, month, measure, tier
    FROM kept_statements UNPIVOT (tier FOR measure IN (spend_rate, available_money_rate)) WHERE tier IN {TIERS}),
moves AS (
    SELECT measure, a.tier AS from_tier, b.tier AS to_tier, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY measure, a.tier) AS share
    FROM tiers a JOIN tiers b USING (customer_id, measure)
    WHERE date_diff('month', a.month, b.month) = 1 GROUP BY measure, a.tier, b.tier)"""

AMOUNT_TIERS = f"""
SELECT statement_id, customer_id, {_tier_sql("spend_money_in_usd")} AS spend_tier,
       {_tier_sql("available_money_in_usd")} AS available_tier,
       coalesce(spend_tier = spend_rate, false) AS spend_agrees,
       coalesce(available_tier = available_money_rate, false) AS available_agrees
FROM account_months"""

TIER_TRANSITIONS = f"{WITH_BOOK}, {_TRANSITION_CTES} SELECT * FROM moves"

TIER_MIX_PROJECTION = f"""{WITH_BOOK}, {_TRANSITION_CTES},
names AS (SELECT * FROM (VALUES ('Low'), ('Medium'), ('High')) t(tier)),
last_tiers AS (SELECT measure, arg_max(tier, month) AS tier FROM tiers GROUP BY measure, customer_id),
mix AS (SELECT measure, n.tier, avg((l.tier = n.tier)::INT) AS share FROM last_tiers l, names n GROUP BY ALL),
chances AS (
    SELECT a.measure, a.tier, b.tier AS next_tier,
           CASE WHEN EXISTS (FROM moves o WHERE o.measure = a.measure AND o.from_tier = a.tier)
                THEN coalesce(m.share, 0) ELSE (a.tier = b.tier)::INT END AS chance
    FROM mix a CROSS JOIN names b
    LEFT JOIN moves m ON m.measure = a.measure AND m.from_tier = a.tier AND m.to_tier = b.tier),
projected AS (
    SELECT measure, 0 AS months_ahead, tier, share FROM mix
    UNION ALL
    SELECT measure, months_ahead + 1, next_tier, sum(share * chance)
    FROM projected JOIN chances USING (measure, tier) WHERE months_ahead < 60 GROUP BY ALL)
SELECT * FROM projected"""

TIER_SPELLS = f"""{WITH_BOOK},
runs AS (
    SELECT *, month - to_months(row_number() OVER (
                  PARTITION BY customer_id, spend_rate, available_money_rate ORDER BY month)::INT) AS run,
           max(month) OVER (PARTITION BY customer_id) AS last_month
    FROM kept_statements)
SELECT customer_id, min(month) AS valid_from, (max(month) + INTERVAL 1 MONTH)::DATE AS valid_to, spend_rate,
       available_money_rate, count(*)::INT AS month_count, bool_or(month = last_month) AS is_latest
FROM runs GROUP BY customer_id, spend_rate, available_money_rate, run"""

ACCOUNT_MONTH_GAPS = f"""{WITH_BOOK}
SELECT customer_id, (a.month + INTERVAL 1 MONTH)::DATE AS first_missing,
       (min(b.month) - INTERVAL 1 MONTH)::DATE AS last_missing,
       (date_diff('month', a.month, min(b.month)) - 1)::INT AS months_missing
FROM kept_statements a JOIN kept_statements b USING (customer_id)
WHERE b.month > a.month GROUP BY customer_id, a.month HAVING months_missing > 0"""

SPEND_SPIKES = f"""{WITH_BOOK}
SELECT customer_id, s.month, s.spend AS spend_money_in_usd, count(h.spend)::INT AS history_months,
       avg(h.spend) AS usual_spend
FROM kept_statements s JOIN kept_statements h USING (customer_id)
WHERE date_diff('month', h.month, s.month) BETWEEN 1 AND 12 GROUP BY ALL
HAVING history_months >= 6 AND usual_spend > 0 AND s.spend * history_months > 3 * sum(h.spend)"""
