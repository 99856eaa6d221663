"""DuckDB SQL that states a query's result independently, for the tests to compare with."""

from duebook.llm.url_filter import UNWANTED_WORDS

URL_VERDICTS = rf"""
WITH located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_replace(regexp_replace(host, '^.*@', ''), '\.?(:\d*)?$', '') AS domain,
        nullif(regexp_extract(domain,
            '(?:^|\.)((?:[^.]*[^a-z.])?(?:{"|".join(UNWANTED_WORDS)})(?:[^a-z].*)?)$', 1), '') AS listed_as
    FROM pages
), rules(rule_host, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
)
SELECT page_id, host, path, rule_host || prefix AS rule,
    coalesce(verdict, if(listed_as IS NULL, 'allow', 'block')) AS verdict, listed_as
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
