"""URL filtering with native Spark expressions: allow/block rules apply first, then a blocklist.

Each rule and blocklist entry is encoded as a lookup key, such as ``block example.org/es/`` or ``list casino.net``.
Each page is expanded into its candidate keys, and a Bloom filter cascade built over the candidate keys of all
pages tests them for membership.
"""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.bloom_cascade import build_cascade, is_listed
from duebook.llm.corpus import constant_array, let
from duebook.operators.relational import lookup_join, matching, with_columns_once
from duebook.workspace import materialize

# Domain name keywords that indicate adult, gambling, pill-selling, advertising and abusive sites.
UNWANTED_WORDS = (
    """adult porn xxx escort casino bet bets betting poker slots pills viagra
    ads adserver tracker spam phishing malware warez""".split()
)

# DNS limit on labels per domain name, so no listed domain can have more.
_MAX_LABELS = 127
_VERDICTS = ("allow", "block")
_LIST = "list"


def judge(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: DataFrame,
    max_cascade_keys: int = 1_000_000,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and ``listed_as``.

    ``rules`` has a host and path prefix, such as ``example.org/es/``, in ``rule``, and ``allow`` or ``block`` in
    ``verdict``. Rules also apply to subdomains. The longest match wins, and ``block`` wins ties. A page with no
    matching rule is blocked if the ``key`` column of ``blocklist`` contains its lower-case domain, a parent
    domain, or its domain and exact path; ``listed_as`` is the longest matching blocklist entry.

    Matching is exact and does not join or shuffle the pages. Above ``max_cascade_keys`` rules and entries the query
    plan would be too large, so a join is used instead, with the same result. A URL that is null or lacks ``://``
    gets an empty host and path and is allowed. Rows are evaluated regardless of their ids. Null, empty and
    duplicate rules and entries are ignored, as are unknown verdicts. If none remain, every page is allowed.
    """
    rules = rules.filter(F.col("verdict").isin(*_VERDICTS) & (F.col("rule") != ""))
    entries = blocklist.filter(F.col("key") != "").select(
        _lookup_key(F.lit(_LIST), F.col("key"))
    )
    listed = rules.select(
        _lookup_key(F.col("verdict"), F.col("rule")).alias("key")
    ).union(entries)
    keys = F.concat(_rule_keys(rules), _blocklist_keys())
    matched = _with_hits(
        _parse_urls(pages),
        keys,
        materialize(listed.distinct(), "url-keys"),
        max_cascade_keys,
    )
    matched = matched.withColumns(
        {"decisive": _longest_hit(*_VERDICTS), "listed_as": _longest_hit(_LIST)["rule"]}
    )
    blocklist_verdict = F.when(F.col("listed_as").isNull(), "allow").otherwise("block")
    verdict = F.coalesce("decisive.kind", blocklist_verdict).alias("verdict")
    return matched.select(
        "page_id", "host", "path", "decisive.rule", verdict, "listed_as"
    )


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Convert a rule-to-verdict mapping into the rules DataFrame that ``judge`` expects."""
    rules = [{"rule": rule, "verdict": verdict} for rule, verdict in verdicts.items()]
    rows = constant_array(rules, "struct<rule: string, verdict: string>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(rows))


def find_flagged_domains(
    pages: DataFrame, keywords: Sequence[str] = tuple(UNWANTED_WORDS)
) -> DataFrame:
    """Build a seed blocklist of the domains in ``pages`` whose first label has one of ``keywords`` as a whole word."""
    domains = (
        _parse_urls(pages)
        .select("host")
        .distinct()
        .select(F.explode(let(_normalized_domain(), _domain_and_parents)).alias("key"))
    )
    label_words = F.split(F.substring_index("key", ".", 1), "[^a-z]+")
    return domains.filter(
        F.arrays_overlap(label_words, F.lit(list(keywords)))
    ).distinct()


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return with_columns_once(pages.select("page_id", "url"), host=host, path=path).drop(
        "url"
    )


def _normalized_domain() -> Column:
    """Strip user info, port and trailing dot from the host so they cannot be used to bypass the blocklist."""
    return F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")


def _domain_suffix(domain: Column, n_labels: Column) -> Column:
    return F.call_function("substring_index", domain, F.lit("."), -n_labels)


def _domain_and_parents(domain: Column) -> Column:
    depth = F.least(F.size(F.split(domain, r"\.")), F.lit(_MAX_LABELS))
    return F.transform(
        F.sequence(F.lit(1), depth), lambda n_labels: _domain_suffix(domain, n_labels)
    )


def _lookup_key(kind: Column, *parts: Column) -> Column:
    return F.concat(kind, F.lit(" "), *parts)


def _blocklist_keys() -> Column:
    """Build a page's candidate blocklist keys: its domain, each parent domain, and its domain plus path."""
    entries = let(
        _normalized_domain(),
        lambda domain: F.array_append(
            _domain_and_parents(domain), F.concat(domain, "path")
        ),
    )
    return F.transform(entries, lambda entry: _lookup_key(F.lit(_LIST), entry))


def _rule_keys(rules: DataFrame) -> Column:
    """Build a page's candidate rule keys, one per distinct rule shape (verdict, host label count, path length).

    The number of shapes is bounded by the longest host and path among the rules, regardless of the rule count.
    """
    host = F.substring_index("rule", "/", 1)
    n_labels = F.size(F.split(host, r"\."))
    path_length = F.length("rule") - F.length(host)
    shapes = sorted(
        rules.select("verdict", n_labels.alias("labels"), path_length.alias("chars"))
        .distinct()
        .collect()
    )

    def build_key(shape: Column) -> Column:
        return _lookup_key(
            shape["verdict"],
            _domain_suffix(F.col("host"), shape["labels"]),
            F.left("path", shape["chars"]),
        )

    shape_type = "struct<verdict: string, labels: int, chars: int>"
    return F.transform(
        constant_array([shape.asDict() for shape in shapes], shape_type), build_key
    )


def _with_hits(
    parsed_pages: DataFrame, keys: Column, listed: DataFrame, max_cascade_keys: int
) -> DataFrame:
    """Add a ``hits`` column with each page's candidate ``keys`` that appear in ``listed``."""
    candidates = parsed_pages.select("host", "path", F.explode(keys).alias("key"))
    if listed.count() <= max_cascade_keys:
        cascade = build_cascade(listed, candidates.select("key"))
        return with_columns_once(
            parsed_pages, hits=F.filter(keys, lambda key: is_listed(key, cascade))
        )
    hits = (
        matching(candidates, listed, ["key"])
        .groupBy("host", "path")
        .agg(F.collect_set("key").alias("hits"))
    )
    return lookup_join(parsed_pages, hits, ["host", "path"])


def _longest_hit(*kinds: str) -> Column:
    """Return the ``kind`` and ``rule`` of the longest hit of the given kinds, or null if there is none."""

    def parse_key(key: Column) -> Column:
        kind, rule = (F.get(F.split(key, " ", 2), index) for index in (0, 1))
        return F.struct(
            F.length(rule).alias("chars"), kind.alias("kind"), rule.alias("rule")
        )

    return F.array_max(
        F.filter(F.transform("hits", parse_key), lambda hit: hit["kind"].isin(*kinds))
    )
