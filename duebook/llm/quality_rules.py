"""Quality rules using only Spark expressions: repetition counts and a likelihood ratio of hashed n-grams.

The ratio is the importance weight of Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023), divided by the number of n-grams and compared with a fixed threshold instead of being resampled.
"""

import math
import re
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.corpus import (
    constant_array,
    doc_id,
    let,
    total,
    row_struct,
    whole_text,
)
from duebook.operators.relational import with_columns_once

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
# If the whole corpus resembles the trusted subset, scores cluster around zero; the margin keeps such documents.
THRESHOLD = -0.2

_WORD_PATTERN = r"\S+"
# Java matches an explicit character class with one table lookup, which is faster than a union of named classes.
_TOKEN_PATTERN = f"[^{re.escape(string.whitespace + string.punctuation)}]+|[{re.escape(string.punctuation)}]+"
# Weights are integer thousandths of a nat, so their sum does not depend on summation order.
_UNITS_PER_NAT = 1000
_PSEUDO_COUNT = 10


def fit_weights(
    docs: DataFrame, trusted: DataFrame, buckets: int = 2**15, max_trusted: int = 50_000
) -> list[int]:
    """Compute the log ratio of each hash bucket's frequency in trusted documents to its frequency in ``docs``.

    ``trusted`` lists ids in ``doc_id``, of which the ``max_trusted`` with the lowest hash are used. The raw
    counts cover every document. Both sides are smoothed with a pseudo-count of ten at the trusted side's scale,
    so sparse buckets get weights near zero. Without trusted documents, every weight is zero.
    """
    trusted_ids = (
        trusted.select(doc_id())
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    labeled = docs.select(doc_id(), whole_text()).join(
        F.broadcast(trusted_ids.withColumn("trusted", F.lit(True))), "doc_id", "left"
    )
    features = labeled.select(
        "trusted",
        F.explode_outer(_ngram_buckets(F.col("text"), buckets)).alias("bucket"),
    )
    counts = features.groupBy("bucket").agg(
        F.count("*").alias("raw"), F.count("trusted").alias("target")
    )
    counts = counts.dropna().collect()
    scale = sum(row.target for row in counts) / max(sum(row.raw for row in counts), 1)
    weights = [0] * buckets
    for bucket, raw, target in counts:
        weights[bucket] = round(
            _UNITS_PER_NAT
            * math.log((target + _PSEUDO_COUNT) / (raw * scale + _PSEUDO_COUNT))
        )
    return weights


def judge(
    docs: DataFrame, weights: Sequence[int], threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and verdict. Rows are evaluated independently, without a shuffle.

    ``n_words`` and ``word_chars`` count words (split on ASCII whitespace) and their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by a repeated 8-gram. ``base_failed`` flags texts that are too short or
    too repetitive; the others are ``kept`` if ``log_ratio``, in nats per n-gram, reaches the threshold.
    A null or empty text has all-zero metrics and is not kept. Ids may be null or duplicated.
    """
    return _evaluate_quality(docs.select(doc_id(), whole_text()), weights, threshold)


def filter_by_quality(
    docs: DataFrame, weights: Sequence[int], threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that pass the quality rules in ``judge``, with all their columns."""
    return (
        _evaluate_quality(docs.select(row_struct(), whole_text()), weights, threshold)
        .filter("kept")
        .select("row.*")
    )


def _evaluate_quality(
    texts: DataFrame, weights: Sequence[int], threshold: float
) -> DataFrame:
    text, words = F.col("text"), F.col("words")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.octet_length(text)
        - F.octet_length(F.regexp_replace(text, "[#*$%&|<>]+", "")),
        "n_dup_lines": let(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
            _count_duplicates,
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    metrics = texts.withColumn(
        "words", F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    )
    metrics = metrics.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    rule_inputs = {name: F.col(name) for name in ("n_words", "n_repeat_words")}
    metrics = with_columns_once(
        metrics.drop("words"), **rule_inputs, log_ratio=_log_ratio(text, weights)
    )
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    passed = ~failed & (F.col("log_ratio") >= threshold)
    return metrics.select(
        texts.columns[0],
        *counts,
        failed.alias("base_failed"),
        passed.alias("kept"),
        "log_ratio",
    )


def _ngram_buckets(text: Column, num_buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram. Case is preserved and runs of punctuation are tokens."""

    def to_buckets(hashes: Column) -> Column:
        unigrams = F.transform(
            hashes, lambda token_hash: F.pmod(token_hash, num_buckets)
        )
        next_hashes = F.slice(hashes, 2, F.size(hashes))
        bigrams = F.transform(
            next_hashes,
            lambda next_hash, i: F.pmod(
                F.hash(F.get(hashes, i), next_hash), num_buckets
            ),
        )
        return F.concat(unigrams, bigrams)

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
    return let(F.transform(tokens, lambda token: F.hash(token)), to_buckets)


def _log_ratio(text: Column, weights: Sequence[int]) -> Column:
    weight_lookup = constant_array(weights, "bigint")

    def mean_weight(buckets: Column) -> Column:
        weight_sum = F.aggregate(
            buckets,
            F.lit(0).cast("long"),
            lambda acc, bucket: acc + weight_lookup[bucket],
        )
        return weight_sum / F.greatest(F.size(buckets), F.lit(1)) / _UNITS_PER_NAT

    return let(_ngram_buckets(text, len(weights)), mean_weight)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated window. Candidates are found by hash and verified on their words."""

    def to_window(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**31 - 1).cast("int")
        window = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(WINDOW_WORDS))
        )
        return F.struct(window.alias("words"), start.alias("start"))

    def count_covered(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)
                ),
            )
        )

    def count_repeated(hashes: Column) -> Column:
        # Pack 32 hash bits and the start index into one long, because longs sort much faster than structs.
        packed = F.transform(
            hashes, lambda value, start: F.shiftleft(value, 32).bitwiseOR(start)
        )
        candidates = _items_with_duplicate_keys(
            packed, lambda value: F.shiftright(value, 32)
        )
        repeated = _items_with_duplicate_keys(
            F.transform(candidates, to_window), lambda window: window["words"]
        )
        return F.when(
            _count_duplicates(hashes) > 0,
            let(F.sort_array(repeated["start"]), count_covered),
        )

    return F.coalesce(
        F.when(
            F.size(words) > WINDOW_WORDS, let(_window_hashes(words), count_repeated)
        ),
        F.lit(0),
    )


def _window_hashes(words: Column) -> Column:
    """Hash every second word of each window, which is enough to distinguish nearly all windows."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    offsets = range(0, WINDOW_WORDS, 2)
    return F.transform(
        starts,
        lambda start: F.xxhash64(*(F.get(words, start + offset) for offset in offsets)),
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. The key must be the leading part of their sort order."""

    def filter_sorted(ordered: Column) -> Column:
        def has_duplicate_key(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(ordered, i - 1))) | (
                key(item) == key(F.get(ordered, i + 1))
            )

        return F.filter(ordered, has_duplicate_key)

    return let(F.sort_array(items), filter_sorted)
