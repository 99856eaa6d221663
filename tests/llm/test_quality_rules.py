import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from duebook.llm import quality_rules, queries
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, prose

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


def test_counts_match_brute_force(spark):
    text_at_threshold = f"{make_numbered_words(0, 15)} {make_numbered_words(100, 70)} {make_numbered_words(0, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *("x " * count for count in (7, 8, 9, 500)),
        make_numbered_words(0, 19),
        make_numbered_words(0, 20),
        text_at_threshold,
        text_at_threshold.replace("w100 ", ""),
        "a\n\n\na\n \n \na\r\n<b> & #*$%|\n<b> & #*$%|",
        prose(1, 60_000) + " " + prose(1, 300),
    ]
    rows_by_id = collect_by_id(quality_rules.judge(documents(spark, texts), [0]))
    for doc_id, counts in enumerate(map(plain_counts, texts)):
        assert rows_by_id[doc_id][1:8] == (*counts, not counts[-1])


def test_log_ratio_matches_mean_multinomial_log_ratio(spark):
    texts = ["a b a b c", "a b !! !! c", "c c"]

    def extract_ngrams(text):
        tokens = text.split()
        return [
            tuple(tokens[i : i + n]) for n in (1, 2) for i in range(len(tokens) - n + 1)
        ]

    target_counts = Counter(extract_ngrams(texts[0]))
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    scale = target_counts.total() / raw_counts.total()
    docs_df = documents(spark, texts)
    rows_by_id = collect_by_id(
        quality_rules.judge(
            docs_df, quality_rules.fit_weights(docs_df, docs_df.filter("doc_id = 0"))
        )
    )
    for doc_id, text in enumerate(texts):
        log_ratios = [
            math.log((target_counts[ngram] + 10) / (raw_counts[ngram] * scale + 10))
            for ngram in extract_ngrams(text)
        ]
        assert rows_by_id[doc_id].log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-3
        )


def test_filter_rejects_junk_passing_base_rules_and_keeps_unseen_prose(spark):
    # Generate synthetic junk by inserting symbols into ordinary prose.
    junk_texts = [
        prose(100 + i).replace(" ", separator)
        for i, separator in enumerate([" | ", "!! ", "$$$ "] * 3)
    ]
    docs_df = documents(spark, [*map(prose, range(60)), *junk_texts])
    weights = quality_rules.fit_weights(docs_df, docs_df.filter("doc_id < 30"))
    assert sorted(
        collect_by_id(quality_rules.filter_by_quality(docs_df, weights))
    ) == list(range(60))


def test_weights_are_zero_without_trusted_documents(spark):
    docs_df = documents(spark, [prose(1), "short"])
    assert not any(quality_rules.fit_weights(docs_df, docs_df.limit(0)))


def test_sample_corpus_verdicts_match_reference_without_python_udfs_or_shuffle(
    spark, sample_book
):
    result_df = queries.quality_verdicts(spark, sample_book)
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows_by_id = collect_by_id(result_df)
    for doc in pq.read_table(f"{sample_book}/documents.parquet").to_pylist():
        assert rows_by_id[doc["doc_id"]][1:7] == plain_counts(doc["text"])
    labels = pq.read_table(f"{sample_book}/labels.parquet").to_pylist()
    label_matches = [
        rows_by_id[row["doc_id"]].kept == row["quality"]
        for row in labels
        if not rows_by_id[row["doc_id"]].base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
