import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import queries
from duebook.llm.suffix_dedup import remove_duplicate_substrings
from duebook.llm.suffix_sort import common_prefix_lengths, multikey_quicksort
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, prose


def brute_force_dedup(texts, length=100):
    """Yield each text's duplicate spans and remaining bytes, using a set of all previously seen byte windows."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, texts, length=100, **dedup_options):
    rows_by_id = collect_by_id(
        remove_duplicate_substrings(
            documents(spark, texts).repartition(3), length, **dedup_options
        )
    )
    for doc_id, expected in enumerate(brute_force_dedup(texts, length)):
        assert (rows_by_id[doc_id].spans, rows_by_id[doc_id].kept) == expected, doc_id


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=16).map(
            lambda row: bytes(row).rjust(16, b"\0")
        )
    )
)
def test_multikey_quicksort_orders_rows(rows):
    matrix = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 16)
    assert [rows[i] for i in multikey_quicksort(matrix)] == sorted(rows)


def test_common_prefix_lengths():
    assert common_prefix_lengths(
        np.frombuffer(b"abcabcabdxbd", np.uint8).reshape(4, 3)
    ).tolist() == [0, 3, 2, 0]


def test_duplicate_must_span_full_window_within_one_document(spark):
    shared_text = prose(1).encode("ascii", "ignore").decode()
    texts = [
        shared_text[:300],
        f"<{shared_text[:99]}>",
        f"[{shared_text[:100]}]",
        shared_text[100:160],
        shared_text[160:220],
    ]
    rows_by_id = collect_by_id(remove_duplicate_substrings(documents(spark, texts)))
    assert [rows_by_id[doc_id].spans for doc_id in range(5)] == [
        [],
        [],
        [(1, 101)],
        [],
        [],
    ]
    assert rows_by_id[2].kept == b"[]"


def test_edge_case_periodic_and_long_texts_match_brute_force(spark):
    long_text = prose(2, 30_000)
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "a" * 5000,
            "\0" * 300,
            "ab " * 900,
            long_text,
            long_text[50_000:90_000] + "x",
        ],
    )


@pytest.mark.parametrize(
    "length, max_ranges", [(100, 1000), (24, 1000), (45, 8), (100, 1)]
)
def test_detects_duplicates_across_bucket_boundaries(spark, length, max_ranges):
    rng, passage = random.Random(3), prose(3, 14)
    affixes = ["".join(rng.choices("ab", k=12)) * 3 for _ in range(25)]
    texts = [rng.choice(affixes) + passage + rng.choice(affixes) for _ in range(200)]
    assert_matches_brute_force(
        spark,
        texts,
        length,
        bucket_suffixes=2048 if length == 24 else 96,
        max_ranges=max_ranges,
    )


def test_corpus_is_scanned_three_times_with_many_buckets_per_range(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    texts = [f"{prose(i, 100)} {prose(1000 + i % 7, 40)}" for i in range(150)]
    docs_df = documents(spark, texts).coalesce(2)
    rows_by_id = collect_by_id(
        remove_duplicate_substrings(
            docs_df.mapInArrow(count_rows, docs_df.schema),
            bucket_suffixes=64,
            max_ranges=3,
        )
    )
    assert [
        (rows_by_id[doc_id].spans, rows_by_id[doc_id].kept)
        for doc_id in sorted(rows_by_id)
    ] == list(brute_force_dedup(texts))
    assert rows_read.value == 3 * len(texts)


def test_null_ids_sort_last_and_identical_rows_do_not_deduplicate_each_other(spark):
    text = prose(4)
    rows = remove_duplicate_substrings(
        documents(spark, [text] * 4, ids=[None, -5, -5, 9])
    ).collect()
    expected = [("-5", text.encode())] * 2 + [("9", b""), ("None", b"")]
    assert sorted((str(row.doc_id), row.kept) for row in rows) == expected


def test_sample_corpus_matches_brute_force(spark, sample_book):
    docs = (
        pq.read_table(f"{sample_book}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    rows_by_id = collect_by_id(queries.repeated_passages(spark, sample_book))
    for doc_id, text, (spans, remaining_bytes) in zip(
        docs["doc_id"], docs["text"], brute_force_dedup(docs["text"])
    ):
        size = len(text.encode())
        assert rows_by_id[doc_id][1:5] == (
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
