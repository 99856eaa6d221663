"""End-to-end pipeline tests, plus tests of each query and stage on edge-case and empty tables."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from duebook.llm import pieces, queries, simhash, suffix_dedup
from duebook.llm.piece_lattice import load_vocabulary
from duebook.session import run_concurrently
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose

QUERIES = [
    queries.piece_ids,
    queries.benchmark_leaks,
    queries.repeated_passages,
    queries.secret_spans,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.document_licenses,
    queries.url_verdicts,
    queries.quality_scores,
]
CONFLICTING_COLUMNS = "row key ordinal spans kept words score label ids host path rule verdict fingerprint copy owner a.b".split()
BENCHMARK_ITEM = prose(99, 30)
# The password is a dummy test value.
TEXT_WITH_SECRET = f"{prose(3)} password = hunter2hunter2 {prose(4)}"


def write_corpus(corpus_dir, ids, texts, extra_columns=()) -> str:
    ids = pa.array(ids, pa.int64())
    texts = pa.array(texts, pa.string())
    nulls = pa.nulls(len(ids), pa.string())
    labels = pa.array(([1, 0, None] * len(ids))[: len(ids)], pa.int32())
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": nulls,
            "source": nulls,
            "n_chars": ids,
        },
        "labels": {"doc_id": ids, "quality": labels, "toxic": labels},
        "pages": {"page_id": ids, "url": texts, "html": nulls},
        "benchmark": {
            "item_id": ids[:2],
            "text": pa.array([BENCHMARK_ITEM, None])[: len(ids)],
        },
    }
    for name, columns in tables.items():
        filler = pa.array(["extra"] * len(next(iter(columns.values()))), pa.string())
        pq.write_table(
            pa.table(columns | dict.fromkeys(extra_columns, filler)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1),
        prose(1),
        prose(2, 40_000),
        TEXT_WITH_SECRET,
        prose(5),
    ]
    ids = [None, *range(6), -7, -7, 2**40, None, None]
    return write_corpus(
        tmp_path_factory.mktemp("awkward"), ids, texts, CONFLICTING_COLUMNS
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [])


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_for_edge_case_and_empty_tables(
    spark, awkward, empty, query
):
    result, empty_result = run_concurrently(
        spark,
        lambda: query(spark, awkward).toArrow(),
        lambda: query(spark, empty).toArrow(),
    )
    ids = pq.read_table(f"{awkward}/documents.parquet")["doc_id"].to_pylist()
    assert Counter(result[0].to_pylist()) == Counter(ids)
    assert (empty_result.schema, empty_result.num_rows) == (result.schema, 0)


@pytest.mark.parametrize("at, kept", list(enumerate([5, 9, 12, 12])))
def test_filter_stage_preserves_columns_of_edge_case_rows(spark, awkward, at, kept):
    docs = spark.read.parquet(f"{awkward}/documents.parquet")
    result_df = corpus_pipeline.STAGES[at][1](spark, docs, awkward)
    assert result_df.dtypes == docs.dtypes
    assert [row[5:] for row in result_df.collect()] == [
        ("extra",) * len(CONFLICTING_COLUMNS)
    ] * kept


def test_pipeline_applies_all_stages(spark, tmp_path):
    original = prose(1, 2000)
    dropped = [
        None,
        "too short",
        "again and " * 50,
        original,
        f"{original} more",
        f"{prose(2)} {BENCHMARK_ITEM}",
    ]
    corpus_dir = write_corpus(
        tmp_path, range(9), [original, TEXT_WITH_SECRET, prose(6), *dropped]
    )
    result_df = corpus_pipeline.run(spark, corpus_dir)
    decoded_df = result_df.select(
        "doc_id",
        pieces.decode(F.col("ids"), load_vocabulary()).alias("text"),
        "round_trip",
    )
    redacted = TEXT_WITH_SECRET.replace("hunter2hunter2", "[REDACTED]")
    assert sorted(decoded_df.collect()) == [
        (0, original, True),
        (1, redacted, True),
        (2, prose(6), True),
    ]


def test_empty_corpus_produces_no_tokens(spark, empty):
    assert corpus_pipeline.run(spark, empty).isEmpty()


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    docs = documents(spark, [prose(i % 3) for i in range(6)]).coalesce(2)
    flaky_df = docs.mapInArrow(fail_first_attempt, docs.schema)
    assert sorted(
        simhash.deduplicate_documents(flaky_df).select("doc_id").collect()
    ) == [(0,), (1,), (2,)]
    assert [
        bool(row.kept)
        for row in sorted(suffix_dedup.remove_duplicate_substrings(flaky_df).collect())
    ] == [True] * 3 + [False] * 3
