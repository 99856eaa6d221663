import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import decontamination, queries
from duebook.llm.alignment import align
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, prose, table


def benchmark(spark, items):
    return table(spark, {"item_id": pa.int64(), "text": pa.string()}, items)


def reference_alignment_score(item, passage) -> int:
    scores = {}
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores.get((i - 1, j - 1), 0) + (
                2 if item_word == passage_word else -1
            )
            gap = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) - 1
            scores[i, j] = max(0, diagonal, gap)
    return max(scores.values(), default=0)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=30)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage), needed=1) or (0, 0, 0)
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_flags_exact_and_fuzzy_matches_but_not_clean_documents(spark):
    words = re.findall(r"\w+", prose(1, 40))
    item = " ".join(words)
    prefix = "😀 " + prose(2, 30_000) + " "
    contaminated = [
        f"{prefix}{item} {prose(3)}",
        "!! | ".join(words).upper(),
        " ".join("changed" if i % 4 == 3 else word for i, word in enumerate(words)),
        " ".join(
            f"{word} added" if i % 5 == 0 else word
            for i, word in enumerate(words)
            if i % 9
        ),
        " ".join([*words[20:], *words[:20]]),
        f"{prose(4)} {' '.join(words[10:23])}",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        " ".join(reversed(words)),
        f"{prose(5)} {' '.join(words[:8])}",
        " ".join(words[8:16]),
    ]
    items = benchmark(
        spark,
        [(7, item), (7, item), (8, prose(9, 30)), (9, None), (10, "Word"), (None, "")],
    )
    results = collect_by_id(
        decontamination.judge(documents(spark, contaminated + clean), items)
    )
    matched_ids = [
        [leak.item_id for leak in results[doc_id].leaks] for doc_id in sorted(results)
    ]
    assert matched_ids == [[7]] * len(contaminated) + [[]] * len(clean)
    assert results[0].leaks == [(7, 80, 1.0, len(prefix), len(prefix + item))]
    for i in range(1, len(contaminated)):
        assert results[i].leaks[0].score == reference_alignment_score(
            words, re.findall(r"\w+", contaminated[i].lower())
        )


def test_detects_edited_item_present_in_a_third_of_documents(spark):
    words = prose(1, 30).split()
    edited = " ".join(words[:12] + words[15:])
    texts = [
        f"{prose(100 + i, 20)} {edited if i % 3 == 0 else ''}" for i in range(3000)
    ]
    docs = documents(
        spark, texts, ids=[None if i % 2 else i // 10 for i in range(3000)]
    )
    clean_df = decontamination.drop_contaminated_docs(
        docs, benchmark(spark, [(1, " ".join(words))])
    )
    assert sorted(row.text for row in clean_df.collect()) == sorted(
        text for i, text in enumerate(texts) if i % 3
    )


def test_document_containing_entire_benchmark_is_aligned_in_short_passages(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("duebook.workspace.shared_folder", lambda spark: str(tmp_path))
    items = [" ".join(re.findall(r"\w+", prose(i, 20))) for i in range(500)]
    text = "\n".join(items)
    [result] = decontamination.judge(
        documents(spark, [text]), benchmark(spark, list(enumerate(items)))
    ).collect()
    assert [
        (leak.item_id, text[leak.start : leak.end]) for leak in result.leaks
    ] == list(enumerate(items))
    [passages_path] = tmp_path.glob("seeded-passages-*")
    assert (
        max(
            len(passage.split())
            for passage in pq.read_table(passages_path)["text"].to_pylist()
        )
        < 250
    )


def test_item_with_only_common_words_keeps_rarest_seeds(spark):
    item = "to be or not to be"
    config = decontamination.MatchConfig(rarity_bits=1000)
    result_df = decontamination.judge(
        documents(spark, [f"so, {item}?", prose(1)]),
        benchmark(spark, [(1, item)]),
        config,
    )
    assert sorted(result_df.select("doc_id", "contaminated").collect()) == [
        (0, True),
        (1, False),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    assert (
        decontamination.drop_contaminated_docs(
            documents(spark, [prose(1), None]), benchmark(spark, [])
        ).count()
        == 2
    )


def test_sample_corpus_matches_ngram_overlap_baseline(spark, sample_book):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(8))))

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{sample_book}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    docs = pq.read_table(f"{sample_book}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"] for doc in docs if extract_ngrams(doc["text"]) & benchmark_ngrams
    }
    assert (
        expected
        and set(
            collect_by_id(
                queries.benchmark_leaks(spark, sample_book).filter("contaminated")
            )
        )
        == expected
    )
