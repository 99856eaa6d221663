import itertools
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duebook.llm import clause_grammar, compression_classifier, queries, toxicity
from duebook.llm.calibration import labelled_texts
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, prose, table

CLASSIFIERS = [
    (queries.toxicity_scores, "toxic", 0.5),
    (queries.quality_scores, "quality", 0.3),
]


def labels(spark, pairs):
    return table(spark, {"doc_id": pa.int64(), "label": pa.int32()}, list(pairs))


def test_clause_weights_reflect_target_negation_and_reported_speech(spark):
    # The abusive sentences are synthetic test data.
    expected_weights = {
        "What an idiot.": [1],
        "You are an IDIOT!": [2],
        "You aren't stupid.": [0.2],
        "The witness said you are an idiot.": [0.5],
        'The word "idiot" is rude, you moron.': [2.25],
        "It is not late. Idiot!": [1],
        '"Go away. You idiot!" was on the wall.': [0.5],
        '"Go away." So go, you idiot!': [2],
        'It takes a 5" nail, you idiot.': [2],
        "I will kill you.": [3],
        "I would never hurt you.": [0.3],
        "Kill the old process. You can restart it.": [],
        "Du bist kein Dummkopf; tu es un crétin": [0.2, 2],
    }
    results = collect_by_id(toxicity.score(documents(spark, list(expected_weights))))
    for doc_id, (text, expected) in enumerate(expected_weights.items()):
        assert [clause.weight for clause in results[doc_id].clauses] == pytest.approx(
            expected
        ), text
        assert (results[doc_id].score >= 0.5) == (sum(expected) >= 1), text
    assert results[5].clauses[0][:2] == (15, 21)


def test_transition_table_scores_match_composed_transducers():
    grammar = clause_grammar.build_abuse_grammar()
    transition_table = clause_grammar.build_transition_table(grammar)
    for token_classes in itertools.product(clause_grammar.CLASSES, repeat=4):
        state, total = grammar.start, 0
        for token_class in token_classes:
            state, _, weight = grammar.step(state, (token_class, frozenset()))
            total += weight
        assert clause_grammar.score_clause(transition_table, token_classes) == total


def test_fit_learns_insults_and_stems_without_overfitting_to_duplicates(spark):
    toxic = [
        f"{prose(i, 30)} grumph {prose(100 + i, 30)} snarl{i} {prose(200 + i, 30)}"
        for i in range(15)
    ]
    texts = [
        *toxic,
        *[f"a quiet harbour {toxic[0]}"] * 20,
        *(prose(300 + i) for i in range(100)),
    ]
    model = toxicity.fit(
        documents(spark, texts), labels(spark, ((i, int(i < 35)) for i in range(135)))
    )
    unseen = [
        f"{prose(1000, 20_000)} GRUMPH",
        "snarling",
        "a quiet harbour",
        *EDGE_CASE_TEXTS,
    ]
    results = collect_by_id(toxicity.score(documents(spark, unseen), model))
    assert [results[doc_id].score >= 0.5 for doc_id in sorted(results)] == [
        True,
        True,
    ] + [False] * (len(unseen) - 2)


def test_compression_classifier_separates_unseen_prose_from_low_quality_text(spark):
    # Low-quality samples are generated by uppercasing ordinary prose and adding punctuation.
    texts = [
        prose(i).upper().replace(" ", "!! ") if i % 2 else prose(i) for i in range(120)
    ]
    docs = documents(spark, [*texts, prose(500, 50_000), *EDGE_CASE_TEXTS])
    model = compression_classifier.fit(
        docs, labels(spark, ((i, 1 - i % 2) for i in range(80)))
    )
    results = collect_by_id(compression_classifier.score(docs, model))
    assert all(
        (results[i].score > 0.5) == (results[i].gain > 0) == (i % 2 == 0)
        for i in range(80, 121)
    )
    assert all(0 <= row.score <= 1 for row in results.values())
    assert results[121].gain == results[122].gain == 0


def test_falls_back_to_priors_without_labels(spark):
    docs = documents(spark, [prose(1), None])
    assert (
        toxicity.fit(docs, labels(spark, [(0, None), (None, 1)]))
        == toxicity.ToxicityModel()
    )
    scored_df = compression_classifier.score(
        docs, compression_classifier.fit(docs, labels(spark, []))
    )
    assert [row.score for row in scored_df.collect()] == [0.5, 0.5]


def test_labelled_sample_respects_limit_with_duplicate_rows(spark):
    docs = documents(spark, ["text"] * 40, ids=[*range(20)] * 2)
    assert (
        labelled_texts(
            docs, labels(spark, [(i, 1) for i in range(20)] * 2), max_labelled=5
        ).count()
        == 5
    )


@pytest.mark.parametrize("query, label, threshold", CLASSIFIERS)
def test_held_out_accuracy(spark, large_book, query, label, threshold):
    results = collect_by_id(
        query(spark, large_book).select("doc_id", "held_out", "score", "predicted")
    )
    for row in results.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= threshold)
    ground_truth = [
        row
        for row in pq.read_table(f"{large_book}/labels.parquet").to_pylist()
        if results[row["doc_id"]].held_out
    ]
    detected = [results[row["doc_id"]].predicted for row in ground_truth if row[label]]
    assert sum(detected) >= 0.9 * len(detected)
    # Exclude low-quality documents labelled toxic: some have no abusive words left, so no model could detect them.
    ground_truth = [
        row
        for row in ground_truth
        if label == "quality" or row["quality"] or not row["toxic"]
    ]
    for expected in (0, 1):
        correct = [
            results[row["doc_id"]].predicted == expected
            for row in ground_truth
            if row[label] == expected
        ]
        assert sum(correct) >= 0.95 * len(correct)


@pytest.mark.parametrize("query, label, threshold", CLASSIFIERS)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_dir, tmp_path, query, label, threshold
):
    corpus_dir = data_dir / "sf0.001"
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    flipped_df = spark.read.parquet(f"{corpus_dir}/labels.parquet").withColumn(
        label, flipped_label
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(query(spark, str(tmp_path))) == collect_by_id(
        query(spark, str(corpus_dir))
    )
