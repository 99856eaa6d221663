import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from duebook.llm import pieces, queries
from duebook.llm.piece_lattice import DEFAULT_MODEL, Lattice, load_vocabulary
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, table


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def enumerate_segmentations(data: bytes, piece_to_id: dict[bytes, int]):
    if not data:
        yield []
    for size in range(1, len(data) + 1):
        if data[:size] in piece_to_id:
            yield from (
                [piece_to_id[data[:size]], *rest]
                for rest in enumerate_segmentations(data[size:], piece_to_id)
            )


def non_fallback_piece_ids(vocabulary) -> dict[bytes, int]:
    fallback_ids = set(vocabulary.byte_ids.tolist())
    return {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.pieces)
        if piece_id not in fallback_ids
    }


def test_best_paths_yields_each_segmentation_once_in_score_order(vocabulary):
    paths = list(Lattice(vocabulary, pa.array([b" interesting"])).best_paths([0]))
    assert sorted(ids for _, (ids,) in paths) == sorted(
        enumerate_segmentations(b" interesting", non_fallback_piece_ids(vocabulary))
    )
    scores = [vocabulary.scores[ids].sum() for _, (ids,) in paths]
    assert (
        scores
        == sorted(scores, reverse=True)
        == [scores[0] - loss for loss, _ in paths]
    )


def test_n_best_segmentations_match_brute_force(spark, vocabulary):
    texts = ["a", "the the the", "in on, at  it", "aaaaaaaaaa", "né là ôté"]
    results = (
        pieces.explode_segmentations(
            pieces.encode(documents(spark, texts), vocabulary, n_best=6)
        )
        .orderBy("rank")
        .collect()
    )
    for doc_id, text in enumerate(texts):
        candidates = list(
            enumerate_segmentations(
                f" {text}".encode(), non_fallback_piece_ids(vocabulary)
            )
        )
        doc_rows = [row for row in results if row.doc_id == doc_id]
        assert [row.score for row in doc_rows] == sorted(
            (vocabulary.scores[ids].sum() for ids in candidates), reverse=True
        )[:6]
        assert all(
            row.ids in candidates and vocabulary.scores[row.ids].sum() == row.score
            for row in doc_rows
        )
        assert len({tuple(row.ids) for row in doc_rows}) == len(doc_rows)


def test_unigram_scores_match_sentencepiece(spark, vocabulary, model_file, tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto.FromString(
        sentencepiece.SentencePieceProcessor(model_file).serialized_model_proto()
    )
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    text = prose(1, 25).replace("\n", " ")
    expected = sentencepiece.SentencePieceProcessor(str(path)).nbest_encode_as_ids(
        text, 8
    )
    result_df = pieces.explode_segmentations(
        pieces.encode(documents(spark, [text]), load_vocabulary(str(path)), n_best=8)
    )
    scores = [row.score for row in result_df.orderBy("rank").collect()]
    assert np.allclose(
        scores, [vocabulary.scores[ids].sum() for ids in expected], atol=1e-3, rtol=0
    )


def test_every_segmentation_decodes_to_original_text(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "<s> </s> <0x41>",
        "a" * 20_000,
        " " * 999,
        prose(2, 50_000),
    ]
    result_df = pieces.explode_segmentations(
        pieces.encode(documents(spark, texts), vocabulary)
    )
    rows = result_df.select(
        "doc_id", "ids", pieces.decode(F.col("ids"), vocabulary).alias("text")
    ).collect()
    assert {(row.doc_id, row.text) for row in rows} == {
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    }
    assert [row.ids for row in rows if row.doc_id < 2] == [[], []]


def test_decode_matches_sentencepiece(spark, vocabulary, model_file):
    model = sentencepiece.SentencePieceProcessor(model_file)
    sequences = [
        [1, *model.encode(text or ""), 2] for text in (*EDGE_CASE_TEXTS, prose(3))
    ]
    df = table(
        spark,
        {"ids": pa.list_(pa.int32())},
        [(ids,) for ids in [*sequences, [-1, None, 10**6], None]],
    )
    decoded = [
        row[0]
        for row in df.select(
            pieces.decode(F.col("ids"), vocabulary).alias("text")
        ).collect()
    ]
    assert decoded == [*model.decode(sequences), "", None]


def test_sample_corpus_round_trips(spark, sample_book):
    assert queries.piece_ids(spark, sample_book).groupBy(
        "round_trip"
    ).count().collect() == [(True, 1000)]
