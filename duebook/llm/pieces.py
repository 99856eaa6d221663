"""SentencePiece encoding and decoding of whole documents, with N-best segmentations.

Text is split into runs (usually words) at boundaries that no piece can span. Each task builds one lattice per
distinct run. A document's N best segmentations can differ from the best one only in the N - 1 runs with the
smallest margin over their second-best segmentation, so the search is restricted to those runs.
"""

import base64
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import (
    to_byte_buffer,
    dictionary_encode_slices,
    sizes_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from duebook.llm.corpus import constant_array, doc_id, let, whole_text
from duebook.llm.piece_lattice import Lattice, Vocabulary

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_SCHEMA = (
    "doc_id long, text_hash long, ids array<int>, score double, "
    "alternatives array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>"
)


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``text_hash`` (XXH64), best piece ``ids``, ``score`` and ``alternatives``.

    ``alternatives`` lists up to ``n_best - 1`` next-best segmentations in rank order. Each is stored as a score
    and the ``edits`` to apply to ``ids``; use ``explode_segmentations`` to expand them. Text gets the standard
    leading space and is not normalized, so decoding is lossless. Null or empty text yields no ids, a score of 0
    and no alternatives. Ties go to the longer final piece. Rows are encoded independently, regardless of ``doc_id``.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    text = F.col("text")
    prefixed_text = F.when(text != "", F.concat(F.lit(" "), text)).otherwise(text)
    texts = docs.select(doc_id(), whole_text())
    texts = texts.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), prefixed_text.alias("text")
    )
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    return texts.mapInArrow(
        partial(_encode_chunks, shared=broadcast_vocabulary, n_best=n_best),
        _ENCODED_SCHEMA,
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode ``encode`` output into one row per segmentation: ``doc_id``, 1-based ``rank``, ``score`` and ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    best = F.struct("score", F.array().alias("edits"))
    exploded = encoded.select(
        "doc_id", "ids", F.posexplode(F.concat(F.array(best), "alternatives"))
    )
    ids = F.aggregate(F.reverse("col.edits"), F.col("ids"), apply_edit)
    return exploded.select(
        "doc_id", (F.col("pos") + 1).alias("rank"), "col.score", ids.alias("ids")
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, skipping control pieces and out-of-vocabulary ids."""
    lookup = constant_array(
        [base64.b64encode(piece).decode() for piece in vocabulary.pieces], "binary"
    )
    parts = let(
        lookup.cast("array<string>"),
        lambda pieces: F.transform(ids, lambda piece_id: F.get(pieces, piece_id)),
    )

    def strip_leading_space(text: Column) -> Column:
        return F.when(
            text.startswith(" "), F.substr(text.cast("binary"), F.lit(2)).cast("string")
        ).otherwise(text)

    return F.make_valid_utf8(let(F.array_join(parts, ""), strip_leading_space))


def encode_and_verify(
    docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4
) -> DataFrame:
    """Run ``encode``, adding ``n_tokens`` and ``round_trip`` (true if the decoded text's hash matches the input's)."""
    round_trip = F.xxhash64(decode(F.col("ids"), vocabulary)) == F.col("text_hash")
    n_tokens = F.size("ids").cast("long")
    return encode(docs, vocabulary, n_best).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        "ids",
        "score",
        "alternatives",
        round_trip.alias("round_trip"),
    )


def _encode_chunks(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, n_best: int
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(**shared.value)
    for chunk in iter_text_chunks(batches):
        yield _encode_chunk(chunk, vocabulary, n_best)


def _encode_chunk(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, n_best: int
) -> pa.RecordBatch:
    data, offsets = to_byte_buffer(chunk["text"])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    runs, distinct_runs = dictionary_encode_slices(data, boundaries)
    lattice = Lattice(vocabulary, distinct_runs)
    first_runs = np.searchsorted(boundaries, offsets)
    sizes = np.diff(lattice.id_offsets)[runs]
    margins = lattice.margins[runs]
    token_offsets = sizes_to_offsets(sizes)
    ids = pa.ListArray.from_arrays(
        token_offsets[first_runs],
        lattice.ids[concat_ranges(lattice.id_offsets[runs], sizes)],
    )
    scores = np.diff(np.append(0, np.cumsum(lattice.scores[runs]))[first_runs])
    alternatives = [
        _find_alternative_segmentations(
            lattice,
            runs[start:end],
            margins[start:end],
            token_offsets[start:end],
            score,
            n_best,
        )
        for (start, end), score in zip(pairwise(first_runs.tolist()), scores.tolist())
    ]
    columns = {
        "ids": ids,
        "score": scores,
        "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
    }
    return pa.record_batch(
        {"doc_id": chunk["doc_id"], "text_hash": chunk["text_hash"], **columns}
    )


def _find_alternative_segmentations(
    lattice: Lattice, runs, margins, token_offsets, score: float, n_best: int
) -> list[tuple]:
    """Return one document's segmentations ranked 2 to ``n_best``. ``token_offsets`` gives each run's start position."""
    candidates = np.sort(np.argsort(margins, kind="stable")[: n_best - 1])
    (_, best), *alternatives = islice(
        lattice.best_paths(runs[candidates].tolist()), n_best
    )
    starts = (token_offsets[candidates] - token_offsets[:1]).tolist()
    return [
        (
            score - loss,
            [
                (start, len(old), new)
                for start, old, new in zip(starts, best, segments)
                if new != old
            ],
        )
        for loss, segments in alternatives
    ]
