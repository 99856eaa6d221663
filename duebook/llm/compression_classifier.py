"""A quality classifier that compares compressed sizes under Zstandard dictionaries trained on good and bad text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import iter_text_chunks
from duebook.llm.calibration import (
    MAX_LABELLED,
    fit_logistic,
    labelled_texts,
    probability,
)
from duebook.llm.corpus import doc_id, let, whole_text

# Compress each block separately. In a single long frame, a text would soon act as its own dictionary.
_BLOCK_BYTES = 2048
_SAMPLE_BYTES = 256
_LEVEL = 3
# Average compressed sizes over several dictionaries per class to reduce sampling variance.
_MAX_DICTIONARIES = 4
# Smoothing term added to the text length so that one chance match does not dominate a short text's score.
_DAMPING_BYTES = 1000
_PRIOR = (0.0, 1.0, 0.0, 0.0)


@dataclass(frozen=True)
class CompressionModel:
    good: tuple[bytes, ...]
    bad: tuple[bytes, ...]
    weights: tuple[float, ...]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_samples: int = 32_000,
    dictionary_bytes: int = 2**16,
) -> CompressionModel:
    """Train on at most ``max_labelled`` documents marked good (1) or bad in ``labels`` (``doc_id``, ``label``).

    Half of the texts train the dictionaries, using at most ``max_samples`` 256-byte samples per class.
    The other half is held out to calibrate the score. A class with no texts gets an empty dictionary,
    and with no labels at all every score is 0.5.
    """
    labelled = labelled_texts(docs, labels, max_labelled)
    is_train = F.xxhash64("text") % 2 == 0
    good_dicts, bad_dicts = (
        _train_dictionaries(
            labelled.filter(is_train & (F.col("label") == label)),
            max_samples,
            dictionary_bytes,
        )
        for label in (1, 0)
    )
    weights = fit_logistic(
        _with_compressed_sizes(labelled.filter(~is_train), good_dicts, bad_dicts),
        _features(),
        _PRIOR,
    )
    return CompressionModel(good_dicts, bad_dicts, tuple(weights))


def score(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (the probability of being good) and underlying compression ``gain``.

    The gain is the number of bytes the good dictionaries save over the bad ones per byte of text. It is 0 for
    null or empty text. Rows are scored independently without a shuffle, regardless of their ids.
    """
    sizes = _with_compressed_sizes(
        docs.select(doc_id(), whole_text()), model.good, model.bad
    )
    return sizes.select(
        "doc_id",
        probability(_features(), model.weights).alias("score"),
        _compression_gain().alias("gain"),
    )


def _compression_gain() -> Column:
    return (F.col("bad_size") - F.col("good_size")) / (
        F.col("n_bytes") + _DAMPING_BYTES
    )


def _features() -> list[Column]:
    """Return the gain in percent, plus compressibility and length features that shift its decision threshold."""
    compression_ratio = (F.least("good_size", "bad_size") + 1) / (F.col("n_bytes") + 1)
    return [
        100 * _compression_gain(),
        F.log2(compression_ratio),
        10 / F.sqrt(F.col("n_bytes") + 10),
    ]


def _train_dictionaries(
    texts: DataFrame, max_samples: int, dict_size: int
) -> tuple[bytes, ...]:
    def split_into_chunks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(_SAMPLE_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substring(data, start, _SAMPLE_BYTES)
        )

    chunks = texts.select(
        F.explode(let(F.col("text").cast("binary"), split_into_chunks)).alias("piece")
    ).distinct()
    samples = (
        chunks.orderBy(F.xxhash64("piece"))
        .limit(max_samples)
        .toArrow()["piece"]
        .to_pylist()
    )
    # Training needs samples totalling twice the dictionary size; with less, use the raw samples as the dictionary.
    num_dicts = min(sum(map(len, samples)) // (2 * dict_size), _MAX_DICTIONARIES)
    trained = (
        zstandard.train_dictionary(
            dict_size, samples[i::num_dicts], k=256, d=6, level=_LEVEL
        )
        for i in range(num_dicts)
    )
    return tuple(dictionary.as_bytes() for dictionary in trained) or (
        b"".join(samples)[:dict_size],
    )


def _with_compressed_sizes(
    texts: DataFrame, good_dicts: tuple[bytes, ...], bad_dicts: tuple[bytes, ...]
) -> DataFrame:
    """Replace the ``text`` column with ``n_bytes``, ``good_size`` and ``bad_size``."""
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, n_bytes double, good_size double, bad_size double"
    return texts.mapInArrow(
        partial(_compute_compressed_sizes, classes=(good_dicts, bad_dicts)), schema
    )


def _compute_compressed_sizes(
    batches: Iterable[pa.RecordBatch], classes: tuple
) -> Iterator[pa.RecordBatch]:
    def build_compressor(data: bytes):
        dictionary = zstandard.ZstdCompressionDict(data) if data else None
        return zstandard.ZstdCompressor(
            _LEVEL, dictionary, write_dict_id=False
        ).compress

    def compute_sizes(text: bytes) -> list[float]:
        blocks = [
            text[start : start + _BLOCK_BYTES]
            for start in range(0, len(text), _BLOCK_BYTES)
        ]
        means = (
            sum(len(compress(block)) for compress in group for block in blocks)
            / len(group)
            for group in compressors_by_class
        )
        return [len(text), *means]

    compressors_by_class = [
        list(map(build_compressor, dictionaries)) for dictionaries in classes
    ]
    for chunk in iter_text_chunks(batches):
        sizes = np.array(
            [
                compute_sizes(text)
                for text in chunk["text"].cast(pa.binary()).to_pylist()
            ]
        )
        passthrough = chunk.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *sizes.T],
            names=[*passthrough.column_names, "n_bytes", "good_size", "bad_size"],
        )
