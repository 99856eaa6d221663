"""Array views of a task's Arrow batches. Memory use scales with the chunk size or the longest text."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` bytes of ``text`` each."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_slices(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split an array at ``offsets`` and return each slice's code and the dictionary of distinct slices as bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Words:
    """The lowercase alphanumeric tokens of a batch of texts, which are joined with newlines into ``text``.

    Word ``i`` is ``vocabulary[codes[i]]`` and spans ``text[starts[i]:ends[i]]``. Text ``t`` starts at
    ``text_starts[t]`` and contains the words from ``first_words[t]`` to ``first_words[t + 1]``, exclusive.
    """

    text: str
    vocabulary: list[str]
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        strings = texts.to_pylist()
        text = "\n".join([*strings, ""])
        normalized = _normalize_code_points(
            np.frombuffer(text.encode("utf-32-le"), np.uint32)
        )
        mask = normalized != 0
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        mask[ends] = True
        codes, dictionary = dictionary_encode_slices(
            normalized[mask], sizes_to_offsets(ends - starts + 1)
        )
        vocabulary = (
            to_byte_buffer(dictionary)[0].tobytes().decode("utf-32-le").split("\0")[:-1]
        )
        text_starts = sizes_to_offsets([len(string) + 1 for string in strings])
        return cls(
            text,
            vocabulary,
            codes,
            starts,
            ends,
            text_starts,
            np.searchsorted(starts, text_starts),
        )

    def vocabulary_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh64_intdigest, map(str.encode, self.vocabulary)), np.uint64
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.vocabulary_hashes()[self.codes]

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.first_words, word_indices, side="right") - 1


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase code points, replacing those that are not letters, marks or digits with zero."""
    lookup = np.zeros(max(code_points.max(initial=0), 127) + 1, np.uint32)
    for code_point in [
        *range(128),
        *np.flatnonzero(np.bincount(code_points[code_points > 127])).tolist(),
    ]:
        if unicodedata.category(chr(code_point))[0] in "LMN":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup[code_points]


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a polynomial hash of each window of ``n`` consecutive word hashes."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        hashes = (hashes + word_hashes[offset : offset + num_ngrams]) * HASH_MULTIPLIER
    return hashes
