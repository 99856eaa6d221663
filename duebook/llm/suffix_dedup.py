"""Exact substring deduplication with a distributed sparse suffix array, keeping the first occurrence.

A *window* is any ``length`` consecutive bytes of a document. Its *anchor* is the start of its minimizer, the
24-byte substring with the lowest hash. The anchor depends only on the window's content, so equal windows have
their anchors at the same offset, and only the suffixes that start at anchors (about one in forty) need sorting.
Each suffix stores the bytes that its windows cover, and equality is checked on those bytes, never on a hash.

1. Splitters sampled from all suffixes range-partition them evenly, one range per task. Position breaks ties,
   so a heavily repeated passage is spread over as many ranges as it fills, which avoids skew.
2. A range too large for memory is split into buckets using its own part of the sample, without another shuffle.
3. Each bucket sorts its suffixes with multikey quicksort, and then their reversed preceding bytes. Two windows
   are equal when their longest common prefixes (LCPs) in the two directions cover the whole window.
4. Suffixes that share a prefix with a bucket's first or last suffix may have duplicates in other buckets. The
   first occurrences of their windows in each bucket are compared across bucket boundaries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.batches import HASH_MULTIPLIER, to_byte_buffer
from duebook.llm.corpus import (
    slices_outside_spans,
    doc_id,
    merge_spans,
    ordinal,
    session_setting,
    shuffle_cleanup,
)
from duebook.llm.suffix_sort import common_prefix_lengths, multikey_quicksort
from duebook.workspace import materialize

_PREFIX_BYTES = 24
_SEGMENT_BYTES = 2**15
_PACKED_SUFFIXES = 2**17
_SAMPLES_PER_BUCKET = 32
# A suffix's windows start between ``least`` and ``most`` bytes before its anchor.
_POSITION_DTYPE = np.dtype(
    [("ordinal", "<i8"), ("anchor", "<i4"), ("least", "<i2"), ("most", "<i2")]
)
_KEY_DTYPE = np.dtype(f"S{_PREFIX_BYTES + 16}")
_BLOCK_SCHEMA = "bucket int, rows binary, places binary"
_SPAN_SCHEMA = "ordinal long, start int, end int, window binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    bucket_suffixes: int = 2**17,
    max_ranges: int = 2**13,
) -> DataFrame:
    """Remove every ``length``-byte window that also occurs earlier, in a lower ``doc_id`` or in the same text.

    Returns each row's ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8 offsets, and the remaining
    bytes ``kept``, which may end mid-character. Null, empty and short texts have nothing removed, and empty input
    returns no rows. Rows without an id sort last. Rows that share an id count as one document: neither precedes
    the other, and the same spans are removed from each.

    A task sorts ``bucket_suffixes`` suffixes at a time, using about 1 KB of memory each. At most ``max_ranges``
    splitters of 40 bytes are broadcast. The corpus is read three times, regardless of its size.
    """
    if not _PREFIX_BYTES <= length <= _SEGMENT_BYTES:
        raise ValueError(
            f"length must be from {_PREFIX_BYTES} to {_SEGMENT_BYTES} bytes"
        )
    texts = docs.select(
        doc_id(), ordinal(), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    # Limit the batch size: each batch is held in the JVM, in the Python worker, and again as a padded copy.
    with session_setting(
        docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "8m"
    ):
        duplicates = _find_repeated_windows(
            texts.drop("doc_id"), _SuffixContext(length), bucket_suffixes, max_ranges
        )
    joined = texts.join(merge_spans(duplicates, "ordinal"), "ordinal", "left")
    spans = F.coalesce("spans", F.array())
    remaining_bytes = F.array_join(slices_outside_spans(F.col("text"), spans), "").cast(
        "binary"
    )
    n_bytes = F.length("text").cast("long")
    return joined.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        remaining_bytes.alias("kept"),
    )


@dataclass(frozen=True)
class _SuffixContext:
    """Layout of a suffix's fixed-width context row: ``before`` bytes up to its anchor and ``after`` bytes from it."""

    length: int

    @property
    def slack(self) -> int:
        return self.length - _PREFIX_BYTES

    @property
    def before(self) -> int:
        return self.slack // 8 * 8 + 8

    @property
    def after(self) -> int:
        return (self.length + 7) // 8 * 8

    def rows(
        self, padded: np.ndarray, anchors: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Extract each suffix's context row, zeroing bytes outside its windows so that they compress well."""
        rows = sliding_window_view(padded, self.before + self.after)[
            anchors - self.before
        ]
        columns = np.arange(-self.before, self.after, dtype=np.int16)
        rows *= columns >= -positions["most"][:, None]
        rows *= columns < (self.length - positions["least"])[:, None]
        return rows


def _find_repeated_windows(
    texts: DataFrame, context: _SuffixContext, bucket_suffixes: int, max_ranges: int
) -> DataFrame:
    """Return the ``ordinal``, ``start`` and ``end`` of overlapping spans that together cover all repeated windows."""
    stride = max(bucket_suffixes // _SAMPLES_PER_BUCKET, 1)
    sample = texts.mapInArrow(
        partial(_sample_keys, context=context, stride=stride), "key binary"
    )
    blocks = _partition_suffixes(
        texts, materialize(sample, "suffix-sample"), context, max_ranges
    )
    with shuffle_cleanup(texts.sparkSession):
        spans = materialize(
            blocks.mapInArrow(partial(_sort_buckets, context=context), _SPAN_SCHEMA),
            "suffix-repeats",
        )
    return _resolve_boundary_windows(spans)


def _partition_suffixes(
    texts: DataFrame, sample: DataFrame, context: _SuffixContext, max_ranges: int
) -> DataFrame:
    """Range-partition the suffixes as blocks, with one range per partition and each bucket's blocks contiguous."""
    max_samples = _SAMPLES_PER_BUCKET * max_ranges
    buckets_per_range = max(math.ceil(sample.count() / max_samples), 1)
    subsample = (
        sample.filter(F.xxhash64("key") % buckets_per_range == 0)
        .orderBy(F.xxhash64("key"))
        .limit(max_samples)
    )
    splitter_keys = _select_splitters(
        to_byte_buffer(subsample.toArrow()["key"].combine_chunks())[0]
    )
    num_ranges = len(splitter_keys) + 1
    splitters = texts.sparkSession.sparkContext.broadcast(splitter_keys)
    blocks = texts.mapInArrow(
        partial(_pack_ranges, context=context, splitters=splitters), _BLOCK_SCHEMA
    )
    if buckets_per_range == 1:
        return blocks.repartitionById(num_ranges, "bucket")
    keys = sample.mapInArrow(
        partial(_assign_key_buckets, splitters=splitters), "bucket int, key binary"
    )
    keys_first = blocks.unionByName(keys, allowMissingColumns=True).repartitionById(
        num_ranges, "bucket"
    )
    keys_first = keys_first.sortWithinPartitions(F.col("key").isNull())
    return keys_first.mapInArrow(
        partial(_split_range, context=context), _BLOCK_SCHEMA
    ).sortWithinPartitions("bucket")


def _resolve_boundary_windows(spans: DataFrame) -> DataFrame:
    """Resolve duplicates across bucket boundaries. Each bucket emits a window once, which bounds the group size."""
    rank = F.rank().over(Window.partitionBy("window").orderBy("ordinal", "start"))
    duplicates = (
        spans.filter(F.col("window").isNotNull())
        .withColumn("age", rank)
        .filter("age > 1")
        .drop("age")
    )
    return spans.filter(F.col("window").isNull()).union(duplicates).drop("window")


def _find_window_anchors(data: np.ndarray, context: _SuffixContext) -> np.ndarray:
    """Return the anchor of each window in a buffer of at most 65,536 bytes. Ties resolve to the leftmost position."""
    tokens = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = (
        (tokens[:-16] * HASH_MULTIPLIER + tokens[8:-8]) * HASH_MULTIPLIER + tokens[16:]
    ) * HASH_MULTIPLIER
    minimizers = (hashes >> 48 << 16).astype(np.uint32) | np.arange(
        len(hashes), dtype=np.uint32
    )
    width = 1
    while step := min(width, context.slack + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    return minimizers.astype(np.uint16)


def _iter_suffixes(
    batches: Iterable[pa.RecordBatch], context: _SuffixContext
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded groups of anchored suffixes as (padded byte buffer, anchors in the buffer, document positions)."""
    for batch in batches:
        data, offsets = to_byte_buffer(batch["text"])
        padded = np.pad(data, (context.before, context.after))
        ordinals = batch["ordinal"].to_numpy()
        segment_starts = range(0, len(data) - context.length + 1, _SEGMENT_BYTES)
        group = []
        num_buffered = 0
        for start in segment_starts:
            window_anchors = _find_window_anchors(
                data[start : start + _SEGMENT_BYTES + context.length - 1], context
            )
            run_bounds = np.concatenate(
                [
                    [0],
                    np.flatnonzero(window_anchors[1:] != window_anchors[:-1]) + 1,
                    [len(window_anchors)],
                ]
            )
            group.append(
                start
                + np.stack(
                    [
                        window_anchors[run_bounds[:-1]],
                        run_bounds[:-1],
                        run_bounds[1:] - 1,
                    ]
                )
            )
            num_buffered += len(run_bounds)
            if num_buffered >= _PACKED_SUFFIXES or start == segment_starts[-1]:
                anchors, positions = _clip_to_documents(
                    *np.hstack(group), offsets, ordinals, context.length
                )
                yield padded, anchors + context.before, positions
                group, num_buffered = [], 0


def _clip_to_documents(
    anchors, first_windows, last_windows, offsets, ordinals, length
) -> tuple[np.ndarray, ...]:
    """Restrict each anchor's windows to those within a single document, dropping anchors left with none."""
    doc_indices = np.searchsorted(offsets, anchors, side="right") - 1
    positions = np.empty(len(anchors), _POSITION_DTYPE)
    positions["ordinal"], positions["anchor"] = (
        ordinals[doc_indices],
        anchors - offsets[doc_indices],
    )
    positions["least"] = anchors - np.minimum(
        last_windows, offsets[doc_indices + 1] - length
    )
    positions["most"] = anchors - np.maximum(first_windows, offsets[doc_indices])
    has_windows = positions["least"] <= positions["most"]
    return anchors[has_windows], positions[has_windows]


def _sort_keys(prefixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Build each suffix's sort key: its prefix followed by its position."""
    return np.hstack(
        [
            prefixes,
            np.column_stack([positions["ordinal"], positions["anchor"]])
            .astype(">i8")
            .view(np.uint8),
        ]
    )


def _select_splitters(sampled_keys: np.ndarray) -> np.ndarray:
    return np.sort(sampled_keys.view(_KEY_DTYPE))[
        _SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET
    ].copy()


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers).cast(
        pa.binary()
    )


def _sample_keys(
    batches: Iterable[pa.RecordBatch], context: _SuffixContext, stride: int
) -> Iterator[pa.RecordBatch]:
    for padded, anchors, positions in _iter_suffixes(batches, context):
        hashes = (
            positions["ordinal"].astype(np.uint64) * HASH_MULTIPLIER
            + positions["anchor"].astype(np.uint64)
        ) * HASH_MULTIPLIER
        is_sampled = (hashes >> 32) % stride == 0
        keys = _sort_keys(
            sliding_window_view(padded, _PREFIX_BYTES)[anchors[is_sampled]],
            positions[is_sampled],
        )
        yield pa.record_batch({"key": _to_binary_array(keys)})


def _assign_key_buckets(
    batches: Iterable[pa.RecordBatch], splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = np.searchsorted(
            splitters.value, to_byte_buffer(batch["key"])[0].view(_KEY_DTYPE)
        )
        yield pa.record_batch(
            {"bucket": pa.array(buckets, pa.int32()), "key": batch["key"]}
        )


def _pack_ranges(
    batches: Iterable[pa.RecordBatch], context: _SuffixContext, splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    for padded, anchors, positions in _iter_suffixes(batches, context):
        yield _pack_blocks(
            context.rows(padded, anchors, positions),
            positions,
            splitters.value,
            context,
        )


def _split_range(
    batches: Iterable[pa.RecordBatch], context: _SuffixContext
) -> Iterator[pa.RecordBatch]:
    """Repack one range's blocks into buckets, using the sampled keys that precede them in the partition."""
    splitters = np.empty(0, _KEY_DTYPE)
    for is_sample, records in groupby(
        _records(batches), lambda record: record["key"] is not None
    ):
        if is_sample:
            splitters = _select_splitters(
                np.frombuffer(b"".join(record["key"] for record in records), np.uint8)
            )
        else:
            for rows, positions in _unpack_blocks(records, _PACKED_SUFFIXES):
                yield _pack_blocks(rows, positions, splitters, context)


def _pack_blocks(
    rows: np.ndarray,
    positions: np.ndarray,
    splitters: np.ndarray,
    context: _SuffixContext,
) -> pa.RecordBatch:
    """Pack the suffixes into one compressed block per bucket, which is far smaller than one record per suffix."""
    compress = zstandard.ZstdCompressor(level=1).compress
    keys = _sort_keys(
        rows[:, context.before : context.before + _PREFIX_BYTES], positions
    )
    buckets = np.searchsorted(splitters, keys.view(_KEY_DTYPE).ravel())
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    groups = [
        order[start:end]
        for start, end in pairwise([*bucket_starts.tolist(), len(order)])
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(buckets[order[bucket_starts]], pa.int32()),
            "rows": pa.array(
                [compress(rows.take(indices, axis=0)) for indices in groups],
                pa.binary(),
            ),
            "places": pa.array(
                [compress(positions.take(indices).tobytes()) for indices in groups],
                pa.binary(),
            ),
        }
    )


def _unpack_blocks(
    blocks: Iterable[dict], group_size: float = math.inf
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decompress blocks into rows and positions, in groups of about ``group_size`` suffixes."""
    decompress = zstandard.ZstdDecompressor().decompress
    blocks = iter(blocks)
    while True:
        rows, positions = bytearray(), bytearray()
        while len(positions) < group_size * _POSITION_DTYPE.itemsize and (
            block := next(blocks, None)
        ):
            rows += decompress(block["rows"])
            positions += decompress(block["places"])
        if not positions:
            return
        yield np.frombuffer(rows, np.uint8).reshape(
            len(positions) // _POSITION_DTYPE.itemsize, -1
        ), np.frombuffer(positions, _POSITION_DTYPE)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], context: _SuffixContext
) -> Iterator[pa.RecordBatch]:
    """Sort each bucket in turn and compare the suffixes that share a prefix with a neighbour or lie at a boundary."""
    for _, blocks in groupby(_records(batches), lambda block: block["bucket"]):
        [(rows, positions)] = _unpack_blocks(blocks)
        order = multikey_quicksort(rows[:, context.before :])
        forward_lcp = common_prefix_lengths(rows[order, context.before :])
        prefix_groups = np.cumsum(forward_lcp < _PREFIX_BYTES)
        at_boundary = (prefix_groups == prefix_groups[0]) | (
            prefix_groups == prefix_groups[-1]
        )
        is_candidate = (
            at_boundary
            | (forward_lcp >= _PREFIX_BYTES)
            | (np.roll(forward_lcp, -1) >= _PREFIX_BYTES)
        )
        rows = rows[order[is_candidate]]
        positions = positions[order[is_candidate]]
        yield from _compare_windows(
            rows,
            positions,
            forward_lcp[is_candidate],
            at_boundary[is_candidate],
            context,
        )


def _compare_windows(
    rows, positions, forward_lcp, at_boundary, context: _SuffixContext
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans of sorted suffixes, plus the windows that may also occur in another bucket."""
    reversed_context = rows[:, context.before - 1 :: -1]
    backward_order = multikey_quicksort(reversed_context)
    backward_lcp = common_prefix_lengths(reversed_context[backward_order])
    backward_ranks = np.argsort(backward_order)
    position_keys = (
        np.unique(positions["ordinal"], return_inverse=True)[1] << 32
        | positions["anchor"]
    )
    min_offsets = positions["least"].copy()
    max_offsets = positions["most"].copy()
    min_dup_offsets = np.full(len(rows), context.length)
    max_dup_offsets = np.full(len(rows), -1)
    for offset in range(context.slack + 1):
        indices = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        forward_groups = np.cumsum(forward_lcp < context.length - offset)[indices]
        backward_groups = np.cumsum(backward_lcp < offset)[backward_ranks[indices]]
        group_ids = (
            pa.array(forward_groups << 32 | backward_groups)
            .dictionary_encode()
            .indices.to_numpy()
        )
        earliest = np.full(len(indices), np.iinfo(np.int64).max)
        np.minimum.at(earliest, group_ids, position_keys[indices])
        is_duplicate = position_keys[indices] > earliest[group_ids]
        duplicates = indices[is_duplicate]
        unresolved = indices[~is_duplicate & at_boundary[indices]]
        min_dup_offsets[duplicates], max_dup_offsets[duplicates] = (
            np.minimum(min_dup_offsets[duplicates], offset),
            offset,
        )
        if unresolved.size:
            windows = rows[unresolved, context.before - offset :][:, : context.length]
            yield _build_span_batch(
                positions[unresolved],
                -offset,
                context.length - offset,
                _to_binary_array(windows),
            )
    # All windows of a suffix cover its anchor, so its duplicate windows merge into a single span.
    duplicates = np.flatnonzero(max_dup_offsets >= 0)
    yield _build_span_batch(
        positions[duplicates],
        -max_dup_offsets[duplicates],
        context.length - min_dup_offsets[duplicates],
        pa.nulls(len(duplicates), pa.binary()),
    )


def _build_span_batch(
    positions: np.ndarray, start, end, windows: pa.Array
) -> pa.RecordBatch:
    start, end = (
        (positions["anchor"] + offset).astype(np.int32) for offset in (start, end)
    )
    return pa.record_batch(
        {
            "ordinal": positions["ordinal"].copy(),
            "start": start,
            "end": end,
            "window": windows,
        }
    )
