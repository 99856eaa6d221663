"""Sort the suffixes of one bucket, represented as the rows of a byte matrix."""

import numpy as np

from duebook.llm.batches import sizes_to_offsets, concat_ranges


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort byte rows lexicographically (Bentley and Sedgewick, 1997).

    The row width must be a multiple of eight. Each segment is partitioned three ways on one 8-byte token, and
    only the rows equal to the pivot advance to the next token, so no shared prefix is compared twice. All
    unsorted segments are partitioned at once, which keeps the work vectorized in NumPy.
    """
    tokens = np.ascontiguousarray(rows).view(">u8").T.astype(np.uint64, order="C")
    width, num_rows = tokens.shape
    order = np.arange(num_rows)
    starts = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while (unsorted := np.flatnonzero((sizes > 1) & (depths < width))).size:
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        segment_offsets = sizes_to_offsets(sizes)[:-1]
        row_indices = order[concat_ranges(starts, sizes)]
        keys = tokens.take(np.repeat(depths * num_rows, sizes) + row_indices)
        pivots = np.repeat(keys[segment_offsets + rng.integers(sizes)], sizes)
        partitions = []
        for mask, depth_increment in (
            (keys < pivots, 0),
            (keys == pivots, 1),
            (keys > pivots, 0),
        ):
            partition_sizes = np.add.reduceat(mask, segment_offsets, dtype=np.int64)
            order[concat_ranges(starts, partition_sizes)] = row_indices.compress(mask)
            partitions.append((starts, partition_sizes, depths + depth_increment))
            starts = starts + partition_sizes
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length in bytes of each row's longest common prefix with the previous row; 0 for the first."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)
