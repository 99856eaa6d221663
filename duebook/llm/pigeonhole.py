"""Hamming-distance similarity join on 64-bit fingerprints, using the generalized pigeonhole principle.

The bits are split into ``m`` partitions, each with a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Any two fingerprints within ``distance`` are then within the threshold on at least one
partition. For each fingerprint, the search picks the lowest-cost thresholds, probes the index for all values
within them and verifies the candidates, so there are no false negatives.

See Qin et al., "GPH: Similarity Search in Hamming Space" (ICDE 2018).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.arrays import explode_records
from duebook.operators.relational import lookup_join

# Bits are grouped into cells small enough for exact histograms. Each partition consists of two or three cells.
_CELL_WIDTHS = (11, 10, 11, 10, 11, 11)
_PARTITION_COUNTS = (2, 3)


@dataclass(frozen=True)
class Cell:
    """A group of bit positions and its distance distribution.

    ``nearby[d, v]`` is the fraction of fingerprints whose value on these bits is at Hamming distance ``d`` from ``v``.
    """

    bits: list[int]
    nearby: np.ndarray


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and the statistics used to estimate the number of candidates per probe."""

    partitions: list[list[Cell]]
    fingerprints: int
    distance: int

    def bits(self, partition: int) -> list[int]:
        return [bit for cell in self.partitions[partition] for bit in cell.bits]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the thresholds, per partition and fingerprint, that minimize estimated probes plus candidates."""
        bits = _bit_matrix(fingerprints)
        return allocate_thresholds(
            self._costs(lambda cell: cell.nearby[:, _pack_bits(bits, cell.bits)])
        )[0]

    def mean_cost(self) -> float:
        """Estimate the number of probes plus candidates for a typical fingerprint."""
        return allocate_thresholds(
            self._costs(lambda cell: cell.nearby @ cell.nearby[:1].T)
        )[1].item()

    def _costs(self, get_distribution) -> list[np.ndarray]:
        """Estimate each partition's cost at every threshold from -1 up, assuming its cells are independent."""
        costs = []
        for partition, cells in enumerate(self.partitions):
            candidates = self.fingerprints * reduce(
                _convolve, map(get_distribution, cells)
            )
            probes = [
                [math.comb(len(self.bits(partition)), num_flips)]
                for num_flips in range(self.distance + 1)
            ]
            costs.append(
                np.pad(np.cumsum(candidates + probes, axis=0), ((1, 0), (0, 0)))
            )
        return costs


def allocate_thresholds(costs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's cheapest valid thresholds and their cost, using dynamic programming over the partitions.

    ``costs[partition][threshold + 1, query]`` has a row for each threshold from -1 to the maximum distance.
    """
    num_levels, num_queries = costs[0].shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_levels)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining = np.full(num_queries, num_levels - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, np.arange(num_queries)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1, min_costs[-1]


def plan_search(fingerprints: DataFrame, distance: int) -> SearchPlan:
    """Choose the bit partitions using fixed-size statistics over all fingerprints: correlations and cell histograms."""
    moments = _aggregate_bit_counts(fingerprints, _bit_moments, 65 * 65).reshape(65, 65)
    count = int(moments[64, 64])
    groups = group_correlated_bits(moments[:64, :64] / max(count, 1))
    sizes = [2 ** len(group) for group in groups]
    histograms = _aggregate_bit_counts(
        fingerprints, partial(_histograms, groups=groups), sum(sizes)
    ) / max(count, 1)
    cell_freqs = np.split(histograms, np.cumsum(sizes)[:-1])
    cells = [
        Cell(group, _shares_by_distance(freqs, distance))
        for group, freqs in zip(groups, cell_freqs)
    ]
    widths = (len(cells) // num_partitions for num_partitions in _PARTITION_COUNTS)
    plans = (
        SearchPlan(
            [cells[i : i + width] for i in range(0, len(cells), width)], count, distance
        )
        for width in widths
    )
    return min(plans, key=SearchPlan.mean_cost)


def group_correlated_bits(joint_freqs: np.ndarray) -> list[list[int]]:
    """Greedily group bits into cells, picking the bit most correlated with the recently selected ones each time.

    Correlated bits filter poorly. Grouping them keeps the other partitions selective, so threshold allocation can
    avoid the unselective one.
    """
    means = np.diag(joint_freqs)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_corr = np.abs(joint_freqs - np.outer(means, means)) / np.outer(stddevs, stddevs)
    order = [int(abs_corr.sum(axis=1).argmax())]
    while len(order) < 64:
        scores = abs_corr[order[-max(_CELL_WIDTHS) :]].sum(axis=0)
        scores[order] = -1
        order.append(int(scores.argmax()))
    return [
        group.tolist()
        for group in np.split(np.array(order), np.cumsum(_CELL_WIDTHS)[:-1])
    ]


def find_lower_neighbours(
    fingerprints: DataFrame, plan: SearchPlan, block_size: int = 1024
) -> DataFrame:
    """Find all smaller fingerprints within ``plan.distance`` of each ``fingerprint``, listed in ``near``.

    Input fingerprints must be distinct, and each may produce several rows. Index buckets with more than
    ``block_size`` members are salted into blocks of about that size, so a skewed key never becomes one large row.
    Every block is verified.
    """
    masks = (
        _bit_mask(plan.bits(partition)) for partition in range(len(plan.partitions))
    )
    keys = (
        {"partition": i, "value": F.col("fingerprint").bitwiseAND(F.lit(mask))}
        for i, mask in enumerate(masks)
    )
    join_keys = ["partition", "value"]
    entries = fingerprints.select("fingerprint", explode_records(keys))
    skewed_keys = (
        entries.groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1)))
    index = (
        lookup_join(entries, skewed_keys, join_keys)
        .withColumn("block", salt)
        .repartition(*join_keys, "block")
    )
    index = index.groupBy(*join_keys, "block").agg(
        F.collect_list("fingerprint").alias("members")
    )
    probes = fingerprints.mapInArrow(
        partial(_generate_probes, plan=plan),
        "partition int, value long, fingerprint long",
    )

    def is_lower_neighbour(candidate):
        query = F.col("fingerprint")
        return (candidate < query) & (
            F.bit_count(candidate.bitwiseXOR(query)) <= plan.distance
        )

    verified = probes.join(index, join_keys).select(
        "fingerprint", F.filter("members", is_lower_neighbour).alias("near")
    )
    return verified.filter(F.size("near") > 0)


def _generate_probes(
    batches: Iterable[pa.RecordBatch], plan: SearchPlan
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for partition, thresholds in enumerate(plan.thresholds(fingerprints)):
            bits = plan.bits(partition)
            for num_flips in range(thresholds.max(initial=-1) + 1):
                queries = fingerprints[thresholds >= num_flips]
                partition_ids = np.full(len(queries), partition, np.int32)
                values = queries & _bit_mask(bits)
                for flipped_bits in combinations(bits, num_flips):
                    probe_values = values ^ _bit_mask(flipped_bits)
                    yield pa.record_batch(
                        {
                            "partition": partition_ids,
                            "value": probe_values,
                            "fingerprint": queries,
                        }
                    )


def _aggregate_bit_counts(fingerprints: DataFrame, count_fn, size: int) -> np.ndarray:
    """Sum ``count_fn(bit_matrix)``, a vector of ``size`` counts, over all fingerprints."""

    def sum_partition(batches):
        sums = np.zeros(size, np.int64)
        for batch in batches:
            sums += count_fn(_bit_matrix(batch["fingerprint"].to_numpy()))
        slots = np.flatnonzero(sums)
        yield pa.record_batch({"slot": slots, "count": sums[slots]})

    counts = (
        fingerprints.mapInArrow(sum_partition, "slot long, count long")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(size)
    totals[counts[0].to_numpy()] = counts[1].to_numpy()
    return totals


def _bit_moments(bits: np.ndarray) -> np.ndarray:
    """Return the flattened bit co-occurrence matrix. An appended column of ones provides the row count."""
    augmented = np.hstack([bits, np.ones((len(bits), 1))])
    return (augmented.T @ augmented).astype(np.int64).ravel()


def _histograms(bits: np.ndarray, groups: list[list[int]]) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(_pack_bits(bits, group), minlength=2 ** len(group))
            for group in groups
        ]
    )


def _shares_by_distance(freqs: np.ndarray, distance: int) -> np.ndarray:
    values = np.arange(len(freqs))
    popcounts = np.bitwise_count(values)
    return np.stack(
        [
            freqs[values[popcounts == d, None] ^ values].sum(axis=0)
            for d in range(distance + 1)
        ]
    )


def _convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack(
        [(left[: d + 1] * right[d::-1]).sum(axis=0) for d in range(len(left))]
    )


def _bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )


def _pack_bits(bits: np.ndarray, positions: list[int]) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _bit_mask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(2**63) if bit == 63 else 2**bit for bit in bits)
