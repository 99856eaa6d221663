"""Exact set membership as a Spark expression, for keys from a known universe (Larisch et al., "CRLite", 2017).

The first Bloom filter contains the member keys. The second contains the first's false positives in the universe,
the third the members that pass the second, and so on until a level has no false positives. A key is a member
if it passes an odd number of consecutive levels, starting from the first.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.corpus import constant_array
from duebook.workspace import materialize

_LATER_LEVEL_PROBES = 4


@dataclass(frozen=True)
class BloomLevel:
    """A Bloom filter of 64-bit words. About half the bits are set, so each probe halves the false positive rate."""

    depth: int
    probes: int
    words: list[int]

    def slot(self, key: Column, probe: Column) -> Column:
        return F.pmod(
            F.xxhash64(key, F.lit(self.depth), probe), F.lit(64 * len(self.words))
        )

    def passes(self, key: Column) -> Column:
        def is_bit_set(probe: Column) -> Column:
            bit_index = self.slot(key, probe).cast("int")
            return (
                F.getbit(
                    constant_array(self.words, "bigint")[F.shiftright(bit_index, 6)],
                    bit_index % 64,
                )
                == 1
            )

        return F.forall(F.lit(list(range(self.probes))), is_bit_set)


def build_cascade(members: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Build a cascade for the distinct, non-null keys in ``members``. Both inputs have a single ``key`` column.

    The universe may have duplicates and need not include the members. It is scanned twice and never shuffled: the
    first level is sized to produce about as many false positives as there are members. The cascade therefore uses
    about ``1.44 * log2(universe / members) + 7`` bits per member, and the caller must bound the member count.
    """
    count = members.count()
    if not count:
        return []
    universe_size = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [
        _level(members, count, 0, math.ceil(math.log2(max(universe_size / count, 2))))
    ]
    false_positives = (
        universe.filter(levels[0].passes(F.col("key"))).distinct().exceptAll(members)
    )
    previous_keys = members
    while count := (
        false_positives := materialize(false_positives, "cascade-level")
    ).count():
        levels.append(_level(false_positives, count, len(levels), _LATER_LEVEL_PROBES))
        false_positives, previous_keys = (
            previous_keys.filter(levels[-1].passes(F.col("key"))),
            false_positives,
        )
    return levels


def is_listed(key: Column, cascade: list[BloomLevel]) -> Column:
    """Test membership. Exact for members and keys in the cascade's universe; other keys may be false positives."""
    is_member = F.lit(False)
    for level in reversed(cascade):
        is_member = level.passes(key) & ~is_member
    return is_member


def _level(keys: DataFrame, num_keys: int, depth: int, num_probes: int) -> BloomLevel:
    level = BloomLevel(
        depth, num_probes, [0] * math.ceil(num_keys * num_probes / math.log(2) / 64)
    )
    bit_indices = F.transform(
        F.lit(list(range(num_probes))), lambda probe: level.slot(F.col("key"), probe)
    )
    bits_by_word = keys.select(F.explode(bit_indices).alias("slot")).groupBy(
        F.shiftright("slot", 6)
    )
    for word_index, bits in bits_by_word.agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 64))"))
    ).collect():
        level.words[word_index] = bits
    return level
