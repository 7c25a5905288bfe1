"""Hash buckets that split as their table grows.

A table starts with ``first`` buckets. One that has outgrown ``most_bytes`` is replaced by its halves,
which the next bits of the id's hash tell apart, so an upsert of a few ids rewrites a few buckets of
bounded size however large the table is. Bucket ``b`` has the halves ``2b + first`` and ``2b + first + 1``,
so the numbers of the buckets in use also tell which ones have been split.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column
from pyspark.sql import functions as F

MOST_HALVINGS = 32
"""Halvings of a first bucket after which it stays as it is: one id can fill a bucket by itself."""


@dataclass(frozen=True)
class HashBuckets:
    col: str
    first: int = 16
    most_bytes: int = 256 << 20

    def _above(self, bucket: int) -> int | None:
        return (bucket - self.first) // 2 if bucket >= self.first else None

    def halvings(self, bucket: int) -> int:
        """How often a first bucket was halved to give this one."""
        return ((bucket + self.first) // self.first).bit_length() - 1

    def split(self, used: Iterable[int]) -> set[int]:
        """Buckets that have been split, given those in use."""
        found: set[int] = set()
        for bucket in used:
            above = self._above(bucket)
            while above is not None and above not in found:
                found.add(above)
                above = self._above(above)
        return found

    def column(self, used: Iterable[int]) -> Column:
        """The bucket of each row in a table that uses these buckets."""
        code = F.xxhash64(self.col)
        root = F.pmod(code, F.lit(self.first))
        levels: list[list[int]] = []
        for bucket in sorted(self.split(used)):
            levels += [[] for _ in range(self.halvings(bucket) + 1 - len(levels))]
            levels[self.halvings(bucket)].append(bucket)

        def at(level: int) -> Column:
            if not level:
                return root
            return F.shiftleft(root + self.first, level) + F.shiftrightunsigned(code, 64 - level) - self.first

        found = at(len(levels))
        for level in range(len(levels) - 1, -1, -1):
            if len(levels[level]) < self.first << level:
                found = F.when(at(level).isin(levels[level]), found).otherwise(at(level))
        return found

    def parts(self, bucket: int, size: int) -> list[int]:
        """The buckets that take over from one of ``size`` bytes: itself, or its halves, their halves and so on."""
        times = ceil(log2(size / self.most_bytes)) if size > self.most_bytes else 0
        times = min(times, MOST_HALVINGS - self.halvings(bucket))
        start = (bucket + self.first << times) - self.first
        return list(range(start, start + (1 << times)))
