"""Mergeable sketches: approximate distinct counts and quantiles.

Both aggregate partially on the map side and merge small fixed-size buffers in the shuffle,
so a key holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# HLL with 2^14 registers: about 0.8% standard error on large counts. Below a few hundred
# distinct values the sketch still holds exact coupons, so small counts come out exact.
HLL_LG_K = 14

# Rank error of the quantile summary is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Distinct-count estimate of ``col`` (nulls ignored) from a HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_quantiles(
    col: str | Column, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY
) -> Column:
    """Array of approximate quantiles of ``col`` from a Greenwald-Khanna summary."""
    return F.percentile_approx(col, list(probabilities), accuracy)
