"""Distinct counts, exact and by sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cardinalities(
    df: DataFrame, cols: Mapping[str, str], by: Sequence[str | Column] = ()
) -> DataFrame:
    """Exact distinct counts of non-NULL values, ``{output name: column}``, global or grouped.

    A global count returns one row even for an empty input. Several distinct counts are
    planned as one expand plus two-level aggregation; low-cardinality columns shrink in the
    map-side partial aggregate before the shuffle.
    """
    measures = [F.count_distinct(F.col(c)).alias(name) for name, c in cols.items()]
    if by:
        return df.groupBy(*by).agg(*measures)
    return df.agg(*measures)


def approx_cardinalities(
    df: DataFrame,
    cols: Mapping[str, str],
    by: Sequence[str | Column] = (),
    lg_config_k: int = 14,
) -> DataFrame:
    """Sketch-based distinct counts of non-NULL values (HyperLogLog, 2^lg_config_k buckets).

    With the default 2^14 buckets the relative standard error is about 0.8%; small sets
    are counted exactly by the sketch's list mode, and an empty set gives 0. One pass and
    one shuffle of compact, mergeable sketches, however many distinct values there are.
    """
    measures = [
        F.hll_sketch_estimate(
            # Sketches ignore empty strings, so they get hashes; NULLs stay out.
            F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), lg_config_k)
        ).alias(name)
        for name, c in cols.items()
    ]
    if by:
        return df.groupBy(*by).agg(*measures)
    return df.agg(*measures)
