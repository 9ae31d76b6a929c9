"""Finding and removing bad rows: repeated keys, missing fields, duplicates, known bad ids.

Repeated keys are found with an aggregate, which Spark combines on the map side, so a key
repeated a billion times reaches the reducer as one partial count per task. Nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.expressions import any_null, fingerprint
from tablelens.operators.windows import number_rows
from tablelens.sources.storage import storage_root


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` that occur more than once."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(key)
    )


def purge_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Remove every row whose non-NULL ``key`` repeats, the first copy included.

    Rows with a NULL key all survive. Keys 1, 1, 2, NULL, NULL leave 2, NULL, NULL.
    """
    return df.join(repeated_keys(df, key), on=key, how="left_anti")


def rows_with_repeated_key(df: DataFrame, key: str) -> DataFrame:
    """The rows ``purge_repeated_keys`` removes: every row whose non-NULL key repeats."""
    return df.join(repeated_keys(df, key), on=key, how="left_semi")


def keep_first_per_key(df: DataFrame, key: str, order_by: str | None = None) -> DataFrame:
    """Keep one row per non-NULL ``key``; rows with a NULL key are all kept.

    Without ``order_by`` any one row of each key is kept, whole. With it, the row with the
    smallest ``order_by`` is kept. Both are aggregates with map-side combining, so a hot
    key costs no more than any other.
    """
    keyed = df.where(F.col(key).isNotNull())
    others = [c for c in df.columns if c != key]
    row = F.struct(*others)
    pick = F.any_value(row) if order_by is None else F.min_by(row, F.col(order_by))
    first = keyed.groupBy(key).agg(pick.alias("_row")).select(key, "_row.*").select(*df.columns)
    return first.unionByName(df.where(F.col(key).isNull()))


def dedup(df: DataFrame, key: str, keep: str = "none", order_by: str | None = None) -> DataFrame:
    """Remove repeated non-NULL ``key`` values; rows with a NULL key are all kept.

    ``keep="none"`` removes every copy of a repeated key (``purge_repeated_keys``);
    ``keep="first"`` keeps one row per key, the one with the smallest ``order_by`` when
    given (``keep_first_per_key``).
    """
    if keep == "none":
        return purge_repeated_keys(df, key)
    if keep == "first":
        return keep_first_per_key(df, key, order_by)
    raise ValueError(f"keep must be 'none' or 'first', not {keep!r}")


def incomplete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows in which any of ``cols`` is NULL; an empty or blank string is present."""
    return df.where(any_null(cols))


def exclude_rows(df: DataFrame, key: str, ids: Iterable | DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is one of ``ids``; rows with a NULL key are dropped too.

    ``ids`` is a short literal list, or a DataFrame of ids (one column) for long lists,
    which is applied as an anti join.
    """
    if isinstance(ids, DataFrame):
        id_col = ids.columns[0]
        bad = ids.select(F.col(id_col).alias(key)).where(F.col(key).isNotNull())
        return df.where(F.col(key).isNotNull()).join(bad, on=key, how="left_anti")
    return df.where(~F.col(key).isin(list(ids)))


def update(
    df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None
) -> DataFrame:
    """Set columns to new values, in every row or only where ``where`` is true."""
    if where is None:
        return df.withColumns(dict(assignments))
    return df.withColumns(
        {c: F.when(where, v).otherwise(F.col(c)) for c, v in assignments.items()}
    )


def duplicate_rows(
    df: DataFrame,
    cols: Sequence[str],
    id_col: str,
    exact: bool = False,
    fingerprint_name: str = "unique_id",
    rank_name: str = "row_rank",
) -> DataFrame:
    """Second and later rows of each group of equal content, numbered by ascending ``id_col``.

    With ``exact=False`` rows are grouped by the concatenated text of ``cols``
    (``fingerprint``), collisions included, and the output is the fingerprint, the id and
    the rank. With ``exact=True`` rows are grouped by the columns themselves (NULL equal to
    NULL) and the output is those columns, the id and the rank.

    Only groups with more than one row are numbered: their keys are found with a
    map-side-combined count and the rows are picked with a semi join. Numbering spreads a
    large group over many tasks (``number_rows``).
    """
    if exact:
        keyed = df.select(*cols, id_col)
        group = list(cols)
    else:
        keyed = df.select(fingerprint(*cols).alias(fingerprint_name), id_col)
        group = [fingerprint_name]
    dup_keys = (
        keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    )
    renamed = dup_keys.select(*[F.col(c).alias(f"_d{i}") for i, c in enumerate(group)])
    cond = [F.col(c).eqNullSafe(F.col(f"_d{i}")) for i, c in enumerate(group)]
    # Stored first: numbering reads its rows twice, once to sample their order.
    storage_root(df.sparkSession)
    in_dups = keyed.join(renamed, on=cond, how="left_semi").checkpoint()
    numbered = number_rows(in_dups, group, [id_col], name=rank_name)
    return numbered.where(F.col(rank_name) > 1)
