"""Top-k helpers with a stable tie-break.

Rankings sort by count descending and break ties by name ascending in
code-point order, NULL last, so every engine returns the same list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(count_col: str, name_col: str):
    return [F.col(count_col).desc(), F.col(name_col).asc_nulls_last()]


def top_k(df: DataFrame, count_col: str, name_col: str, k: int = 10) -> DataFrame:
    """The ``k`` first rows by count then name, numbered 1..k in ``rank``.

    The limit is planned as a take-ordered (each task keeps its own top k).
    The numbering sorts those ``k`` rows as one array and explodes it with
    positions, so no window spans the whole input.
    """
    top = df.orderBy(*_order(count_col, name_col)).limit(k)
    key = F.struct(
        (-F.col(count_col)).alias("__by_count"),
        F.col(name_col).isNull().alias("__null_name"),
        F.col(name_col).alias("__by_name"),
        F.struct(*[F.col(c) for c in df.columns]).alias("__row"),
    )
    ranked = top.agg(F.array_sort(F.collect_list(key)).alias("__top")).select(
        F.posexplode("__top").alias("__pos", "__entry")
    )
    return ranked.select(
        (F.col("__pos") + 1).cast("int").alias("rank"),
        *[F.col(f"__entry.__row.{c}").alias(c) for c in df.columns],
    )


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], count_col: str, name_col: str, k: int = 10
) -> DataFrame:
    """The ``k`` first rows of each group by count then name, with ``rank``."""
    w = Window.partitionBy(*groups).orderBy(*_order(count_col, name_col))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
