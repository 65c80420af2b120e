"""Per-group operations that stay balanced when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    row_number,
    sort_array,
    struct,
    substring,
    when,
)

from wordkin.functions.lists import SEPARATOR, encode_list


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str | None = None,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in the ``rank`` column if given.

    Spark also applies this limit before the shuffle, so each task sends at most ``limit`` rows for a hot key.
    """
    rank_col = rank or "_position"
    rank_expr = (F.rank() if with_ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    top_rows = df.withColumn(rank_col, rank_expr).filter(col(rank_col) <= limit)
    return top_rows if rank else top_rows.drop(rank_col)


def max_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of ``value_cols`` for each key, with nulls ordered lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*value_cols)).alias("greatest"))
        .select(*keys, "greatest.*")
    )


def collect_sorted_lists(
    df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    output_col: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Collect each key's items into the sorted list ``output_col``, with its length in ``n_<output_col>``.

    Items must be distinct per key. They are bucketed by two-character prefix, so a long list is sorted and encoded
    across many tasks and the final step only concatenates the sorted runs. ``sum_cols`` are summed per key, including
    rows with a null item.
    """
    count_col = f"n_{output_col}"
    sorted_runs = df.groupBy(*keys, substring(item_col, 1, 2).alias("start")).agg(
        when(count(item_col) > 0, encode_list(collect_list(item_col))).alias("run"),
        count(item_col).alias(count_col),
        *(F.sum(column).alias(column) for column in sum_cols),
    )
    return sorted_runs.groupBy(*keys).agg(
        array_join(
            sort_array(collect_list(struct("start", "run")))["run"], SEPARATOR
        ).alias(output_col),
        *(F.sum(column).alias(column) for column in (count_col, *sum_cols)),
    )
