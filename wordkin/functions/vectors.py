"""Vector arithmetic on short arrays, unrolled into per-element SQL expressions so that it supports codegen."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, lit, sqrt


def vector(size: int, element_sql: Callable[[int], str]) -> Column:
    """Build an array whose i-th element is the SQL expression ``element_sql(i)``, which may be an aggregate."""
    return expr(f"array({', '.join(element_sql(i) for i in range(size))})")


def total(size: int, element_sql: Callable[[int], str]) -> Column:
    return expr(_sum_sql([element_sql(i) for i in range(size)]))


def l1_normalize(df: DataFrame, column: str, size: int) -> DataFrame:
    """Scale each array so that its elements sum to 1."""
    with_sum = df.withColumn("_sum", total(size, lambda i: f"{column}[{i}]"))
    return with_sum.withColumn(
        column, vector(size, lambda i: f"{column}[{i}] / _sum")
    ).drop("_sum")


def l2_normalize(df: DataFrame, column: str, size: int) -> DataFrame:
    """Scale each array to unit L2 norm, in single precision. Zero vectors remain zero."""
    norm = greatest(
        sqrt(total(size, lambda i: f"{column}[{i}] * {column}[{i}]")), lit(1e-12)
    )
    normalized = vector(size, lambda i: f"float({column}[{i}] / _length)")
    return df.withColumn("_length", norm).withColumn(column, normalized).drop("_length")


def sum_columns(
    df: DataFrame, size: int, element_sql: Callable[[int], str]
) -> list[float]:
    """Sum each of the ``size`` expressions over all rows and collect the results to the driver."""
    return df.select(
        vector(size, lambda i: f"coalesce(sum(double({element_sql(i)})), 0)")
    ).first()[0]


def to_sql_literals(numbers: Iterable[float]) -> list[str]:
    return [f"double('{float(number)!r}')" for number in numbers]


def _sum_sql(terms: list[str]) -> str:
    """Build a SQL sum as a balanced tree to keep the expression depth small for the query planner."""
    middle = len(terms) // 2
    return (
        f"({_sum_sql(terms[:middle])} + {_sum_sql(terms[middle:])})"
        if middle
        else terms[0]
    )
