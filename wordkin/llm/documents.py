"""Helpers for reading document columns and for applying filters and span replacements to document rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    size,
    struct,
    when,
    xxhash64,
)

from wordkin.llm import spans
from wordkin.operators.partitioning import lookup_join
from wordkin.sources.scratch import materialize


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the text column, replacing nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), text())


def row_key(*extra_cols: Column) -> Column:
    """Build a composite key from the id, text and ``extra_cols`` to distinguish rows with null or duplicate ids."""
    return struct(doc_id(), xxhash64("text", *extra_cols).alias("digest")).alias("key")


def keyed(docs: DataFrame, key: Column) -> DataFrame:
    """Return ``(key, row)``. Nesting the input columns in ``row`` avoids name collisions with intermediate columns."""
    return docs.select(key, struct("*").alias("row"))


def exclude_by_key(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` does not appear in the ``key`` column of ``excluded_keys``."""
    key_counts = materialize(
        excluded_keys.groupBy("key").agg(count("*").alias("n_rows"))
    )
    return lookup_join(keyed(docs, key), key_counts, ["key"], "left_anti").select(
        "row.*"
    )


def replace_spans(
    docs: DataFrame,
    key: Column,
    spans_by_key: DataFrame,
    replacement: Callable[[Column], Column],
) -> DataFrame:
    """Replace the text spans listed in ``(key, n_rows, spans)``, updating ``n_chars`` on those rows if present."""
    joined = lookup_join(keyed(docs, key), spans_by_key, ["key"], "left")
    row, matched_spans = col("row"), col("spans")
    joined = joined.withColumn(
        "row",
        row.withField("text", spans.rewrite(row["text"], matched_spans, replacement)),
    )
    if "n_chars" in docs.columns:
        length = F.length(row["text"]).cast(docs.schema["n_chars"].dataType)
        n_chars = when(size(matched_spans) > 0, length).otherwise(row["n_chars"])
        joined = joined.withColumn("row", row.withField("n_chars", n_chars))
    return joined.select("row.*")
