"""Jobs that ingest and index monthly archives."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, octet_length

from wordkin import tables
from wordkin.operators import vocabulary
from wordkin.operators.indexes import build_forward_index
from wordkin.operators.posts import has_text_key, parse_posts, texts
from wordkin.sources import archives as tar
from wordkin.sources import schemas
from wordkin.sources.archives import MONTH_COLUMNS
from wordkin.sources.lines import parse_post_lines
from wordkin.sources.scratch import materialize
from wordkin.sources.store import Transaction, Store

log = logging.getLogger(__name__)

Month = tuple[int, int]


def list_months(df: DataFrame) -> list[Month]:
    """Return the distinct ``(year, month)`` partition values in ascending order."""
    return sorted(
        tuple(month) for month in df.select(MONTH_COLUMNS).distinct().collect()
    )


def filter_pending_archives(
    archives: DataFrame, ingested_months: DataFrame
) -> DataFrame:
    """Return the archives whose month is not in ``ingested_months``."""
    return archives.join(ingested_months, MONTH_COLUMNS, "left_anti")


def mark_ingested(months: DataFrame, store: Store) -> None:
    """Mark months that are already stored elsewhere as ingested, so that ingestion skips them."""
    with store.load() as txn:
        _upsert_ingested_months(months, txn, load_no=0)


def ingest(archives: DataFrame, store: Store, months_per_load: int = 6) -> DataFrame:
    """Ingest the pending months and return their archive, file and line counts.

    Each load commits its lines and ingestion markers in one transaction, so a restart resumes with the remaining months.
    """
    months = list_months(
        filter_pending_archives(
            archives.select(MONTH_COLUMNS), store.read(tables.LANDED_MONTHS)
        )
    )
    for start in range(0, len(months), months_per_load):
        land(archives, store, months[start : start + months_per_load])
    return tar.count_by_month(
        store.read(tables.ARCHIVE_RECORDS).filter(_build_month_filter(months))
    )


def land(
    archives: DataFrame,
    store: Store,
    months: Sequence[Month],
    load_no: int = 1,
    clean: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Overwrite the partitions for ``months`` with their archive records, applying ``clean`` first if given."""
    selected_archives = archives.filter(_build_month_filter(months))
    records = tar.read_archive_records(selected_archives)
    with store.load() as txn:
        txn.replace_partitions(
            tables.ARCHIVE_RECORDS, clean(records) if clean else records, emptied=months
        )
        _upsert_ingested_months(selected_archives, txn, load_no)
    log_archive_errors(
        store.read(tables.ARCHIVE_RECORDS).filter(_build_month_filter(months))
    )


def log_archive_errors(records: DataFrame) -> None:
    error_paths = tar.select_errors(records).select(
        concat_ws("/", "archive_name", "member").alias("name")
    )
    n_errors, example = error_paths.selectExpr("count(*)", "min(name)").first()
    if n_errors:
        log.warning(
            "%d archives or members are unreadable, among them %s", n_errors, example
        )


def only_posts(records: DataFrame) -> DataFrame:
    """Drop the lines that are notices or not JSON objects."""
    parsed = parse_posts(records, "line", "text STRING")
    return parsed.filter(col("line").isNull() | has_text_key("line")).select(
        records.columns
    )


def read_stored_lines(store: Store) -> DataFrame:
    return tar.select_lines(store.read(tables.ARCHIVE_RECORDS))


def read_archive_errors(store: Store) -> DataFrame:
    return tar.select_errors(store.read(tables.ARCHIVE_RECORDS))


def describe_months(store: Store) -> DataFrame:
    """Return ``(archive_year, archive_month, load_no, n_lines, n_bytes)`` for each month with stored lines."""
    n_bytes = F.sum(octet_length("line")).alias("n_bytes")
    sizes = (
        read_stored_lines(store)
        .groupBy(MONTH_COLUMNS)
        .agg(count("*").alias("n_lines"), n_bytes)
    )
    return store.read(tables.LANDED_MONTHS).join(sizes, MONTH_COLUMNS)


def index_months(
    archives: DataFrame, store: Store, rules: vocabulary.VocabularyRules
) -> None:
    """Write a forward index for each archive month, overwriting that month's existing partition."""
    keys = [*MONTH_COLUMNS, "uid"]
    posts = parse_post_lines(
        tar.select_lines(tar.read_archive_records(archives)),
        schemas.POST_TEXT,
        keep=MONTH_COLUMNS,
    )
    post_texts = materialize(
        texts(posts, rules.lang, keep=MONTH_COLUMNS).select(*keys, "tweet", "udesc")
    )
    edges = vocabulary.select_top_terms(
        vocabulary.term_counts(post_texts, rules, keys), rules.size, keys
    )
    index = build_forward_index(edges, keys).join(
        post_texts.groupBy(keys).agg(count("*").alias("n_posts")), keys
    )
    with store.load() as txn:
        txn.replace_partitions(
            tables.MONTHLY_INDEX,
            index.hint("rebalance", *MONTH_COLUMNS),
            emptied=list_months(archives),
        )


def _upsert_ingested_months(months: DataFrame, txn: Transaction, load_no: int) -> None:
    txn.upsert(
        tables.LANDED_MONTHS,
        months.select(MONTH_COLUMNS).distinct().withColumn("load_no", lit(load_no)),
    )


def _build_month_filter(months: Sequence[Month]) -> Column:
    predicates = (
        f"(archive_year = {year:d} AND archive_month = {month:d})"
        for year, month in months
    )
    return expr(" OR ".join(predicates) or "false")
