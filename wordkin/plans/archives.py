"""Queries that extract, ingest and index the monthly archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wordkin import tables
from wordkin.jobs import archiving
from wordkin.operators.posts import project_posts
from wordkin.plans.workspace import create_temp_store
from wordkin.sources import archives, schemas
from wordkin.sources.archives import MONTH_COLUMNS
from wordkin.sources.corpus import Corpus
from wordkin.sources.lines import parse_post_lines
from wordkin.sources.scratch import materialize, scratch_path


def archive_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending months and return their archive, file and line counts."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    archiving.mark_ingested(corpus.scan("landed_months"), store)
    return archiving.ingest(corpus.scan("archives"), store)


def pending_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months whose archives have not been ingested yet."""
    corpus = Corpus(spark, data_dir)
    archive_counts = (
        corpus.scan("archives")
        .groupBy(MONTH_COLUMNS)
        .agg(count("*").alias("n_archives"))
    )
    return archiving.filter_pending_archives(
        archive_counts, corpus.scan("landed_months")
    )


def archive_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archive line with its source. Unreadable inputs are logged and skipped."""
    records = materialize(
        archives.read_archive_records(Corpus(spark, data_dir).scan("archives"))
    )
    archiving.log_archive_errors(records)
    return archives.select_lines(records).drop(*MONTH_COLUMNS)


def ingest_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readable and unreadable compressed files in each month's archives."""
    counts = archives.count_by_month(
        archives.read_archive_records(Corpus(spark, data_dir).scan("archives"))
    )
    return counts.select(*MONTH_COLUMNS, "n_files", "bad_files")


def bz2_tree_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archives into a directory tree and read posts from its compressed files."""
    root = scratch_path(spark, "tree")
    archives.unpack(Corpus(spark, data_dir).scan("archives"), root)
    posts = parse_post_lines(
        archives.select_lines(archives.read_tree(spark, root)),
        schemas.POST_TEXT,
        keep=["file_path"],
    )
    projected_posts = project_posts(posts, ["file_path", "lang"]).filter(
        "tid IS NOT NULL"
    )
    return projected_posts.select("file_path", "tid", "uid", "lang", "tweet")


def land_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all archive lines partitioned by year and month, and return each month's size."""
    archives_df = Corpus(spark, data_dir).scan("archives")
    store = create_temp_store(spark)
    archiving.land(archives_df, store, archiving.list_months(archives_df))
    return archiving.describe_months(store).drop("load_no")


def archive_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every month, reload the latest with only its posts, and return each month's size."""
    archives_df = Corpus(spark, data_dir).scan("archives")
    store = create_temp_store(spark)
    months = archiving.list_months(archives_df)
    archiving.land(archives_df, store, months)
    archiving.land(
        archives_df, store, months[-1:], load_no=2, clean=archiving.only_posts
    )
    return archiving.describe_months(store)


def archive_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one forward index per month from the archives."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    archiving.index_months(corpus.scan("archives"), store, corpus.rules())
    return store.read(tables.MONTHLY_INDEX)
