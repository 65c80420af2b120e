"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the last preserve the
``documents`` schema. Each stage's output is written as Parquet to the shared checkpoint directory and read back.
Stages that run Python lower the session's Arrow batch size, since they share executors whose heap is already full.

The first stage drops null and empty texts, and the third drops duplicate rows. Null ids, languages and sources pass
through, as do extra columns of any name. Empty input produces empty output. See each operator's module for details.
"""

from pyspark.sql import DataFrame, SparkSession

from wordkin.llm import (
    quality_classifier,
    quality_rules,
    queries,
    secret_scan,
    simhash,
    tasks,
)
from wordkin.sources.scratch import scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outliers for their language and source."""
    return quality_rules.keep_good(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-scoring documents. The model trains on the documents in ``sf_dir``, including negative examples."""
    tasks.limit_batch_size(spark)
    return quality_classifier.filter_documents(
        docs, queries.train_quality_model(spark, sf_dir), queries.MIN_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    tasks.limit_batch_size(spark)
    return simhash.deduplicate(docs, shingle_words=3, radius=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, without dropping any documents."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and assign each an offset in a sequence of at most 1,024 tokens."""
    tasks.limit_batch_size(spark)
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
