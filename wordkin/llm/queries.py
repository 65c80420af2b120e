"""Named queries that run each corpus operator on the full tables in a data directory.

Queries read the ``documents``, ``labels`` and ``embeddings`` tables and return digests instead of long values. Tokenizer
files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, format_string, sha2, size

from wordkin.llm import (
    byte_bpe,
    embedding_dedup,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    spans,
    token_files,
    toxicity,
)
from wordkin.llm.tokenizing import Tokenizer
from wordkin.sources.scratch import scratch_path

MIN_SCORE = 0.3


@dataclass(frozen=True)
class HoldoutFold:
    """Holds out the labels in ``column`` where ``crc32(str(doc_id)) % modulus == remainder``."""

    column: str
    modulus: int
    remainder: int

    def is_held_out(self) -> Column:
        return (
            crc32(col("doc_id").cast("string").cast("binary")) % self.modulus
            == self.remainder
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_table(spark, data_dir, "labels").filter(~self.is_held_out())
        return labels.select("doc_id", col(self.column).alias("label"))

    def report(self, scores: DataFrame) -> DataFrame:
        predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
        return scores.select(
            "doc_id", self.is_held_out().alias("held_out"), "score", predicted
        )


QUALITY_FOLD = HoldoutFold("quality", modulus=5, remainder=0)
TOXICITY_FOLD = HoldoutFold("toxic", modulus=4, remainder=2)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component (Hamming distance <= 2)."""
    groups = simhash.near_duplicates(
        read_table(spark, data_dir), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label neighbours (cosine similarity >= 0.98) and its connected component."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and outlier checks for its language and source."""
    results = quality_rules.assess(read_table(spark, data_dir))
    return results.withColumn("outliers", array_join("outliers", ",")).drop(
        "n_lines", "n_capitals"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained on 80% of the labels."""
    return QUALITY_FOLD.report(
        quality_classifier.score(
            read_table(spark, data_dir), train_quality_model(spark, data_dir)
        )
    )


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    return quality_classifier.fit(
        read_table(spark, data_dir), QUALITY_FOLD.training_labels(spark, data_dir)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong secret counts by kind, and all its spans, including paired weak matches."""
    return _build_span_report(
        secret_scan.scan(read_table(spark, data_dir)), secret_scan.STRONG_KINDS
    )


def huffman_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as Huffman-coded token ids, then read back each one's offset, token count and checksum."""
    path = scratch_path(spark, "tokens")
    tokenizer = Tokenizer.from_file(_tokenizer_path(tokenizer_dir, "word_bpe_49k.json"))
    token_files.write(read_table(spark, data_dir), path, tokenizer, end_id=1)
    return token_files.read(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic after deobfuscation, from a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir)
    model = toxicity.fit(docs, TOXICITY_FOLD.training_labels(spark, data_dir))
    return TOXICITY_FOLD.report(toxicity.score(docs, model))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.from_ranks_file(
        _tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    return byte_bpe.round_trip(read_table(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, and all its spans, including terms that could re-identify the PII."""
    return _build_span_report(pii.scan(read_table(spark, data_dir)), pii.ENTITY_KINDS)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into sequences of at most 1,024 tokens, and return each piece's sequence and offset."""
    return build_packing_plan(read_table(spark, data_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    tokenizer = Tokenizer.from_file(_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"))
    pieces = packing.split_into_pieces(docs, tokenizer, end_id=2, capacity=1024)
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=1024
    )


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> Path:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return Path(tokenizer_dir, name)


def _build_span_report(scanned: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(spans.format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        spans.format_spans(col("spans")).alias("spans"),
    )
