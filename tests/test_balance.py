"""Data skew tests: no partition gets over 25% of the rows, even with auto-broadcast and AQE skew joins disabled."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, spark_partition_id

from wordkin.matching import matches
from wordkin.operators import related
from wordkin.operators.partitioning import salted_join
from wordkin.sources.scratch import materialize


@pytest.fixture(autouse=True)
def plain_session(settings):
    settings(
        shuffle_partitions="16",
        autoBroadcastJoinThreshold="-1",
        adaptive_skewJoin_enabled="false",
        adaptive_forceOptimizeSkewedJoin="false",
    )


def count_rows_per_partition(df: DataFrame, weight: str = "1") -> list[int]:
    return [
        n
        for _, n in df.groupBy(spark_partition_id())
        .agg(expr(f"sum({weight})"))
        .collect()
    ]


@pytest.mark.parametrize(
    "pairs_of, n_directions",
    [(matches.all_best_matches, 2), (matches.mutual_best_matches, 1)],
)
def test_match_pairs_are_balanced_for_identical_vocabularies(
    spark, pairs_of, n_directions
):
    edges_df = spark.range(2000).selectExpr(
        "string(id) AS uid", "explode(array('tea', 'pot')) AS word"
    )
    counts = count_rows_per_partition(pairs_of(matches.prepare_profiles(edges_df)))
    assert 4 * max(counts) <= sum(counts) == n_directions * 1000 * 1999


def test_salted_join_spreads_hot_key_across_partitions(spark, settings):
    settings(adaptive_coalescePartitions_enabled="false")
    edges_df = spark.range(0, 90_000, 1, 24).selectExpr(
        "id AS uid", "if(id % 3 > 0, 'hot', string(id)) AS word"
    )
    word_counts_df = materialize(
        edges_df.groupBy("word").agg(count("*").alias("n_rows"))
    )
    counts = count_rows_per_partition(salted_join(edges_df, word_counts_df, ["word"]))
    assert 4 * max(counts) <= sum(counts) == 90_000


def test_word_pairs_are_balanced_for_large_vocabulary(spark):
    vocabularies_df = spark.range(1).selectExpr(
        "'wordy' AS uid", "sequence(5000L, 1L) AS codes"
    )
    counts = count_rows_per_partition(
        related.pair_with_more_frequent_words(vocabularies_df), weight="size(others)"
    )
    assert 4 * max(counts) <= sum(counts) == 2500 * 4999
