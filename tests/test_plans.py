"""Test the physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import RULES, make_df, get_physical_plan
from wordkin import tables
from wordkin.jobs import indexing
from wordkin.matching import matches, search
from wordkin.operators import lookups
from wordkin.operators.partitioning import broadcast_if_small, splittable
from wordkin.operators.vocabulary import build_vocabulary_edges
from wordkin.sources.corpus import INPUT_TASKS, Corpus
from wordkin.streaming.feed import parse_valid_posts


def test_index_build_uses_pushdown_and_avoids_python_udfs(spark, data_dir):
    plan = get_physical_plan(
        build_vocabulary_edges(Corpus(spark, data_dir).table("posts"), RULES)
    )
    assert (
        "ReadSchema: struct<lang:string,text:string,user:struct<id_str:string,description:string>>"
        in plan
    )
    assert "EqualTo(lang,en)" in plan
    assert "partial_count" in plan and "row_number(), 100, Partial" in plan
    assert plan.count("split(") == 1
    assert "Python" not in plan and "lambdafunction" not in plan


def test_regular_message_is_parsed_once_without_python_udfs(spark, data_dir):
    plan = get_physical_plan(
        parse_valid_posts(Corpus(spark, data_dir).scan("feed_messages"))
    )
    assert plan.count("from_json(StructField(entries") == 1
    assert "Python" not in plan


def test_raw_input_is_repartitioned_only_when_configured(spark, data_dir):
    session = spark.newSession()
    assert "Exchange" not in get_physical_plan(Corpus(session, data_dir).table("posts"))
    session.conf.set(INPUT_TASKS, "5")
    assert "RoundRobinPartitioning(5)" in get_physical_plan(
        Corpus(session, data_dir).table("posts")
    )


@pytest.mark.parametrize(
    "table, column",
    [
        (tables.TERM_COUNTS, "uid"),
        (tables.LIVE_POSTINGS, "code"),
        (tables.LIVE_VOCAB, "uname"),
        (tables.WINDOW_SPEAKERS, "window_ms"),
        (tables.RECENT_POSTS, "time"),
    ],
)
def test_read_by_key_prunes_shard_partitions(spark, store, table, column):
    exprs = (
        f"id * {tables.HOUR_US} AS {name}" if name == column else f"1 AS {name}"
        for name in table.fields.names
    )
    with store.load() as load:
        load.replace(table, spark.range(6).selectExpr(*exprs))
    filtered_df = store.snapshot().read(
        table, only=store.read(table).select(column).orderBy(column).limit(1)
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*\(shard#\d+L = \d+\)",
        get_physical_plan(filtered_df),
    )
    assert filtered_df.count() == 1


def test_lookup_pushes_key_filter_to_every_scan_of_upserted_table(spark, store):
    for uid in "12":
        with store.load() as load:
            load.upsert(
                tables.USER_VOCAB,
                make_df(spark, [(uid, "tea")], tables.USER_VOCAB.schema),
            )
    plan = get_physical_plan(
        lookups.look_up_users(indexing.read_forward_index(store), "1")
    )
    assert plan.count("EqualTo(user,1)") == plan.count("FileScan")


@pytest.mark.parametrize(
    "prepare, is_split", [(splittable, True), (lambda totals: totals, False)]
)
def test_splittable_enables_skew_join_with_aggregate(
    spark, settings, prepare, is_split
):
    settings(
        autoBroadcastJoinThreshold="-1",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
        adaptive_skewJoin_skewedPartitionFactor="2",
        adaptive_advisoryPartitionSizeInBytes="100k",
    )
    skewed_df = spark.range(0, 120_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    joined_df = skewed_df.join(prepare(skewed_df.groupBy("key").count()), "key").agg(
        F.max("value"), F.max("count")
    )
    joined_df.collect()
    assert ("skew=true" in get_physical_plan(joined_df)) == is_split


@pytest.mark.parametrize(
    "max_bytes, join", [(2000, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_size_limit(spark, monkeypatch, max_bytes, join):
    monkeypatch.setattr("wordkin.operators.partitioning.MAX_BROADCAST_BYTES", max_bytes)
    small_df = make_df(
        spark,
        [(1, "x" * 500, [0.0] * 100), (2, None, None)],
        "id BIGINT, word STRING, means ARRAY<DOUBLE>",
    )
    assert join in get_physical_plan(
        spark.range(5).join(broadcast_if_small(small_df), "id")
    )


def test_duplicate_vocabularies_and_hot_key_do_not_cause_join_explosion(spark):
    duplicate_vocab_expr = "transform(sequence(1, 30), n -> concat('template', n))"
    hot_key_vocab_expr = "array('popular', concat('pair', id DIV 3), concat('own', id))"
    edges = spark.range(9000).selectExpr(
        "string(id) AS uid",
        f"explode(if(id % 3 = 0, {duplicate_vocab_expr}, {hot_key_vocab_expr})) AS word",
    )
    profiles = matches.prepare_profiles(edges)
    links = search.find_links(
        profiles, profiles, search.compute_seed_thresholds(profiles, profiles, 10)
    )
    assert "Cartesian" not in get_physical_plan(
        links
    ) and "NestedLoop" not in get_physical_plan(links)
    assert links.count() == 6000 + 2
    assert dict(matches.best_matches(profiles).groupBy("n_tied").count().collect()) == {
        2999: 3000,
        1: 6000,
    }
