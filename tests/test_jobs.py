"""Tests for the batch jobs' output tables, including idempotency on reruns."""

import json
from pathlib import Path

import pytest

from tests.support import (
    RULES,
    SAMPLE_LINES,
    SAMPLE_POSTS,
    to_multiset,
    make_df,
    post,
    write_lines,
)
from wordkin import tables
from wordkin.jobs import daily, indexing, publishing, retraction, syncing
from wordkin.operators import indexes, lookups, vocabulary
from wordkin.sources import lines, schemas

EXPECTED_FORWARD_INDEX = {
    "1": "bo|coffee|hike|lover|nt|spark",
    "2": "coffee|https|joy|spark",
    "3": "42|caf|email|hike",
}


def posts(spark, *rows):
    return make_df(spark, rows, schemas.POST)


def test_build_indexes_upserts_by_key_and_is_idempotent(spark, store, tmp_path, capsys):
    indexing.build_indexes(
        write_lines(tmp_path / "first.json", SAMPLE_LINES), store, RULES
    )
    assert dict(store.read(tables.USER_VOCAB).collect()) == EXPECTED_FORWARD_INDEX
    assert "42|caf|email|hike" in capsys.readouterr().out
    assert [
        spark.table(name).count()
        for name in ("tweet", "tweet_info", "user_vocab", "vocab_user")
    ] == [10, 6, 3, 11]

    second_path = write_lines(
        tmp_path / "second.json", [json.dumps(post("200", "10", "coffee"))]
    )
    for _ in range(2):
        indexing.build_indexes(second_path, store, RULES, show=0)
    assert dict(store.read(tables.USER_VOCAB).collect()) == EXPECTED_FORWARD_INDEX | {
        "10": "coffee"
    }
    result_df = lookups.look_up_words(
        store.read(tables.VOCAB_USER), ["coffee", "hike", "unknown"]
    )
    assert to_multiset(result_df) == to_multiset(
        [("coffee", "10", 1), ("hike", "1|3", 2)]
    )
    assert to_multiset(
        lookups.look_up_users(indexing.read_forward_index(store), "10")
    ) == to_multiset([("10", "coffee", 1)])


def test_merge_keeps_forward_and_inverted_indexes_consistent(spark, store):
    indexing.rebuild_indexes(posts(spark, *SAMPLE_POSTS), store, RULES)
    new_posts_df = posts(spark, post("200", "3", "coffee tea"))
    changes_df = indexing.merge_indexes(new_posts_df, store, RULES).filter(
        "action != 'keep'"
    )
    assert {row.word: row.action for row in changes_df.collect()} == {
        **dict.fromkeys(["42", "caf", "email"], "delete"),
        **{"coffee": "update", "hike": "update", "tea": "insert"},
    }
    assert indexes.find_index_drift(
        indexing.read_forward_index(store), store.read(tables.VOCAB_USER)
    ).isEmpty()
    assert (
        indexing.merge_indexes(new_posts_df, store, RULES)
        .filter("action != 'keep'")
        .isEmpty()
    )


def test_incremental_update_is_idempotent_and_can_promote_excluded_word(spark, store):
    rules = vocabulary.VocabularyRules((), size=1)
    indexing.update_vocabularies(
        posts(spark, post("1", "1", "aa aa aa bb bb"), post("2", "2", "cc")),
        store,
        rules,
        "monday",
    )
    for _ in range(2):
        result_df = indexing.update_vocabularies(
            posts(spark, post("3", "1", "bb bb")), store, rules, "tuesday"
        )
        assert to_multiset(result_df) == to_multiset(
            [("1", "bb", 4, 2, True), ("2", "cc", 1, 0, False)]
        )


def test_daily_join_overwrites_previous_load_and_preserves_input_files(store, tmp_path):
    posts_path = write_lines(tmp_path / "posts.json", SAMPLE_LINES)
    daily.join_daily_files(
        posts_path, write_lines(tmp_path / "old.json", ["ed,stale"]), store
    )
    vocabulary_lines = ["ana,coffee|spark", "bo,joy,extra", "cy", "di,\\N", "zed,tea"]
    vocabulary_path = write_lines(tmp_path / "new.json", vocabulary_lines)
    joined_df = daily.join_daily_files(posts_path, vocabulary_path, store).drop("tid")
    assert to_multiset(joined_df) == to_multiset(
        [("ana", "coffee|spark")] * 3 + [("bo", "joy"), ("cy", None), ("di", None)]
    )
    assert len(list(tmp_path.glob("*.json"))) == 3


def test_vocabulary_export_overwrites_previous_snapshot(spark, store):
    daily.export_vocabularies(posts(spark, *SAMPLE_POSTS), store, RULES)
    new_posts_df = posts(
        spark, post("1", None, "tea pot", "ana"), post("2", "2", "tea", "a,b")
    )
    daily.export_vocabularies(new_posts_df, store, RULES)
    snapshot_dir = store.snapshot().text_folder(daily.VOCABULARY_SNAPSHOT)
    assert to_multiset(lines.read_vocabularies(spark, snapshot_dir)) == to_multiset(
        [("ana", "pot|tea")]
    )


def test_invalid_lines_are_quarantined_unchanged(spark, store, tmp_path):
    daily.validate_lines(
        lines.read_lines(spark, write_lines(tmp_path / "day.json", SAMPLE_LINES)), store
    )
    expected = [
        ("day.json", SAMPLE_LINES[-2], "incomplete"),
        ("day.json", SAMPLE_LINES[-1], "malformed"),
    ]
    assert to_multiset(daily.read_quarantined_lines(store)) == to_multiset(expected)


def test_upsert_overwrites_existing_values_with_nulls(spark, store):
    daily.upsert_post_info(
        posts(
            spark, post("1", "1", "first", description="kept?"), post("2", "2", "other")
        ),
        store,
    )
    for _ in range(2):
        daily.upsert_post_info(posts(spark, post("1", "1", None)), store)
    stored_df = store.read(tables.TWEET_INFO).select("tid", "tweet", "udesc")
    assert to_multiset(stored_df) == to_multiset(
        [("1", None, None), ("2", "other", None)]
    )


def test_ingest_preserves_shared_day_partitions_and_rerun_adds_no_duplicates(
    spark, store
):
    september_post = post("1", "1", "", created_at="Thu Oct 01 00:30:00 +0100 2015")
    daily.ingest_posts_by_day(
        posts(spark, september_post, september_post, post("2", "1", "")),
        store,
        "history",
    )
    daily.ingest_posts_by_day(
        posts(spark, september_post, post("3", "1", "")), store, "hist"
    )
    daily.ingest_posts_by_day(posts(spark, september_post), store, "hist")
    assert to_multiset(
        daily.describe_days(store).select("post_day", "n_posts")
    ) == to_multiset([("2015-09-30", 3), ("unknown", 1)])
    with pytest.raises(ValueError, match="name"):
        daily.ingest_posts_by_day(posts(spark, september_post), store, "a/b")


def test_retraction_matches_rebuild_without_deleted_posts_and_is_idempotent(
    spark, store
):
    rules = vocabulary.VocabularyRules((), size=1)
    history_df = posts(
        spark,
        *[post("1", "1", "aa aa")] * 2,
        post(None, "1", "aa bb bb"),
        post("3", "2", "cc"),
    )
    retraction.index_history(history_df, store, rules)
    deleted_ids_df = make_df(
        spark, [("1",), ("1",), ("3",), ("unknown",)], "id_str STRING"
    )
    expected = [
        ("1", "aa", "left", 5, 1),
        ("1", "bb", "entered", 2, 2),
        ("2", "cc", "left", 1, 0),
    ]
    assert to_multiset(
        retraction.retract(deleted_ids_df, history_df, store, rules)
    ) == to_multiset(expected)
    assert retraction.retract(deleted_ids_df, history_df, store, rules).isEmpty()
    assert to_multiset(retraction.read_term_counts(store)) == to_multiset(
        [("1", "aa", 1), ("1", "bb", 2)]
    )
    assert to_multiset(indexing.read_index_entries(store)) == to_multiset(
        [("user_vocab", "1", "bb"), ("vocab_user", "bb", "1")]
    )


def test_sync_writes_each_change_exactly_once_despite_checkpoint_loss(
    spark, store, tmp_path
):
    for index_rows in (
        [("1", "a|b"), ("2", None), ("3", "c")],
        [("1", "b|a"), ("2", None), ("4", None)],
    ):
        indexing.import_indexes(
            store, forward=make_df(spark, index_rows, "uid STRING, words STRING")
        )
    for checkpoint in ("first", "first", "lost"):
        syncing.sync_changes(
            store,
            syncing.SyncTarget(
                "orc", {"path": str(tmp_path / "out")}, str(tmp_path / checkpoint)
            ),
        )
    assert to_multiset(
        spark.read.orc(f"{tmp_path}/out/*").drop("index_name")
    ) == to_multiset(
        [(1, "1", "upsert", "a|b"), (1, "2", "upsert", None), (1, "3", "upsert", "c")]
        + [
            (2, "1", "upsert", "b|a"),
            (2, "3", "delete", None),
            (2, "4", "upsert", None),
        ]
    )


def test_published_tables_support_daily_join_in_plain_sql(spark, store):
    publishing.publish(store, "published", "monday", posts(spark, *SAMPLE_POSTS))
    assert spark.table("published.user_vocab").isEmpty()
    vocabularies_df = make_df(
        spark, [("ana", "coffee"), ("zed", "tea")], tables.DAILY_VOCAB.schema
    )
    script_path = publishing.publish(
        store, "published", "monday", posts(spark, *SAMPLE_POSTS[:3]), vocabularies_df
    )
    for statement in (
        Path(script_path)
        .read_text()
        .replace("`published`", "elsewhere")
        .split(";\n")[:-1]
    ):
        spark.sql(statement)
    joined_df = spark.sql(
        "SELECT v.* FROM elsewhere.user_vocab v JOIN elsewhere.tweets t ON v.user = t.user.screen_name"
    )
    assert to_multiset(joined_df) == to_multiset([("ana", "coffee")] * 2)
