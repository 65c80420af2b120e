"""Forward (user to words) and inverted (word to users) indexes over ``(uid, word)`` edges.

Matching always works on edges. The one-row-per-key lists exist for serving and export.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    row_number,
    when,
)

from wordkin.functions.lists import decode_list, encode_list
from wordkin.functions.text import ascii_lower
from wordkin.operators.grouping import collect_sorted_lists
from wordkin.operators.partitioning import salted_join
from wordkin.sources.scratch import materialize

PREVIEW_ROWS = 20


def build_forward_index(edges: DataFrame, by: Sequence[str] = ("uid",)) -> DataFrame:
    """Aggregate each size-capped vocabulary into ``words`` and ``n_words``."""
    return edges.groupBy(*by).agg(
        encode_list(collect_list("word")).alias("words"), count("*").alias("n_words")
    )


def build_inverted_index(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each word's edges into the posting list ``users`` and its length ``n_users``."""
    return collect_sorted_lists(edges, [*by, "word"], "uid", "users")


def build_paged_inverted_index(edges: DataFrame, page_size: int = 10_000) -> DataFrame:
    """Build the inverted index as ``(word, page, n_pages, users, n_users)``, with about ``page_size`` users per page.

    Use this for serving when the longest posting list no longer fits in a single value.
    """
    word_counts = materialize(edges.groupBy("word").agg(count("*").alias("n_rows")))
    page = expr("int(bigint(conv(substring(md5(uid), 1, 8), 16, 10)) % n_pages)")
    return (
        salted_join(edges, word_counts, ["word"])
        .withColumn("n_pages", ceil(col("n_rows") / page_size).cast("int"))
        .groupBy("word", page.alias("page"), "n_pages")
        .agg(
            encode_list(collect_list("uid")).alias("users"), count("*").alias("n_users")
        )
    )


def explode_forward_index(index: DataFrame) -> DataFrame:
    """Explode ``(uid, words)`` rows into edges."""
    return index.select("uid", explode(decode_list("words")).alias("word"))


def explode_inverted_index(index: DataFrame) -> DataFrame:
    """Explode ``(word, users)`` rows into edges."""
    return index.select(explode(decode_list("users")).alias("uid"), "word")


def compare_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(uid, word, change)`` for every edge in either input: 1 if added, -1 if removed, 0 if unchanged."""
    deltas = old.selectExpr("uid", "word", "-1 AS change").union(
        new.selectExpr("uid", "word", "1")
    )
    return deltas.groupBy("uid", "word").agg(F.sum("change").alias("change"))


def diff_inverted_index(inverted_index: DataFrame, edges: DataFrame) -> DataFrame:
    """Diff the index against ``edges``, returning each word's new posting list, added/removed counts and action."""
    edge_changes = compare_edges(
        explode_inverted_index(inverted_index), edges
    ).selectExpr(
        "word",
        "if(change >= 0, uid, NULL) AS uid",
        "int(change > 0) AS n_added",
        "int(change < 0) AS n_removed",
        "0 AS n_stored",
    )
    stored_keys = inverted_index.selectExpr("word", "NULL", "0", "0", "1")
    postings = collect_sorted_lists(
        edge_changes.union(stored_keys),
        ["word"],
        "uid",
        "users",
        ["n_added", "n_removed", "n_stored"],
    )
    action_sql = """CASE WHEN n_users = 0 THEN 'delete' WHEN n_stored = 0 THEN 'insert'
                     WHEN n_added + n_removed = 0 THEN 'keep' ELSE 'update' END"""
    return postings.selectExpr(
        "word",
        "if(n_users > 0, users, NULL) AS users",
        "n_added",
        "n_removed",
        f"{action_sql} AS action",
    )


def find_index_drift(forward_index: DataFrame, inverted_index: DataFrame) -> DataFrame:
    """Return ``(uid, word, missing_from, key_present)`` for each edge present in only one of the two indexes."""
    mismatches = compare_edges(
        explode_inverted_index(inverted_index), explode_forward_index(forward_index)
    ).filter("change != 0")
    missing_edges = mismatches.selectExpr(
        "uid",
        "word",
        "if(change > 0, 'vocab_user', 'user_vocab') AS missing_from",
        "if(change > 0, word, uid) AS key",
    )
    index_keys = forward_index.selectExpr(
        "'user_vocab' AS missing_from", "uid AS key", "true AS found"
    ).union(inverted_index.selectExpr("'vocab_user'", "word", "true"))
    joined = missing_edges.join(index_keys, ["missing_from", "key"], "left")
    return joined.selectExpr(
        "uid", "word", "missing_from", "found IS NOT NULL AS key_present"
    )


def filter_to_first_keys(
    edges: DataFrame, key: str, n_keys: int = PREVIEW_ROWS
) -> DataFrame:
    """Keep the edges of the first ``n_keys`` users or words, so a preview only builds the lists it displays."""
    return edges.join(
        broadcast(edges.select(key).distinct().orderBy(key).limit(n_keys)), key
    )


def preview_index(index: DataFrame, key: str, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` rows in key order, numbered in ``row_no``."""
    return (
        index.orderBy(index[key])
        .limit(n_rows)
        .withColumn("row_no", row_number().over(Window.orderBy(key)))
    )


def build_entity_index(posts: DataFrame) -> DataFrame:
    """Build an inverted index of hashtags, mentions and URLs as ``(kind, entity, users, n_users, n_uses)``."""
    map_entries_sql = """'hashtag', entities.hashtags.text,
                'mention', entities.user_mentions.screen_name,
                'url', entities.urls.expanded_url"""
    entity = when(col("kind") == "url", col("value")).otherwise(
        ascii_lower(col("value"))
    )
    usage_counts = (
        posts.filter("user.id_str IS NOT NULL")
        .selectExpr(
            "user.id_str AS uid", f"explode(map({map_entries_sql})) AS (kind, entities)"
        )
        .select("uid", "kind", explode("entities").alias("value"))
        .filter("value != ''")
        .groupBy("kind", entity.alias("entity"), "uid")
        .agg(count("*").alias("n_uses"))
    )
    return collect_sorted_lists(
        usage_counts, ["kind", "entity"], "uid", "users", ["n_uses"]
    )
