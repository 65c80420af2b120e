"""Join one day's posts to the vocabularies from previous days."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from wordkin.operators.grouping import collect_sorted_lists
from wordkin.operators.indexes import explode_forward_index
from wordkin.operators.posts import project_posts


def join_vocabularies_to_posts(vocabularies: DataFrame, posts: DataFrame) -> DataFrame:
    """Inner join ``(user, words)`` rows to posts on screen name, returning ``(user, words, tid)``."""
    authors = project_posts(posts)
    return vocabularies.join(authors, vocabularies["user"] == authors["uname"]).select(
        "user", "words", "tid"
    )


def build_active_edges(vocabularies: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the edges of screen names that posted, with the name as ``uid``. Rows for the same name are merged."""
    active_users = project_posts(posts).selectExpr("uname AS uid").distinct()
    forward_index = vocabularies.select(vocabularies["user"].alias("uid"), "words")
    return explode_forward_index(
        forward_index.join(active_users, "uid", "left_semi")
    ).distinct()


def join_authors_to_vocabularies(
    posts: DataFrame, forward_index: DataFrame
) -> DataFrame:
    """Return ``(uid, unames, n_posts, indexed, words)`` per author. Joins on ``uid`` so renamed users still match."""
    name_counts = (
        project_posts(posts)
        .filter("uid IS NOT NULL")
        .groupBy("uid", "uname")
        .agg(count("*").alias("n_posts"))
    )
    authors = collect_sorted_lists(name_counts, ["uid"], "uname", "unames", ["n_posts"])
    joined = authors.join(forward_index.withColumn("found", lit(True)), "uid", "left")
    return joined.selectExpr(
        "uid", "unames", "n_posts", "found IS NOT NULL AS indexed", "words"
    )


def compute_vocabulary_coverage(vocabularies: DataFrame, posts: DataFrame) -> DataFrame:
    """Return ``(uname, n_vocab_lines, n_posts, status)``, where ``status`` is ``active``, ``new`` or ``idle``."""
    vocab_users = vocabularies.select(
        vocabularies["user"].alias("uname"), lit(False).alias("posted")
    )
    return (
        vocab_users.union(project_posts(posts).select("uname", lit(True)))
        .filter("uname IS NOT NULL")
        .groupBy("uname")
        .agg(
            expr("count_if(NOT posted) AS n_vocab_lines"),
            expr("count_if(posted) AS n_posts"),
        )
        .selectExpr(
            "*",
            "CASE WHEN n_posts = 0 THEN 'idle' WHEN n_vocab_lines = 0 THEN 'new' ELSE 'active' END status",
        )
    )
