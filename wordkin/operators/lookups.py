"""Lookups against the forward index ``(uid, words)`` and the inverted index ``(word, users)``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    col,
    count,
    explode,
    expr,
    size,
    sort_array,
)

from wordkin.functions.lists import decode_list, encode_list
from wordkin.operators.grouping import collect_sorted_lists
from wordkin.operators.indexes import explode_inverted_index
from wordkin.operators.partitioning import hint_shuffle_join, splittable
from wordkin.sources.scratch import materialize

Requests = str | Iterable[str] | DataFrame


def look_up_users(forward_index: DataFrame, requests: Requests) -> DataFrame:
    """Return sorted ``words`` and ``n_words`` for a user, a list of users or each row of a table with a ``uid``."""
    return _with_normalized_list(
        _filter_by_requests(forward_index, "uid", requests), "words"
    )


def look_up_words(inverted_index: DataFrame, requests: Requests) -> DataFrame:
    """Return sorted ``users`` and ``n_users`` for a word, a list of words or each row of a table with a ``word``."""
    return _with_normalized_list(
        _filter_by_requests(inverted_index, "word", requests), "users"
    )


def count_requested_words(requests: DataFrame) -> DataFrame:
    """Aggregate the ``terms`` lists into ``(word, n_requests)``, so a long posting list is fetched only once."""
    words = requests.select(explode(array_distinct("terms")).alias("word"))
    return words.groupBy("word").agg(count("*").alias("n_requests"))


def find_shared_words(forward_index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the shared ``words`` and their count ``overlap`` to each ``(uid, match_uid)`` pair of indexed users."""
    user_words = forward_index.select("uid", col("words").alias("ours"))
    joined = pairs.join(user_words, "uid").join(
        user_words.toDF("match_uid", "theirs"), "match_uid"
    )
    shared = joined.withColumn(
        "shared", array_intersect(decode_list("ours"), decode_list("theirs"))
    )
    return shared.select(
        *pairs.columns,
        encode_list("shared").alias("words"),
        size("shared").cast("bigint").alias("overlap"),
    )


def find_users_with_all_words(
    inverted_index: DataFrame, requests: DataFrame, min_terms: int = 2
) -> DataFrame:
    """Return the users matching all of a request's ``terms`` as ``(request_id, n_terms, users, n_users)``.

    Each distinct query is evaluated once. Candidates are limited to the users of its rarest term and verified against
    individual edges, so a frequent word's posting list is never replicated across the requests that contain it.
    """
    queries = requests.select(
        "request_id", sort_array(array_distinct(array_compact("terms"))).alias("terms")
    )
    queries = queries.filter(size("terms") >= min_terms)
    query_terms = (
        queries.select("terms")
        .distinct()
        .select("terms", explode("terms").alias("word"))
    )
    edges = hint_shuffle_join(
        materialize(
            explode_inverted_index(
                inverted_index.join(query_terms, "word", "left_semi")
            )
        )
    )
    rarest_terms = (
        query_terms.join(splittable(edges.groupBy("word").count()), "word", "left")
        .groupBy("terms")
        .agg(expr("min(struct(count, word)).word AS word"))
    )
    matches = (
        rarest_terms.join(edges, "word")
        .select("terms", "uid", explode("terms").alias("word"))
        .join(edges, ["word", "uid"], "left_semi")
        .groupBy("terms", "uid")
        .count()
        .filter("count = size(terms)")
    )
    results = queries.join(
        splittable(collect_sorted_lists(matches, ["terms"], "uid", "users")),
        "terms",
        "left",
    )
    return results.selectExpr(
        "request_id",
        "size(terms) AS n_terms",
        "coalesce(users, '') AS users",
        "coalesce(n_users, 0) AS n_users",
    )


def _filter_by_requests(index: DataFrame, key: str, requests: Requests) -> DataFrame:
    if isinstance(requests, DataFrame):
        return requests.join(index, key)
    return index.filter(
        index[key].isin([requests] if isinstance(requests, str) else list(requests))
    )


def _with_normalized_list(df: DataFrame, column: str) -> DataFrame:
    decoded = df.withColumn(column, decode_list(column))
    return decoded.withColumns(
        {column: encode_list(column), f"n_{column}": size(column).cast("bigint")}
    )
