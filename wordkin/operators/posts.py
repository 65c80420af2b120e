"""Parse, validate and flatten JSON messages into posts."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, struct, when

from wordkin.functions.messages import decode_json, encode_json, has_key, is_blank
from wordkin.functions.times import epoch_millis
from wordkin.sources import schemas

ENGLISH = "en"

PROJECTED_FIELDS = {
    "uid": "user.id_str",
    "tid": "id_str",
    "tweet": "text",
    "uname": "user.screen_name",
    "udesc": "user.description",
}

# The deleted post's id, or null if it is missing or not a string. Requires parsing with ``schemas.DELETE_NOTICE``.
DELETED_ID_SQL = "if(schema_of_variant(`delete`.status.id_str) = 'STRING', string(`delete`.status.id_str), NULL)"


def with_post(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Add the struct ``post``, decoded from the JSON text in ``column``."""
    # Exploding a one-element array keeps the optimizer from inlining the parse into every downstream filter.
    return df.withColumn("post", explode(array(_build_decode_expr(column, schema))))


@functools.lru_cache(maxsize=32)
def _build_decode_expr(column: str, schema: str) -> Column:
    """Build the JSON decode expression. Cached because this takes about half a second for the full post schema."""
    return decode_json(col(column), schema)


def parse_posts(
    df: DataFrame, column: str, schema: str = schemas.POST_TEXT
) -> DataFrame:
    """Parse the JSON in ``column`` and add the ``schema`` fields, which are all null where ``well_formed`` is false."""
    parsed = with_post(df, column, schema)
    return parsed.select(
        *df.columns, col("post").isNotNull().alias("well_formed"), "post.*"
    )


def has_text_key(column: str) -> Column:
    """Check for a ``text`` key, which distinguishes posts from notices. Requires the output of ``parse_posts``."""
    return col("text").isNotNull() | (col("well_formed") & has_key(col(column), "text"))


def filter_has_text_key(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose JSON ``column`` is a post, including posts with null text."""
    return (
        parse_posts(df, column, "text STRING")
        .filter(has_text_key(column))
        .select(df.columns)
    )


def extract_deleted_ids(df: DataFrame, column: str) -> DataFrame:
    """Extract the ``id_str`` of each delete notice in a JSON column."""
    notices = parse_posts(df, column, schemas.DELETE_NOTICE)
    return notices.selectExpr(f"{DELETED_ID_SQL} AS id_str").filter(
        "id_str IS NOT NULL"
    )


def filter_by_language(posts: DataFrame, lang: str = ENGLISH) -> DataFrame:
    return posts.filter(col("lang") == lang)


def project_posts(posts: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Select the five fields needed for matching, plus the ``keep`` columns."""
    return posts.select(
        *(expr(f"{field} AS {name}") for name, field in PROJECTED_FIELDS.items()), *keep
    )


def texts(
    posts: DataFrame, lang: str = ENGLISH, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the projected posts in ``lang`` that have non-null text."""
    return project_posts(
        filter_by_language(posts, lang).filter("text IS NOT NULL"), keep
    )


def select_timestamped_texts(
    posts: DataFrame, lang: str = ENGLISH, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the ``texts`` rows with a screen name and a valid time, adding ``timestamp`` in epoch milliseconds."""
    timestamped = texts(
        posts, lang, [epoch_millis(col("timestamp_ms")).alias("timestamp"), *keep]
    )
    return timestamped.filter("uname IS NOT NULL AND timestamp IS NOT NULL")


def with_validation_verdict(lines: DataFrame) -> DataFrame:
    """Validate each JSON ``line`` and add a ``verdict`` column from the first matching rule."""
    required_fields = ("text", "lang", "id_str", "user.id_str", "user.screen_name")
    verdict = (
        when(is_blank(col("line")), "blank")
        .when(~col("well_formed"), "malformed")
        .when(~has_text_key("line"), "notice")
        .when(
            expr(" OR ".join(f"{field} IS NULL" for field in required_fields)),
            "incomplete",
        )
        .when(epoch_millis(col("timestamp_ms")).isNull(), "bad_time")
        .otherwise("ok")
    )
    return parse_posts(lines, "line").select(*lines.columns, verdict.alias("verdict"))


def encode_posts(posts: DataFrame) -> DataFrame:
    """Serialize posts to ``(tid, value)``, where ``value`` is a JSON message that round-trips to the same row."""
    return posts.select(
        col("id_str").alias("tid"), encode_json(struct("*")).alias("value")
    )
