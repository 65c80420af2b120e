"""Input schemas, including the full post schema and the subsets that individual jobs parse."""

POST = """
    id BIGINT,
    id_str STRING,
    created_at STRING,
    timestamp_ms STRING,
    lang STRING,
    text STRING,
    source STRING,
    favorited BOOLEAN,
    in_reply_to_screen_name STRING,
    user STRUCT<
        id_str: STRING, screen_name: STRING, name: STRING, description: STRING,
        friends_count: INT, followers_count: INT, statuses_count: INT,
        verified: BOOLEAN, utc_offset: INT, time_zone: STRING>,
    entities STRUCT<
        urls: ARRAY<STRUCT<expanded_url: STRING>>,
        user_mentions: ARRAY<STRUCT<screen_name: STRING, name: STRING>>,
        hashtags: ARRAY<STRUCT<text: STRING>>>,
    retweeted_status STRUCT<
        text: STRING, user: STRUCT<screen_name: STRING, name: STRING>, retweet_count: INT>
"""

# Spark prunes nested fields for Parquet but not for JSON, so jobs that need only a few fields use a narrower schema.
POST_TEXT = """
    id_str STRING, timestamp_ms STRING, lang STRING, text STRING,
    user STRUCT<id_str: STRING, screen_name: STRING, description: STRING>
"""

# The id is a VARIANT to distinguish JSON strings from numbers; a STRING field would accept both.
DELETE_NOTICE = "delete STRUCT<status: STRUCT<id_str: VARIANT>>"

FEED_MESSAGE = (
    "msg_id BIGINT, received_at TIMESTAMP_NTZ, lon DOUBLE, lat DOUBLE, payload STRING"
)

LOOKUP_REQUEST = """
    request_id BIGINT, requested_at TIMESTAMP_NTZ, kind STRING, uid STRING, other_uid STRING, terms ARRAY<STRING>
"""

TAGGED_SENTENCE = (
    "sentence_id BIGINT, tokens ARRAY<STRING>, tags ARRAY<STRING>, held_out BOOLEAN"
)
