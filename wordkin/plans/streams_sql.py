"""The final results of the streaming jobs in DuckDB SQL, as batch queries over the whole feed."""

from wordkin.plans import common_sql as sql
from wordkin.plans.matches_sql import overlaps_sql

_PUBLISHED = (
    f"(FROM {sql.FEED_MESSAGES} WHERE has_text AND {sql.HAS_VALID_COORDINATES})"
)
_USABLE = sql.filter_valid_posts(sql.FEED_MESSAGES)


def _latest_posts_sql(posts: str) -> str:
    latest_posts = sql.top_per_group(
        sql.filter_valid_posts(posts), "uname", "millis DESC, tweet DESC", 1
    )
    return f'SELECT uname AS "user", millis AS timestamp, tweet FROM {latest_posts}'


FEED_PUBLISH_JOB = f"SELECT payload AS value FROM {_PUBLISHED}"

LATEST_POST_JOB = _latest_posts_sql(sql.FEED_MESSAGES)

STREAM_LATEST_PER_USER = LATEST_POST_JOB

LIVE_FEED_JOB = _latest_posts_sql(_PUBLISHED)

LATEST_POST_BACKFILL = f"""
    FROM (SELECT *, 'history' AS origin FROM ({_latest_posts_sql(sql.HISTORY_POSTS)})
          UNION ALL SELECT *, 'stream' FROM ({LATEST_POST_JOB}))
    QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY timestamp DESC, tweet DESC, origin) = 1"""

STREAM_GEO_FILTER = (
    f"SELECT msg_id, lon, lat FROM feed_messages WHERE {sql.HAS_VALID_COORDINATES}"
)

STREAM_HAS_TEXT = f"SELECT msg_id, payload FROM {sql.FEED_MESSAGES} WHERE has_text"

STREAM_PUBLISH = "SELECT payload AS value FROM feed_messages"

STREAM_SUBSCRIBE = STREAM_PUBLISH

STREAM_ENGLISH_ROWS = (
    f'SELECT uname AS "user", millis AS timestamp, tweet FROM {_USABLE}'
)

STREAM_MICRO_BATCH = STREAM_ENGLISH_ROWS

STREAM_VOCAB_JOIN = f"""
    SELECT msg_id, uname AS "user", millis AS timestamp, words FROM {_USABLE} JOIN {sql.VOCAB_FILE} USING (uname)"""

STREAM_POST_DELETES = f"""
    WITH copies AS (
        FROM (SELECT tid, uid, tweet, lang FROM {sql.HISTORY_POSTS} UNION ALL SELECT tid, uid, tweet, lang FROM {sql.FEED_MESSAGES})
        WHERE lang = 'en' AND tid IS NOT NULL),
    removed AS (
        SELECT doc ->> '$.delete.status.id_str' AS tid FROM {sql.FEED_MESSAGES}
        WHERE json_type(doc, '$.delete.status.id_str') = 'VARCHAR')
    SELECT tid, uid, tweet FROM {sql.top_per_group("copies", "tid", "tweet DESC NULLS LAST, uid DESC NULLS LAST", 1)}
    ANTI JOIN removed USING (tid)"""

STREAM_FEED_HEALTH = f"""
    SELECT epoch_ms(date_trunc('hour', received_at)) AS hour_ms, count(*) AS n_messages,
           count(*) FILTER (doc IS NULL) AS n_broken, count(*) FILTER (NOT has_text) AS n_notices,
           count(*) FILTER (has_text AND ({sql.HAS_VALID_COORDINATES}) IS NOT TRUE) AS n_unlocated,
           count(*) FILTER (has_text AND {sql.HAS_VALID_COORDINATES}) AS n_published,
           count(*) FILTER (has_text AND {sql.HAS_VALID_COORDINATES}
                            AND {sql.MILLIS} < epoch_us(received_at) // 1000 - 600000) AS n_late
    FROM {sql.FEED_MESSAGES} GROUP BY ALL"""

STREAM_TRENDING_WORDS = f"""
    WITH uses AS (
        SELECT uname, millis // 3600000 AS hour, unnest(terms) AS word
        FROM {sql.tokenize_posts(_USABLE, "(' ' || tweet)")}),
    counts AS (
        SELECT start * 3600000 AS window_ms, word, count(DISTINCT uname) AS n_users, count(*) AS n_uses
        FROM (SELECT *, unnest([hour, hour - 1]) AS start FROM uses) GROUP BY ALL)
    FROM {sql.top_per_group("counts", "window_ms", "n_users DESC, word", 10, "word_rank")}"""

STREAM_INDEX_UPDATE = f"""
    WITH e AS (FROM {sql.edges(sql.term_counts(sql.tokenize_posts(sql.FEED_MESSAGES)))})
    {sql.union_indexes(sql.build_forward_index("e"), sql.build_inverted_index("e"))}"""

STREAM_REALTIME_MATCH = f"""
    WITH latest AS (FROM {sql.top_per_group(_USABLE, "uid", "millis DESC, msg_id DESC", 1)} WHERE uid IS NOT NULL),
    pairs AS (FROM {overlaps_sql(sql.term_counts(sql.tokenize_posts("latest")), sql.STORED_EDGES)})
    SELECT uid, millis AS timestamp, match_uid, coalesce(overlap, 0) AS overlap
    FROM latest LEFT JOIN {sql.top_per_group("pairs", "uid", "overlap DESC, match_uid", 1)} USING (uid)"""

STREAM_LOOKUP_SERVING = f"""
    SELECT request_id, r.uid, words, msg_id, tweet
    FROM lookup_requests AS r JOIN stored_user_vocab USING (uid)
    LEFT JOIN {_USABLE} AS m
    ON m.uid = r.uid AND received_at BETWEEN requested_at - INTERVAL 6 HOUR AND requested_at
    WHERE kind = 'user'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC, msg_id DESC) = 1"""
