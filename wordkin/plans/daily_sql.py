"""The daily-file queries in DuckDB SQL."""

from wordkin.plans import common_sql as sql

_NAMED_VOCABULARIES = f"""(
    FROM {sql.build_forward_index(sql.edges(sql.term_counts(by="uname"), "uname"), "uname")}
    WHERE uname != '\\N' AND NOT regexp_matches(uname, '[,\\r\\n]'))"""


def _extract_typed_field(path: str, data_type: str) -> str:
    json_types = "'BOOLEAN'" if data_type == "BOOLEAN" else "'BIGINT', 'UBIGINT'"
    return f"if(json_type(doc, '$.{path}') IN ({json_types}), TRY_CAST(doc ->> '$.{path}' AS {data_type}), NULL)"


def _length(path: str) -> str:
    return f"if(json_type(doc, '$.{path}') = 'ARRAY', json_array_length(doc, '$.{path}')::INT, NULL)"


def _deduplicate_posts(posts: str) -> str:
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in ("tweet", "udesc", "uid", "uname")
    )
    return sql.top_per_group(
        f"(FROM {posts} WHERE lang = 'en' AND tid IS NOT NULL)", "tid", order_by, 1
    )


DAILY_VOCAB_JOIN_JOB = f'SELECT uname AS "user", words FROM {sql.VOCAB_FILE} JOIN {sql.DAILY_POSTS} USING (uname)'

ACTIVE_USER_VOCAB = DAILY_VOCAB_JOIN_JOB

DAILY_CYCLE = f'SELECT uname AS "user", words, tid FROM {_NAMED_VOCABULARIES} JOIN {sql.DAILY_POSTS} USING (uname)'

DAILY_JOIN_BY_USER_ID = f"""
    SELECT a.*, s.uid IS NOT NULL AS indexed, words
    FROM (SELECT uid, coalesce(string_agg(DISTINCT uname, '|' ORDER BY uname), '') AS unames, count(*) AS n_posts
          FROM {sql.DAILY_POSTS} WHERE uid IS NOT NULL GROUP BY uid) AS a
    LEFT JOIN stored_user_vocab AS s ON s.uid = a.uid"""

DAILY_VOCAB_COVERAGE = f"""
    SELECT uname, coalesce(v.n, 0) AS n_vocab_lines, coalesce(p.n, 0) AS n_posts,
           CASE WHEN p.n IS NULL THEN 'idle' WHEN v.n IS NULL THEN 'new' ELSE 'active' END AS status
    FROM (SELECT uname, count(*) AS n FROM {sql.VOCAB_FILE} GROUP BY uname) AS v
    FULL JOIN (SELECT uname, count(*) AS n FROM {sql.DAILY_POSTS} GROUP BY uname) AS p USING (uname)
    WHERE uname IS NOT NULL"""

VOCAB_TEXT_SCAN = f'SELECT uname AS "user", words FROM {sql.VOCAB_FILE}'

LOAD_OVERWRITE = VOCAB_TEXT_SCAN

VOCAB_SNAPSHOT_EXPORT = f"""SELECT uname AS "user", uname || ',' || words AS line FROM {_NAMED_VOCABULARIES}"""

JSON_DECLARED_SCAN = f"""
    SELECT {_extract_typed_field("id", "BIGINT")} AS id, tid AS id_str, doc ->> '$.created_at' AS created_at, timestamp_ms, lang,
           tweet AS text, {_extract_typed_field("favorited", "BOOLEAN")} AS favorited, uid, uname,
           {_extract_typed_field("user.followers_count", "INT")} AS followers_count,
           doc ->> '$.retweeted_status.user.screen_name' AS repost_of,
           {_extract_typed_field("retweeted_status.retweet_count", "INT")} AS repost_count,
           {_length("entities.urls")} AS n_urls, {_length("entities.user_mentions")} AS n_mentions,
           {_length("entities.hashtags")} AS n_hashtags
    FROM {sql.DAILY_POSTS}"""

JSON_SCAN_DECLARED = f"""
    SELECT tid, doc ->> '$.source' AS source, doc ->> '$.in_reply_to_screen_name' AS in_reply_to_screen_name,
           {_extract_typed_field("user.verified", "BOOLEAN")} AS verified, {_extract_typed_field("user.utc_offset", "INT")} AS utc_offset,
           doc ->> '$.user.time_zone' AS time_zone,
           if({_length("entities.hashtags")} >= 0,
              array_to_string(json_extract_string(doc, '$.entities.hashtags[*].text'), '|'), NULL) AS hashtags
    FROM {sql.DAILY_POSTS}"""

JSON_SCAN_INFERRED = f"SELECT tid AS id_str, doc ->> '$.created_at' AS created_at, lang, tweet AS text FROM {sql.DAILY_POSTS}"

JSON_LINE_VALIDATION = f"""
    SELECT file_name,
           CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank' WHEN doc IS NULL THEN 'malformed'
                WHEN NOT has_text THEN 'notice' WHEN (tweet || lang || tid || uid || uname) IS NULL THEN 'incomplete'
                WHEN {sql.MILLIS} IS NULL THEN 'bad_time' ELSE 'ok' END AS verdict,
           count(*) AS n_lines
    FROM {sql.parse_posts("post_lines", "line")} GROUP BY ALL"""

JSON_DECODE = f"SELECT uid, tid, tweet, uname, udesc, msg_id, doc IS NOT NULL AS well_formed FROM {sql.FEED_MESSAGES}"

TWEET_INFO_UPSERT = f"SELECT tid, NULL::VARCHAR AS time, tweet, udesc, uid, uname FROM {_deduplicate_posts(sql.HISTORY_POSTS)}"

POST_INFO_UPSERT_JOB = f"""
    SELECT tid, NULL::VARCHAR AS time, tweet, udesc, uid, uname
    FROM {sql.upsert(_deduplicate_posts(sql.HISTORY_POSTS), _deduplicate_posts(sql.DAILY_POSTS), "tid", "tweet, udesc, uid, uname")}"""

_CREATED_MS = r"""
    if(regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d [\d:]{8} .{5} \d{4}'),
       epoch_ms(try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y')), NULL)"""
_POST_DAY = f"coalesce(strftime(epoch_ms({_CREATED_MS}), '%Y-%m-%d'), 'unknown')"

LAND_POSTS_BY_DAY = f"""
    SELECT {_POST_DAY} AS post_day, count(*) AS n_posts, count(DISTINCT "user".id_str) AS n_users,
           min({_CREATED_MS}) AS first_ms, max({_CREATED_MS}) AS last_ms
    FROM posts GROUP BY ALL"""

SQL_TABLES_PUBLISH_JOB = f"""
    SELECT {_POST_DAY} AS post_day, load_name, count(*) AS n_posts, count(DISTINCT uid) AS n_users,
           coalesce(sum(n_lines), 0)::BIGINT AS n_joined
    FROM (SELECT 'history' AS load_name, created_at, "user".id_str AS uid, "user".screen_name AS uname FROM posts
          UNION ALL SELECT 'daily', doc ->> '$.created_at', uid, uname FROM {sql.DAILY_POSTS})
    LEFT JOIN (SELECT uname, count(*) AS n_lines FROM {sql.VOCAB_FILE} GROUP BY ALL) USING (uname) GROUP BY ALL"""

SCREEN_NAME_HISTORY = f"""
    WITH names AS (
        SELECT uid, {sql.MILLIS} AS valid_from, max(uname) AS uname FROM {sql.HISTORY_POSTS}
        WHERE uid IS NOT NULL AND uname IS NOT NULL AND valid_from IS NOT NULL GROUP BY ALL),
    starts AS (FROM names QUALIFY uname IS DISTINCT FROM lag(uname) OVER (PARTITION BY uid ORDER BY valid_from))
    SELECT uid, (row_number() OVER w)::INT AS period_no, uname, valid_from, lead(valid_from) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY uid ORDER BY valid_from)"""
