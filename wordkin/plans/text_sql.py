"""The text cleaning stages in DuckDB SQL."""

from wordkin.plans import common_sql as sql

_POSTS = sql.tokenize_posts()
_TOKENS = f"(SELECT uid, unnest(tokens) AS token FROM {_POSTS})"

BIGRAMS = "[terms[i] || ' ' || terms[i + 1] FOR i IN range(1, len(terms))]"

ENGLISH_POSTS = """SELECT id_str, "user".id_str AS uid, created_at, lang, text FROM posts WHERE lang = 'en'"""

PARE_POSTS = f"SELECT {sql.PROJECTED_COLUMNS} FROM posts"

EPOCH_MILLIS = f"SELECT id_str AS tid, timestamp_ms, {sql.MILLIS} AS millis FROM posts"

COMBINE_TEXT = f"SELECT uid, tid, {sql.COMBINED_TEXT} AS text FROM {_POSTS}"

STRIP_NON_ASCII = (
    f"SELECT uid, tid, {sql.strip_non_ascii(sql.COMBINED_TEXT)} AS text FROM {_POSTS}"
)

STRIP_LEADING_URL = (
    f"SELECT uid, tid, {sql.strip_urls(sql.COMBINED_TEXT)} AS text FROM {_POSTS}"
)

LOWERCASE_TOKENS = f"SELECT uid, tid, array_to_string({sql.extract_raw_tokens()}, ' ') AS tokens FROM {_POSTS}"

STRIP_PUNCTUATION = f"""
    SELECT token, regexp_replace(token, '[[:punct:]]', '', 'g') AS word, count(*) AS n_uses
    FROM (SELECT unnest({sql.extract_raw_tokens()}) AS token FROM {_POSTS})
    WHERE word NOT IN ('', token) GROUP BY ALL"""

SPLIT_WORDS = f"SELECT uid, tid, array_to_string(words, ' ') AS words FROM {_POSTS}"

REMOVE_STOPWORDS = f"""
    SELECT uid, tid, array_to_string([w FOR w IN words IF NOT list_contains(stop_list, w)], ' ') AS tokens
    FROM {_POSTS}"""

REMOVE_CUSTOM_STOPWORDS = f"""
    SELECT uid, tid, array_to_string([w FOR w IN words IF NOT list_contains({sql.CUSTOM_STOP_LIST}, w)], ' ') AS tokens
    FROM {_POSTS}"""

TOKENIZE_POSTS = f"""
    SELECT uid, tid, tweet, uname, udesc, array_to_string(tokens, ' ') AS tokens, len(tokens) AS n_tokens
    FROM {_POSTS}"""

USER_TOKENS = f"SELECT uid, tokens FROM ({TOKENIZE_POSTS})"

USER_REPRESENTATION = f"""
    SELECT uid, tokens, count(*) AS n_posts,
           (sum(count(*)) OVER (PARTITION BY uid))::BIGINT AS user_posts,
           (sum(sum(n_tokens)) OVER (PARTITION BY uid))::BIGINT AS user_tokens
    FROM ({TOKENIZE_POSTS}) WHERE uid IS NOT NULL GROUP BY uid, tokens"""

FLATTEN_TOKENS = f"SELECT uid, token, count(*) AS n_uses FROM {_TOKENS} WHERE uid IS NOT NULL GROUP BY ALL"

DROP_LINK_RESIDUE = f"SELECT token, count(*) AS n_uses FROM {_TOKENS} WHERE token NOT LIKE 'tco%' GROUP BY ALL"

DROP_SHORT_TERMS = f"SELECT token, count(*) AS n_uses FROM {_TOKENS} WHERE length(token) >= 2 GROUP BY ALL"

TERM_NGRAMS = (
    f"SELECT uid, tid, array_to_string(terms || {BIGRAMS}, '|') AS terms FROM {_POSTS}"
)
