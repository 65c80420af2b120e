"""Shared DuckDB SQL fragments. They implement each definition directly and are not optimized for performance."""

PROJECTED_COLUMNS = """
    "user".id_str AS uid, id_str AS tid, text AS tweet, "user".screen_name AS uname, "user".description AS udesc"""

COMBINED_TEXT = "(coalesce(udesc, '') || ' ' || tweet)"
CUSTOM_STOP_LIST = (
    "['ll', 'let', 'followback', 'follow', 'yay', 'http', 'retweet', 'rt']"
)
HAS_VALID_COORDINATES = "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"
IS_TERM = "length(word) >= 2 AND word NOT LIKE 'tco%'"
MILLIS = "if(regexp_full_match(timestamp_ms, '[0-9]+'), TRY_CAST(timestamp_ms AS BIGINT), NULL)"
MONTH = f"date_trunc('month', epoch_ms(if(length(timestamp_ms) <= 13, {MILLIS}, NULL)))"

HISTORY_POSTS = f"(SELECT {PROJECTED_COLUMNS}, lang, timestamp_ms, in_reply_to_screen_name FROM posts)"


def parse_posts(table: str, column: str) -> str:
    """Return SQL that adds post fields parsed from a JSON column; ``doc`` is null unless the value is a JSON object."""
    return f"""(
        SELECT *, doc ->> '$.user.id_str' AS uid, doc ->> '$.id_str' AS tid, doc ->> '$.text' AS tweet,
               doc ->> '$.user.screen_name' AS uname, doc ->> '$.user.description' AS udesc,
               doc ->> '$.lang' AS lang, doc ->> '$.timestamp_ms' AS timestamp_ms,
               json_exists(doc, '$.text') AS has_text
        FROM (SELECT *, if(json_valid({column}) AND regexp_matches({column}, '^\\s*[{{]'), {column}, NULL) AS doc
              FROM {table}))"""


DAILY_POSTS = (
    f"(FROM {parse_posts('post_lines', 'line')} WHERE trim(line, ' ' || chr(9)) != '')"
)
FEED_MESSAGES = parse_posts("feed_messages", "payload")

VOCAB_FILE = """(
    SELECT nullif(string_split(line, ',')[1], '\\N') AS uname, nullif(string_split(line, ',')[2], '\\N') AS words
    FROM vocab_lines)"""


def filter_valid_posts(posts: str) -> str:
    return f"""(
        FROM (SELECT *, {MILLIS} AS millis FROM {posts})
        WHERE lang = 'en' AND uname IS NOT NULL AND tweet IS NOT NULL AND millis IS NOT NULL)"""


def strip_non_ascii(text: str) -> str:
    return rf"regexp_replace({text}, '[^\x01-\x7E]', '', 'g')"


def strip_urls(text: str, all_links: bool = False) -> str:
    replace_args = (
        r"'(?i)https?://[^\x01-\x20]*', '', 'g'"
        if all_links
        else "'^https?://[^ ]+', ''"
    )
    return f"regexp_replace({strip_non_ascii(text)}, {replace_args})"


def extract_raw_tokens(text: str = COMBINED_TEXT, all_links: bool = False) -> str:
    normalized = f"lower({strip_urls(text, all_links)})"
    for pattern, replacement in (
        (r"""[;@#$%&?!()\[\]{}<>"]|\.\.\.|--""", " "),
        ("[:,]([^0-9]|$)", r" \1"),
        (r"(n''t|''ll|''re|''ve|''s|''m|''d)\b", r" \1"),
        (
            r"\b(?:(can)(not)|(gon|wan)(na)|(got)(ta)|(gim|lem)(me))\b",
            r"\1\3\5\7 \2\4\6\8",
        ),
    ):
        normalized = f"regexp_replace({normalized}, '{pattern}', '{replacement}', 'g')"
    return rf"regexp_extract_all({normalized}, '[^\x01-\x20]+')"


def words(text: str = COMBINED_TEXT, all_links: bool = False) -> str:
    cleaned_tokens = f"[regexp_replace(t, '[^a-z0-9]', '', 'g') FOR t IN {extract_raw_tokens(text, all_links)}]"
    return f"[w FOR w IN {cleaned_tokens} IF w != '']"


def tokenize_posts(
    posts: str = HISTORY_POSTS,
    text: str = COMBINED_TEXT,
    langs: str = "'en'",
    all_links: bool = False,
) -> str:
    """Return SQL that selects posts with non-null text and adds the ``words``, ``tokens`` and ``terms`` lists."""
    return f"""(
        SELECT *, [word FOR word IN tokens IF {IS_TERM}] AS terms
        FROM (SELECT *, [w FOR w IN words IF NOT list_contains(stop_list || {CUSTOM_STOP_LIST}, w)] AS tokens
              FROM (SELECT *, {words(text, all_links)} AS words FROM {posts} WHERE tweet IS NOT NULL)
              JOIN (SELECT lang, list(word) AS stop_list FROM stop_words GROUP BY lang) USING (lang)
              WHERE lang IN ({langs})))"""


def term_counts(
    posts: str = tokenize_posts(), by: str = "uid", terms: str = "terms"
) -> str:
    keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in by.split(", "))
    occurrences = (
        f"(SELECT {by}, unnest({terms}) AS word FROM {posts} WHERE {keys_not_null})"
    )
    return f"(SELECT *, count(*) AS tf FROM {occurrences} GROUP BY ALL)"


def top_per_group(
    relation: str, by: str, order_by: str, limit: int, rank_column: str = "place"
) -> str:
    return f"""(
        FROM (SELECT *, (row_number() OVER (PARTITION BY {by} ORDER BY {order_by}))::INT AS {rank_column} FROM {relation})
        WHERE {rank_column} <= {limit})"""


def edges(counts: str = term_counts(), by: str = "uid") -> str:
    return top_per_group(counts, by, "tf DESC, word", 100, "word_rank")


def pieces(text: str) -> str:
    return f"list_sort(list_distinct([p FOR p IN string_split(coalesce({text}, ''), '|') IF p != '']))"


def build_forward_index(pairs: str, by: str = "uid") -> str:
    return f"(SELECT {by}, string_agg(word, '|' ORDER BY word) AS words, count(*) AS n_words FROM {pairs} GROUP BY ALL)"


def build_inverted_index(pairs: str, by: str = "word") -> str:
    return f"(SELECT {by}, string_agg(uid, '|' ORDER BY uid) AS users, count(*) AS n_users FROM {pairs} GROUP BY ALL)"


def upsert(target: str, updates: str, key: str, value_columns: str) -> str:
    return f"""(
        WITH fresh AS (SELECT {key}, {value_columns} FROM {updates})
        FROM fresh UNION ALL SELECT {key}, {value_columns} FROM {target} ANTI JOIN fresh USING ({key}))"""


def explode_forward_index(index: str) -> str:
    return f"(SELECT uid, unnest({pieces('words')}) AS word FROM {index})"


def union_indexes(forward_index: str, inverted_index: str) -> str:
    return f"""
        SELECT 'user_vocab' AS index_name, uid AS entry_key, words AS entry_list FROM {forward_index}
        UNION ALL SELECT 'vocab_user', word, users FROM {inverted_index}"""


EDGES = edges()
DAILY_EDGES = edges(term_counts(tokenize_posts(DAILY_POSTS)))
STORED_EDGES = explode_forward_index("stored_user_vocab")
STORED_INVERTED_EDGES = (
    f"(SELECT unnest({pieces('users')}) AS uid, word FROM stored_vocab_user)"
)
UPSERTED_FORWARD = upsert(
    "stored_user_vocab", build_forward_index(DAILY_EDGES), "uid", "words"
)
