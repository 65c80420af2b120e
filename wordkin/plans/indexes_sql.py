"""The index queries in DuckDB SQL."""

from wordkin.plans import common_sql as sql

_UPSERTED_INVERTED = sql.upsert(
    "stored_vocab_user", sql.build_inverted_index(sql.DAILY_EDGES), "word", "users"
)


def _preview_indexes(forward: str, inverted: str) -> str:
    rows = sql.top_per_group(
        f"({sql.union_indexes(forward, inverted)})",
        "index_name",
        "entry_key",
        20,
        "row_no",
    )
    return f"SELECT index_name, row_no, entry_key, entry_list FROM {rows}"


INDEX_BUILD_JOB = sql.union_indexes(sql.UPSERTED_FORWARD, _UPSERTED_INVERTED)

INDEX_FULL_REBUILD = f"""
    SELECT *, len(string_split(entry_list, '|')) AS n_items
    FROM ({sql.union_indexes(sql.build_forward_index(sql.EDGES), sql.build_inverted_index(sql.EDGES))})"""

INDEX_CONSISTENT_MERGE = f"""
    WITH lists AS (
        SELECT word, n.users, {sql.pieces("n.users")} AS now, {sql.pieces("o.users")} AS was, o.word AS stored_word
        FROM {sql.build_inverted_index(sql.explode_forward_index(sql.UPSERTED_FORWARD))} AS n FULL JOIN stored_vocab_user AS o USING (word))
    SELECT word, users, len(now) - len(list_intersect(now, was)) AS n_added,
           len(was) - len(list_intersect(now, was)) AS n_removed,
           CASE WHEN users IS NULL THEN 'delete' WHEN stored_word IS NULL THEN 'insert'
                WHEN now = was THEN 'keep' ELSE 'update' END AS action
    FROM lists"""

_DELETED_IDS = f"""(
    SELECT doc ->> '$.delete.status.id_str' AS tid FROM {sql.FEED_MESSAGES}
    WHERE json_type(doc, '$.delete.status.id_str') = 'VARCHAR')"""

INDEX_RETRACTION_JOB = f"""
    WITH old AS (FROM {sql.term_counts()}),
    new AS (FROM {sql.term_counts(sql.tokenize_posts(f"(FROM {sql.HISTORY_POSTS} ANTI JOIN {_DELETED_IDS} USING (tid))"))})
    SELECT uid, word, if(n.tf IS NULL, 'left', 'entered') AS change, old.tf AS old_tf, coalesce(new.tf, 0) AS new_tf
    FROM old LEFT JOIN new USING (uid, word)
    LEFT JOIN {sql.edges("old")} AS o USING (uid, word) LEFT JOIN {sql.edges("new")} AS n USING (uid, word)
    WHERE (o.tf IS NULL) != (n.tf IS NULL)"""

SERVING_STORE_SYNC_JOB = f"""
    WITH states AS (
        SELECT 1 AS load_no, * FROM ({sql.union_indexes("stored_user_vocab", "stored_vocab_user")})
        UNION ALL SELECT 2, * FROM ({INDEX_BUILD_JOB})
        UNION ALL SELECT 3, * EXCLUDE (n_items) FROM ({INDEX_FULL_REBUILD})),
    earlier AS (SELECT * REPLACE (load_no + 1 AS load_no) FROM states WHERE load_no < 3)
    SELECT load_no, index_name, entry_key, 'upsert' AS action, entry_list FROM (FROM states EXCEPT FROM earlier)
    UNION ALL SELECT load_no, index_name, entry_key, 'delete', NULL
    FROM earlier ANTI JOIN states USING (load_no, index_name, entry_key)"""

USER_VOCAB_UPSERT = f'SELECT uid AS "user", words FROM {sql.UPSERTED_FORWARD}'

VOCAB_USER_UPSERT = f"FROM {_UPSERTED_INVERTED}"

FORWARD_INDEX = f'SELECT uid AS "user", words FROM {sql.build_forward_index(sql.EDGES)}'

INVERTED_INDEX = f"SELECT word, users FROM {sql.build_inverted_index(sql.EDGES)}"

_PAGED_EDGES = f"""(
    SELECT *, (('0x' || md5(uid)[:8])::BIGINT % n_pages)::INT AS page
    FROM (SELECT *, ceil(count(*) OVER (PARTITION BY word) / 50)::INT AS n_pages FROM {sql.EDGES}))"""

PAGED_INVERTED_INDEX = (
    f"FROM {sql.build_inverted_index(_PAGED_EDGES, 'word, page, n_pages')}"
)

EDGES_BY_USER = f'SELECT uid AS "user", word FROM {sql.STORED_INVERTED_EDGES}'

_LANGUAGE_COUNTS = sql.term_counts(
    sql.tokenize_posts(langs="SELECT lang FROM stop_words"), "lang, uid"
)

MULTILINGUAL_INDEX = f"FROM {sql.build_inverted_index(sql.edges(_LANGUAGE_COUNTS, 'lang, uid'), 'lang, word')}"

ENTITY_INDEX = """
    WITH uses AS (
        SELECT "user".id_str AS uid, 'hashtag' AS kind, unnest([e.text FOR e IN entities.hashtags]) AS v FROM posts
        UNION ALL SELECT "user".id_str, 'mention', unnest([e.screen_name FOR e IN entities.user_mentions]) FROM posts
        UNION ALL SELECT "user".id_str, 'url', unnest([e.expanded_url FOR e IN entities.urls]) FROM posts)
    SELECT kind,
           if(kind = 'url', v, translate(v, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS entity,
           string_agg(DISTINCT uid, '|' ORDER BY uid) AS users, count(DISTINCT uid) AS n_users, count(*) AS n_uses
    FROM uses WHERE uid IS NOT NULL AND v != '' GROUP BY ALL"""

INDEX_DRIFT_AUDIT = f"""
    WITH f AS (FROM {sql.STORED_EDGES}), i AS (FROM {sql.STORED_INVERTED_EDGES})
    SELECT *, 'vocab_user' AS missing_from, word IN (SELECT word FROM stored_vocab_user) AS key_present
    FROM (FROM f EXCEPT FROM i)
    UNION ALL SELECT *, 'user_vocab', uid IN (SELECT uid FROM stored_user_vocab) FROM (FROM i EXCEPT FROM f)"""

INDEX_SQL_PREVIEW = _preview_indexes("stored_user_vocab", "stored_vocab_user")

INDEX_PREVIEW = _preview_indexes(
    sql.build_forward_index(sql.EDGES), sql.build_inverted_index(sql.EDGES)
)

SQL_VIEWS = """
    SELECT 'tweet' AS view_name, count(*) AS n_rows, count(DISTINCT id_str) AS n_keys FROM posts
    UNION ALL SELECT 'tweet_info', count(*), count(DISTINCT id_str) FROM posts WHERE lang = 'en'
    UNION ALL SELECT 'user_vocab', count(*), count(DISTINCT uid) FROM stored_user_vocab
    UNION ALL SELECT 'vocab_user', count(*), count(DISTINCT word) FROM stored_vocab_user"""

USER_QUERY = f"""
    SELECT request_id, uid AS "user", array_to_string(items, '|') AS words, len(items) AS n_words
    FROM lookup_requests JOIN (SELECT uid, {sql.pieces("words")} AS items FROM stored_user_vocab) USING (uid)
    WHERE kind = 'user'"""

_REQUESTED_WORDS = "(SELECT request_id, unnest(list_distinct(terms)) AS word FROM lookup_requests WHERE kind = 'word')"

WORD_QUERY = f"""
    SELECT word, array_to_string(items, '|') AS users, len(items) AS n_users, n_requests
    FROM (SELECT word, count(*) AS n_requests FROM {_REQUESTED_WORDS} GROUP BY word)
    JOIN (SELECT word, {sql.pieces("users")} AS items FROM stored_vocab_user) USING (word)"""

MULTI_WORD_QUERY = f"""
    WITH sizes AS (SELECT request_id, count(*)::INT AS n_terms FROM {_REQUESTED_WORDS} GROUP BY ALL HAVING n_terms >= 2),
    hits AS (SELECT request_id, uid, count(*)::INT AS n_terms
             FROM {_REQUESTED_WORDS} JOIN {sql.STORED_INVERTED_EDGES} USING (word) GROUP BY ALL)
    SELECT request_id, n_terms, coalesce(string_agg(uid, '|' ORDER BY uid), '') AS users, count(uid) AS n_users
    FROM sizes LEFT JOIN hits USING (request_id, n_terms) GROUP BY ALL"""

SHARED_WORDS = f"""
    SELECT request_id, uid, match_uid, array_to_string(list_sort(items), '|') AS words, len(items) AS overlap
    FROM (SELECT request_id, r.uid, other_uid AS match_uid,
                 list_intersect({sql.pieces("a.words")}, {sql.pieces("b.words")}) AS items
          FROM lookup_requests AS r
          JOIN stored_user_vocab AS a ON a.uid = r.uid JOIN stored_user_vocab AS b ON b.uid = other_uid
          WHERE kind = 'pair')"""

RELATED_WORDS = f"""
    WITH e AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM {sql.STORED_EDGES}),
    pairs AS (
        SELECT a.word, b.word AS related_word, count(*) AS n_both, n_both / (max(a.n + b.n) - n_both) AS jaccard
        FROM e AS a JOIN e AS b ON a.uid = b.uid AND a.word != b.word GROUP BY a.word, b.word HAVING n_both >= 3)
    FROM {sql.top_per_group("pairs", "word", "jaccard DESC, related_word", 5, "related_rank")}"""
