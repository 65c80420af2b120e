"""The vocabulary queries in DuckDB SQL."""

from wordkin.plans import common_sql as sql
from wordkin.plans.text_sql import BIGRAMS

MONTHLY_COUNTS = sql.term_counts(
    f"(SELECT *, {sql.MONTH} AS month FROM {sql.tokenize_posts()})", "uid, month"
)

TERM_FREQUENCY = f"FROM {sql.term_counts()}"

VOCABULARY_EDGES = f"FROM {sql.EDGES}"

TOP_TERMS = f"SELECT uid, word, tf, word_rank AS rank FROM {sql.EDGES}"

SORTED_VOCABULARY = f"FROM {sql.build_forward_index(sql.EDGES)}"

URL_FREE_VOCABULARY = f"FROM {sql.build_forward_index(sql.edges(sql.term_counts(sql.tokenize_posts(all_links=True))))}"

BIGRAM_VOCABULARY = f"""
    SELECT uid, word AS term, len(string_split(word, ' '))::INT AS n_words, tf
    FROM {sql.edges(sql.term_counts(terms=f"terms || {BIGRAMS}"))}"""

_DESCRIPTION_COUNTS = sql.term_counts(sql.tokenize_posts(text="coalesce(udesc, '')"))

FIELD_COUNTS = f"""(
    SELECT uid, word, coalesce(d.tf, 0) AS tf_desc, a.tf - tf_desc AS tf_text, 3 * tf_desc + tf_text AS score
    FROM {sql.term_counts()} AS a LEFT JOIN {_DESCRIPTION_COUNTS} AS d USING (uid, word))"""

WEIGHTED_TERMS = f"SELECT * EXCLUDE (place) FROM {sql.top_per_group(FIELD_COUNTS, 'uid', 'score DESC, word', 100)}"

_MERGED_COUNTS = f"""(
    SELECT uid, word, coalesce(h.tf, 0) + coalesce(d.tf, 0) AS tf, coalesce(d.tf, 0) AS tf_added
    FROM {sql.term_counts()} AS h FULL JOIN {sql.term_counts(sql.tokenize_posts(sql.DAILY_POSTS))} AS d USING (uid, word))"""

INCREMENTAL_VOCABULARY = f"""
    SELECT uid, word, n.tf, tf_added, o.tf IS NULL AS is_new
    FROM {sql.edges(_MERGED_COUNTS)} AS n LEFT JOIN {sql.EDGES} AS o USING (uid, word)"""

CLEANING_FUNNEL = f"""
    WITH split AS (FROM {sql.tokenize_posts()}),
    items AS (
        SELECT 'raw' AS stage, uid, NULL AS word FROM {sql.HISTORY_POSTS}
        UNION ALL SELECT 'english', uid, NULL FROM {sql.HISTORY_POSTS} WHERE lang = 'en'
        UNION ALL SELECT 'words', uid, unnest(words) FROM split
        UNION ALL SELECT 'tokens', uid, unnest(tokens) FROM split
        UNION ALL SELECT 'terms', uid, unnest(terms) FROM split WHERE uid IS NOT NULL
        UNION ALL SELECT 'edges', uid, word FROM {sql.EDGES})
    SELECT s.stage, count(items.stage) AS n_items, count(DISTINCT uid) AS n_users,
           if(s.stage IN ('raw', 'english'), NULL, count(DISTINCT word)) AS n_words
    FROM (SELECT unnest(['raw', 'english', 'words', 'tokens', 'terms', 'edges']) AS stage) AS s
    LEFT JOIN items ON s.stage = items.stage GROUP BY s.stage"""

STOPWORD_CANDIDATES = f"""
    WITH e AS (FROM {sql.EDGES}),
    w AS (SELECT word, count(*) AS n_users, sum(tf)::BIGINT AS total_tf, n_users * (n_users - 1) AS n_pairs
          FROM e GROUP BY word)
    SELECT word, n_users, n_users / (SELECT count(DISTINCT uid) FROM e) AS user_share, total_tf, n_pairs,
           n_pairs / (SELECT greatest(sum(n_pairs), 1) FROM w) AS pair_share
    FROM w WHERE 10 * n_users >= (SELECT count(DISTINCT uid) FROM e)"""

VOCABULARY_DRIFT = f"""
    WITH v AS (SELECT uid, month, list(word) AS words FROM {sql.edges(MONTHLY_COUNTS, "uid, month")} GROUP BY ALL)
    SELECT b.uid, strftime(b.month, '%Y-%m') AS post_month, len(list_intersect(a.words, b.words)) AS n_kept,
           len(b.words) - n_kept AS n_added, len(a.words) - n_kept AS n_dropped,
           n_kept / (n_kept + n_added + n_dropped) AS jaccard
    FROM v AS a JOIN v AS b ON a.uid = b.uid AND a.month + INTERVAL 1 MONTH = b.month"""
