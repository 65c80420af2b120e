"""The deterministic model queries in DuckDB SQL."""

from wordkin.plans import common_sql as sql

_TAG_COUNTS = """(
    SELECT *, count(*) AS n
    FROM (SELECT unnest(tokens) AS word, unnest(tags) AS learned FROM tagged_sentences WHERE NOT held_out)
    WHERE word IS NOT NULL AND learned IS NOT NULL GROUP BY ALL)"""

LEXICON = f"(SELECT word, learned FROM {sql.top_per_group(_TAG_COUNTS, 'word', 'n DESC, learned', 1)})"

POS_FILTERED_VOCABULARY = f"""
    WITH kept AS (
        SELECT uid, word, coalesce(learned, 'NN') AS tag, tf FROM {sql.term_counts()} LEFT JOIN {LEXICON} USING (word)
        WHERE tag NOT IN ('DET', 'CNJ', 'RB', 'JJ', 'PRP', 'TO', 'IN'))
    SELECT * EXCLUDE (word_rank) FROM {sql.edges("kept")}"""

NOUN_PHRASE_VOCABULARY = f"""
    WITH numbered AS MATERIALIZED (
        SELECT uid, words, row_number() OVER () AS post
        FROM {sql.tokenize_posts(text="(' ' || tweet)")} WHERE uid IS NOT NULL),
    tagged AS (
        SELECT *, if(word IN ('rt', 'http', 'https') OR word LIKE 'tco%', '', coalesce(learned, 'NN')) AS tag
        FROM (SELECT uid, post, unnest(words) AS word, unnest(range(len(words))) AS pos FROM numbered)
        LEFT JOIN {LEXICON} USING (word)),
    joined AS (
        SELECT *, lag(tag, 1, '') OVER (PARTITION BY post ORDER BY pos) || tag IN ('JJJJ', 'JJNN', 'NNNN') AS continues
        FROM tagged),
    phrases AS (
        SELECT uid, string_agg(word, ' ' ORDER BY pos) AS word
        FROM (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY post ORDER BY pos) AS chunk FROM joined)
        GROUP BY uid, post, chunk HAVING count(*) >= 2 AND bool_or(tag = 'NN'))
    SELECT uid, word AS phrase, tf FROM {sql.edges("(SELECT *, count(*) AS tf FROM phrases GROUP BY ALL)")}"""
