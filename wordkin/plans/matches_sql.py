"""The match queries in DuckDB SQL, by brute force over all pairs of users who share a word."""

from wordkin.plans import common_sql as sql
from wordkin.plans.vocabularies_sql import WEIGHTED_TERMS


def overlaps_sql(edges: str, candidate_edges: str = "e", more: str = "") -> str:
    return f"""(
        WITH e AS (FROM {edges})
        SELECT a.uid, b.uid AS match_uid, {more} count(*) AS overlap
        FROM e AS a JOIN {candidate_edges} AS b ON a.word = b.word AND a.uid != b.uid GROUP BY a.uid, b.uid)"""


def _top_k_matches(pairs: str, k: int) -> str:
    return sql.top_per_group(pairs, "uid", "overlap DESC, match_uid", k, "match_rank")


def _best_matches_with_ties(pairs: str) -> str:
    return f"(FROM {pairs} QUALIFY overlap = max(overlap) OVER (PARTITION BY uid))"


STORED_OVERLAPS = overlaps_sql(sql.STORED_EDGES)

BEST_MATCH = f"FROM {_best_matches_with_ties(overlaps_sql(sql.EDGES))}"

BEST_MATCH_JOB = f"""
    SELECT uid, min(match_uid) AS match_uid, overlap, count(*) AS n_tied FROM ({BEST_MATCH}) GROUP BY ALL"""

_WEIGHTED_OVERLAPS = overlaps_sql(
    f"({WEIGHTED_TERMS})", more="sum(least(a.score, b.score))::BIGINT AS strength,"
)

WEIGHTED_BEST_MATCH = f"SELECT * EXCLUDE (place) FROM {sql.top_per_group(_WEIGHTED_OVERLAPS, 'uid', 'strength DESC, match_uid', 1)}"

MATCH_REPLY_RATE = f"""
    WITH replies AS (
        SELECT DISTINCT a.uid, b.uid AS match_uid, true AS talked
        FROM {sql.HISTORY_POSTS} AS a JOIN (SELECT DISTINCT uid, uname FROM {sql.HISTORY_POSTS}) AS b
        ON a.in_reply_to_screen_name = b.uname)
    SELECT overlap, count(*) AS n_users, count(talked) AS n_in_touch, n_in_touch / n_users AS rate
    FROM ({BEST_MATCH_JOB}) LEFT JOIN (FROM replies UNION SELECT match_uid, uid, true FROM replies)
    USING (uid, match_uid) GROUP BY overlap"""

TOP_MATCHES = f"FROM {_top_k_matches(STORED_OVERLAPS, 10)}"

MATCH_REQUEST_JOB = f"""
    WITH best AS (
        SELECT m.uid, match_uid, overlap,
               array_to_string(list_sort(list_intersect({sql.pieces("a.words")}, {sql.pieces("b.words")})), '|') words
        FROM {_top_k_matches(STORED_OVERLAPS, 1)} AS m
        JOIN stored_user_vocab AS a ON a.uid = m.uid JOIN stored_user_vocab AS b ON b.uid = match_uid)
    SELECT request_id, r.uid,
           CASE WHEN s.uid IS NULL THEN 'unknown' WHEN match_uid IS NULL THEN 'unmatched' ELSE 'matched' END AS status,
           match_uid, coalesce(overlap, 0) AS overlap, best.words, uname AS match_uname, tweet
    FROM lookup_requests AS r LEFT JOIN stored_user_vocab AS s ON s.uid = r.uid LEFT JOIN best ON best.uid = r.uid
    LEFT JOIN {sql.top_per_group(sql.filter_valid_posts(sql.FEED_MESSAGES), "uid", "millis DESC, msg_id DESC", 1)} AS p ON p.uid = match_uid
    WHERE kind = 'match'"""

USER_OVERLAP = f"FROM {STORED_OVERLAPS} WHERE overlap >= 20"

MUTUAL_BEST_MATCHES = f"""
    WITH best AS (FROM {_best_matches_with_ties(STORED_OVERLAPS)})
    FROM best WHERE uid < match_uid INTERSECT SELECT match_uid, uid, overlap FROM best"""

_RARE_EDGES = (
    f"(FROM {sql.STORED_EDGES} QUALIFY count(*) OVER (PARTITION BY word) <= 50)"
)

BEST_MATCH_RARE_WORDS = f"FROM {_best_matches_with_ties(overlaps_sql(_RARE_EDGES))}"

_REQUESTED_USER_EDGES = f"(FROM {sql.STORED_EDGES} WHERE uid IN (SELECT uid FROM lookup_requests WHERE kind = 'match'))"

MATCH_CANDIDATES = f"FROM {_top_k_matches(overlaps_sql(_REQUESTED_USER_EDGES, sql.STORED_INVERTED_EDGES), 20)}"

_ACTIVE_USER_VOCAB = f"(SELECT uname AS uid, words FROM {sql.VOCAB_FILE} WHERE uname IN (SELECT uname FROM {sql.DAILY_POSTS}))"

ACTIVE_USER_MATCHES = f"""
    SELECT uid AS uname, match_uid AS match_uname, overlap
    FROM {_top_k_matches(overlaps_sql(f"(SELECT DISTINCT * FROM {sql.explode_forward_index(_ACTIVE_USER_VOCAB)})"), 1)}"""

NEARBY_MATCHES = f"""
    WITH seen AS (FROM {sql.FEED_MESSAGES} WHERE has_text AND {sql.HAS_VALID_COORDINATES} AND uid IS NOT NULL),
    places AS (FROM {sql.top_per_group("seen", "uid", "received_at DESC, msg_id DESC", 1)}),
    near AS (
        SELECT o.*, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
        FROM {STORED_OVERLAPS} AS o JOIN places AS a ON a.uid = o.uid JOIN places AS b ON b.uid = match_uid
        WHERE distance_km <= 50)
    SELECT * EXCLUDE (match_rank) FROM {_top_k_matches("near", 1)}"""

MATCH_REFRESH = f"""
    SELECT uid, o.match_uid AS old_match_uid, o.overlap AS old_overlap,
           n.match_uid AS new_match_uid, n.overlap AS new_overlap
    FROM {_top_k_matches(STORED_OVERLAPS, 1)} AS o
    FULL JOIN {_top_k_matches(overlaps_sql(sql.explode_forward_index(sql.UPSERTED_FORWARD)), 1)} AS n USING (uid)
    WHERE o.match_uid IS DISTINCT FROM n.match_uid OR o.overlap IS DISTINCT FROM n.overlap"""

APPROX_SIMILAR_USERS = f"""
    WITH sizes AS (SELECT uid, count(*) AS n FROM {sql.STORED_EDGES} GROUP BY uid)
    SELECT o.*, overlap / (a.n + b.n - overlap) AS jaccard
    FROM {STORED_OVERLAPS} AS o JOIN sizes AS a ON a.uid = o.uid JOIN sizes AS b ON b.uid = match_uid
    WHERE o.uid < match_uid AND jaccard >= 0.5"""

MATCH_COMMUNITIES = f"""
    WITH RECURSIVE links AS MATERIALIZED ({USER_OVERLAP}),
    reached AS (
        SELECT uid, uid AS origin FROM stored_user_vocab
        UNION SELECT match_uid, origin FROM reached JOIN links USING (uid) WHERE origin < match_uid)
    SELECT uid, community, count(*) OVER (PARTITION BY community) AS n_members, coalesce(n, 0) AS n_links
    FROM (SELECT uid, min(origin) AS community FROM reached GROUP BY uid)
    LEFT JOIN (SELECT uid, count(*) AS n FROM links GROUP BY uid) USING (uid)"""

MATCH_REACH = f"""
    WITH RECURSIVE best AS MATERIALIZED (FROM {_top_k_matches(STORED_OVERLAPS, 3)}),
    steps AS MATERIALIZED (SELECT uid AS other_uid, match_uid FROM best UNION SELECT match_uid, uid FROM best),
    walks AS (
        SELECT uid, uid AS other_uid, 0 AS hops FROM stored_user_vocab
        UNION SELECT uid, match_uid, hops + 1 FROM walks JOIN steps USING (other_uid) WHERE hops < 4)
    SELECT request_id, uid, other_uid, min(hops) AS hops
    FROM lookup_requests LEFT JOIN walks USING (uid, other_uid)
    WHERE kind = 'pair' AND uid IN (SELECT uid FROM stored_user_vocab)
      AND other_uid IN (SELECT uid FROM stored_user_vocab)
    GROUP BY ALL"""
