"""Definitions of the tables that jobs persist in a store."""

from wordkin.matching.profiles import SIGNATURE_LANES
from wordkin.sources import archives, schemas
from wordkin.sources.store import MergeStrategy, Table

_MONTH_SCHEMA = "archive_year INT, archive_month INT"
_MONTH_COLUMNS = tuple(archives.MONTH_COLUMNS)

NUM_KEY_SHARDS = 32
HOUR_US = 3_600_000_000


def _hash_shard_expr(column: str) -> str:
    return f"pmod(xxhash64({column}), {NUM_KEY_SHARDS})"


# Serving tables.
USER_VOCAB = Table("user_vocab", "user STRING, words STRING", key=("user",))
VOCAB_USER = Table("vocab_user", "word STRING, users STRING", key=("word",))
TWEET_INFO = Table(
    "tweet_info",
    "tid STRING, time STRING, tweet STRING, udesc STRING, uid STRING, uname STRING",
    key=("tid",),
)
LATEST_POSTS = Table(
    "latest_posts",
    "user STRING, timestamp BIGINT, tweet STRING, from_history BOOLEAN",
    ("user",),
    MergeStrategy.GREATEST,
)
LATEST_BY_ID = Table(
    "latest_by_id",
    "uid STRING, timestamp BIGINT, msg_id BIGINT, uname STRING, tweet STRING",
    ("uid",),
    MergeStrategy.GREATEST,
)
BEST_MATCHES = Table(
    "best_matches",
    "uid STRING, match_uid STRING, overlap BIGINT, n_tied BIGINT",
    key=("uid",),
)
TOP_MATCHES = Table(
    "top_matches",
    "uid STRING, match_uid STRING, overlap BIGINT, match_rank INT",
    key=("uid", "match_rank"),
)

# Vocabulary tables and incremental update state.
EDGES = Table(
    "edges", "uid STRING, word STRING, tf BIGINT, word_rank INT", key=("uid", "word")
)
TERM_COUNTS = Table(
    "term_counts",
    "uid STRING, word STRING, tf BIGINT",
    ("uid", "word"),
    MergeStrategy.SUM,
    shard_by=_hash_shard_expr("uid"),
)
RETRACTED_POSTS = Table("retracted_posts", "id_str STRING", key=("id_str",))
RUNNING_EDGES = Table(
    "running_edges",
    "uid STRING, word STRING, tf BIGINT, tf_added BIGINT, is_new BOOLEAN, changed_by STRING",
    key=("uid", "word"),
)
INDEX_CHANGES = Table(
    "index_changes",
    "word STRING, users STRING, n_added BIGINT, n_removed BIGINT, action STRING",
)
INDEX_MATCHES = Table(
    "index_matches", "uid STRING, match_uid STRING, overlap BIGINT", key=("uid",)
)
MATCHED_VOCAB = Table("matched_vocab", "uid STRING, digest BIGINT", key=("uid",))
MATCH_CHANGES = Table(
    "match_changes",
    "uid STRING, old_match_uid STRING, old_overlap BIGINT, new_match_uid STRING, new_overlap BIGINT",
)
LANGUAGE_INDEX = Table(
    "language_index",
    "lang STRING, word STRING, users STRING, n_users BIGINT",
    partition_by=("lang",),
)
NAME_HISTORY = Table(
    "name_history",
    "uid STRING, period_no INT, uname STRING, valid_from BIGINT, valid_to BIGINT",
    key=("uid", "period_no"),
)

# Daily files.
DAILY_POSTS = Table("daily_posts", schemas.POST)
DAILY_VOCAB = Table("daily_vocab", "user STRING, words STRING")
CHECKED_LINES = Table(
    "checked_lines",
    "file_name STRING, line STRING, verdict STRING",
    partition_by=("verdict",),
)
POSTS_BY_DAY = Table(
    "posts_by_day",
    f"{schemas.POST}, created_ms BIGINT, load_name STRING, post_day STRING",
    partition_by=("load_name", "post_day"),
)

# Monthly archives.
ARCHIVE_RECORDS = Table(
    "archive_records", archives.RECORD_SCHEMA, partition_by=(*_MONTH_COLUMNS, "kind")
)
LANDED_MONTHS = Table(
    "landed_months",
    f"{_MONTH_SCHEMA}, load_no INT",
    _MONTH_COLUMNS,
    MergeStrategy.GREATEST,
)
MONTHLY_INDEX = Table(
    "monthly_index",
    f"{_MONTH_SCHEMA}, uid STRING, words STRING, n_posts BIGINT",
    partition_by=_MONTH_COLUMNS,
)

# Live feed.
LIVE_POSTS = Table(
    "live_posts",
    "tid STRING, removed BOOLEAN, tweet STRING, uid STRING",
    ("tid",),
    MergeStrategy.GREATEST,
)
LIVE_MATCHES = Table(
    "live_matches",
    "uid STRING, timestamp BIGINT, msg_id BIGINT, match_uid STRING, overlap BIGINT",
    ("uid",),
    MergeStrategy.GREATEST,
)
LIVE_POSTINGS = Table(
    "live_postings",
    f"""code BIGINT, id BIGINT, common BOOLEAN, delegated INT, weight INT, n_words INT, tail_size INT, collisions INT,
        {", ".join(f"{lane} BIGINT" for lane in SIGNATURE_LANES)}""",
    key=("code", "id"),
    shard_by=_hash_shard_expr("code"),
)
LIVE_VOCAB = Table(
    "live_vocab", "uname STRING, words STRING", shard_by=_hash_shard_expr("uname")
)
POSTS_WITH_VOCAB = Table(
    "posts_with_vocab", "msg_id BIGINT, user STRING, timestamp BIGINT, words STRING"
)
FEED_HEALTH = Table(
    "feed_health",
    """hour_ms BIGINT, n_messages BIGINT, n_broken BIGINT, n_notices BIGINT,
       n_unlocated BIGINT, n_published BIGINT, n_late BIGINT""",
    ("hour_ms",),
    MergeStrategy.SUM,
)
BROKEN_MESSAGES = Table("broken_messages", schemas.FEED_MESSAGE)
WINDOW_SPEAKERS = Table(
    "window_speakers",
    "window_ms BIGINT, word STRING, uname STRING",
    shard_by="window_ms",
)
WINDOW_WORDS = Table(
    "window_words",
    "window_ms BIGINT, word STRING, n_users BIGINT, n_uses BIGINT",
    ("window_ms", "word"),
    MergeStrategy.SUM,
)
TERM_SUMMARY = Table("term_summary", "word STRING, n_uses BIGINT")
LOOKUP_VOCAB = Table(
    "lookup_vocab",
    "uid STRING, words STRING",
    key=("uid",),
    shard_by=_hash_shard_expr("uid"),
)
OPEN_LOOKUPS = Table(
    "open_lookups",
    "request_id BIGINT, uid STRING, time BIGINT, words STRING",
    shard_by=f"time DIV {HOUR_US}",
)
RECENT_POSTS = Table(
    "recent_posts",
    "uid STRING, time BIGINT, msg_id BIGINT, tweet STRING",
    shard_by=f"time DIV {HOUR_US}",
)
LOOKUP_ANSWERS = Table(
    "lookup_answers",
    "request_id BIGINT, received BIGINT, msg_id BIGINT, tweet STRING, uid STRING, words STRING",
    ("request_id",),
    MergeStrategy.GREATEST,
)

# Models.
TAG_EVIDENCE = Table("tag_evidence", "level INT, cue STRING, tag STRING, n DOUBLE")
TAG_TRIGRAMS = Table("tag_trigrams", "tag1 STRING, tag2 STRING, tag3 STRING, n BIGINT")
TAG_ACCURACY = Table("tag_accuracy", "n_tokens BIGINT, accuracy DOUBLE")
FIELD_WEIGHTS = Table(
    "field_weights", "feature STRING, weight DOUBLE, n_pairs BIGINT, n_positive BIGINT"
)
CLUSTER_MEANS = Table("cluster_means", "word STRING, means ARRAY<DOUBLE>")
TOPICS = Table("topics", "topic_id INT, word STRING, weight DOUBLE")
WORD_VECTORS = Table("word_vectors", "word STRING, rarity DOUBLE, vector ARRAY<FLOAT>")

TABLES_BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
