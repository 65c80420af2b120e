"""The input tables of a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wordkin.operators.indexes import explode_forward_index, explode_inverted_index
from wordkin.operators.posts import ENGLISH
from wordkin.operators.vocabulary import VocabularyRules, build_vocabulary_edges
from wordkin.sources import schemas, stop_lists
from wordkin.sources.lines import parse_post_lines, parse_vocabulary_lines, write_lines
from wordkin.sources.scratch import scratch_path
from wordkin.sources.topics import stream_parquet

TABLES = {
    "posts": schemas.POST,
    "post_lines": "file_name STRING, line STRING",
    "vocab_lines": "file_name STRING, line STRING",
    "feed_messages": schemas.FEED_MESSAGE,
    "lookup_requests": schemas.LOOKUP_REQUEST,
    "archives": "archive_name STRING, archive_year INT, archive_month INT, content BINARY",
    "landed_months": "archive_year INT, archive_month INT",
    "stored_user_vocab": "uid STRING, words STRING",
    "stored_vocab_user": "word STRING, users STRING",
    "stop_words": "word STRING, lang STRING",
    "tagged_sentences": schemas.TAGGED_SENTENCE,
}

# A file with a single row group is read by one task. Set this to a partition count to parallelize such input.
INPUT_TASKS = "spark.wordkin.inputTasks"


class Corpus:
    """Reads the input tables with their declared schemas and provides commonly used derived views."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def scan(self, name: str) -> DataFrame:
        """Read a table without repartitioning, for cheap per-row work."""
        return self.spark.read.schema(TABLES[name]).parquet(self._path(name))

    def table(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning it only if ``INPUT_TASKS`` is set."""
        return self._dealt_out(self.scan(name))

    def stream(self, name: str) -> DataFrame:
        """Replay a table as a stream."""
        return self._dealt_out(
            stream_parquet(self.spark, self._path(name), TABLES[name])
        )

    def as_files(self, name: str) -> str:
        """Write a table of captured lines to text files in the shared scratch directory and return their path."""
        path = scratch_path(self.spark, name)
        write_lines(self.table(name), "line", path)
        return path

    def stop_lists(self) -> dict[str, frozenset[str]]:
        return stop_lists.group_by_language(self.scan("stop_words"))

    def rules(self, **options) -> VocabularyRules:
        """Build vocabulary rules using this corpus's English stop words."""
        return VocabularyRules(self.stop_lists().get(ENGLISH, frozenset()), **options)

    def daily_posts(self) -> DataFrame:
        """Parse the post text fields from the captured daily lines."""
        return parse_post_lines(self.table("post_lines"), schemas.POST_TEXT)

    def daily_vocabularies(self) -> DataFrame:
        return parse_vocabulary_lines(self.scan("vocab_lines"))

    def post_edges(self, **options) -> DataFrame:
        """Build vocabulary edges from the historical posts."""
        return build_vocabulary_edges(self.table("posts"), self.rules(**options))

    def stored_edges(self) -> DataFrame:
        """Explode the stored forward index into ``(uid, word)`` edges."""
        return explode_forward_index(self.table("stored_user_vocab"))

    def stored_inverted_edges(self) -> DataFrame:
        return explode_inverted_index(self.table("stored_vocab_user"))

    def requests(self, kind: str) -> DataFrame:
        requests = self.scan("lookup_requests")
        return requests.filter(requests["kind"] == kind)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        n_tasks = self.spark.conf.get(INPUT_TASKS, None)
        return df.repartition(int(n_tasks)) if n_tasks else df
