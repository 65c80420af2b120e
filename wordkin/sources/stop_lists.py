"""Load stop word lists. They are treated as configuration and compile to set lookups in Spark's generated code."""

from pyspark.sql import DataFrame, SparkSession

from wordkin.sources import files

MAX_STOP_WORDS = 100_000

# Spark's English list starts with the classic 127 function words; the rest are contractions and modal verbs.
CLASSIC_ENGLISH_SIZE = 127


def load_default_english() -> frozenset[str]:
    from pyspark.ml.feature import StopWordsRemover

    return frozenset(
        StopWordsRemover.loadDefaultStopWords("english")[:CLASSIC_ENGLISH_SIZE]
    )


def from_file(spark: SparkSession, path: str) -> frozenset[str]:
    """Read whitespace-separated stop words from a text file."""
    return frozenset(files.read_text(spark, path).split())


def group_by_language(stop_words: DataFrame) -> dict[str, frozenset[str]]:
    """Collect a ``(word, lang)`` DataFrame into a set of stop words per language."""
    rows = stop_words.select("lang", "word").limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop lists may hold at most {MAX_STOP_WORDS} words")
    return {
        lang: frozenset(row.word for row in rows if row.lang == lang)
        for lang in {row.lang for row in rows}
    }
