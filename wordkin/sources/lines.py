"""Readers and writers for line-oriented files: JSON posts and the comma-delimited vocabulary snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, get, lit, nullif, split

from wordkin.functions.messages import is_blank
from wordkin.functions.text import percent_decode
from wordkin.operators.posts import with_post
from wordkin.sources import schemas

# Field delimiter and null marker of the vocabulary file format.
FIELD_DELIMITER = ","
NULL_FIELD = r"\N"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as ``(file_name, line)`` rows."""
    file_name = percent_decode(col("_metadata.file_name"))
    return spark.read.text(path).select(file_name, "value").toDF("file_name", "line")


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one column as text files. The output directory must not already exist."""
    df.select(column).write.text(path)


def parse_post_lines(
    lines: DataFrame, schema: str = schemas.POST, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-blank line as a post. A line that is not a JSON object produces a row of nulls."""
    return with_post(lines.filter(~is_blank(col("line"))), "line", schema).select(
        *keep, "post.*"
    )


def read_posts(spark: SparkSession, path: str, schema: str = schemas.POST) -> DataFrame:
    """Read JSON Lines files with an explicit schema.

    Spark's JSON reader is avoided because it emits multiple rows for a line containing an array or several objects.
    """
    return parse_post_lines(read_lines(spark, path), schema)


def parse_vocabulary_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``(user, words)``. The format has no header, quoting or trimming; extra fields are ignored.

    Spark's CSV reader is avoided because it skips empty lines and reads empty fields as null.
    """
    fields = split("line", FIELD_DELIMITER, 3)
    return lines.select(
        nullif(get(fields, 0), lit(NULL_FIELD)).alias("user"),
        nullif(get(fields, 1), lit(NULL_FIELD)).alias("words"),
    )


def read_vocabularies(spark: SparkSession, path: str) -> DataFrame:
    return parse_vocabulary_lines(read_lines(spark, path))


def format_vocabulary_lines(vocabularies: DataFrame) -> DataFrame:
    """Serialize ``(user, words)`` rows to ``(user, line)``, dropping users whose name the format cannot represent."""
    user = vocabularies["user"]
    is_serializable = (user != NULL_FIELD) & ~user.rlike(rf"[{FIELD_DELIMITER}\r\n]")
    line = concat_ws(FIELD_DELIMITER, user, coalesce("words", lit(NULL_FIELD)))
    return vocabularies.filter(is_serializable).select(user, line.alias("line"))
