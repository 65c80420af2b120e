"""Test data builders and result comparison helpers. All posts, names and IDs are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordkin.operators.vocabulary import VocabularyRules

RULES = VocabularyRules(stop_words={"and", "do", "i", "the"})


def post(
    tid,
    uid,
    text,
    screen_name=None,
    description=None,
    lang="en",
    time=1443657600000,
    **extra_fields,
) -> dict:
    author = {
        "id_str": uid,
        "screen_name": screen_name or f"name{uid}",
        "description": description,
    }
    return {
        "id_str": tid,
        "lang": lang,
        "timestamp_ms": str(time),
        "text": text,
        "user": author,
        **extra_fields,
    }


SAMPLE_POSTS = [
    post(
        "101", "1", "RT @bo: Spark and coffee! http://t.co/Ab1", "ana", "Coffee lover"
    ),
    post(
        "102", "1", "I'll hike, don't follow", "ana", "Coffee lover", time=1443657605000
    ),
    post(
        "103", "2", "#Spark + coffee = joy https://t.co/Zz9", "bo", time=1443657601000
    ),
    post(
        "104",
        "3",
        "e-mail x 42",
        "cy",
        "http://example.org/me hike café",
        time=1443657602000,
    ),
    post("105", "4", "spark coffee", "di", "hola", lang="es"),
    post("106", "5", "x y the", "ed", time=1443657604000),
    post("107", "1", "spark", "ana", "Coffee lover", time=1443657599000),
]

# The sample posts, followed by a delete notice, a post with null text and an intentionally truncated line.
SAMPLE_LINES = [
    *map(json.dumps, SAMPLE_POSTS),
    '{"delete":{"status":{"id_str":"99"}}}',
    '{"id_str":"109","text":null}',
    '{"id_str":',
]


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_edges_df(spark: SparkSession, vocabularies: dict) -> DataFrame:
    pairs = [
        (uid, word) for uid, words in vocabularies.items() for word in sorted(words)
    ]
    return make_df(spark, pairs, "uid STRING, word STRING")


def to_multiset(rows) -> Counter:
    """Return a multiset of rows for order-independent comparison, rounding floats to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def write_lines(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
