"""Test documents and helpers for the corpus operators. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, length, lit

from tests.support import make_df

SYLLABLES = "an be co da el fi go hu is ka lo me nu or pa ri sé tu".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "n_rows",
    "fingerprint",
    "score",
    "spans",
    "kept",
    "group",
    "digest",
    "node",
    "_salt",
    "a.b",
)


def generate_text(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r"),
    (904, "One"),
    (905, "ÉCOLE\xa0two \U0001f600\x00 words\x1c"),
    (None, "a row without an id, and more words than the rules ask for"),
    (None, None),
    *[(906, "the very same row comes three times over in this little table")] * 3,
    (907, "one id with two texts"),
    (907, "and this is the other of them"),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
    (908, generate_text(908, 60_000)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang, source])`` rows, adding conflicting map columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs = make_df(
        spark, padded_rows, "doc_id BIGINT, text STRING, lang STRING, source STRING"
    ).repartition(3)
    extra_columns = {
        name: create_map(lit(1), lit(name)) for name in CONFLICTING_COLUMN_NAMES
    }
    return docs.withColumns({"n_chars": length("text").cast("long"), **extra_columns})


def expected_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest non-null id in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "Python" in plan or "Arrow" in plan
