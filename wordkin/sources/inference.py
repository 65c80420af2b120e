"""Infer the nested schema of JSON lines once, so that later reads can use an explicit schema.

Spark's built-in inference includes lines that are not a single object, drops empty objects and treats empty strings
as null. This module instead deduplicates the lines to one sample per schema and traverses only those samples.
"""

import json
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    inline,
    schema_of_variant,
    try_parse_json,
    udf,
)

from wordkin.functions.messages import is_json_object
from wordkin.sources import files
from wordkin.sources.scratch import materialize

# Pickle this module by value so that the UDF runs without the package installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SCHEMA_FIELDS = 100_000
ELEMENT = "[]"
TYPE_NAMES = {
    dict: "struct",
    list: "array",
    bool: "boolean",
    int: "bigint",
    float: "double",
    str: "string",
}


def collect_field_types(lines: DataFrame) -> DataFrame:
    """Return distinct ``(steps, kind)`` rows: the path segments and observed types of every field at any depth."""
    line_schema = coalesce(schema_of_variant(try_parse_json("line")), "line")
    samples = (
        lines.filter(is_json_object(F.col("line")))
        .select(line_schema.alias("shape"), "line")
        .dropDuplicates(["shape"])
    )
    parse_fields_udf = udf(
        _parse_fields,
        "ARRAY<STRUCT<steps: ARRAY<STRING>, kind: STRING>>",
        useArrow=True,
    )
    return materialize(samples.select(inline(parse_fields_udf("line"))).distinct())


def infer_types_by_path(field_types: DataFrame) -> DataFrame:
    """Return ``(path, data_type)``, merging fields with the same dotted path, e.g. key ``a.b`` and ``b`` in ``a``."""
    return _resolve_types(
        field_types, lambda col: f"substring(array_join({col}, ''), 2)"
    ).toDF("path", "data_type")


def _resolve_types(
    field_types: DataFrame, to_name_sql: Callable[[str], str]
) -> DataFrame:
    """Return one ``(name, data_type)`` row per field.

    ``to_name_sql`` builds the SQL expression that derives a name from path segments. Incompatible types fall back to
    string, and their nested fields are dropped.
    """
    data_type = """CASE WHEN size(kinds) = 1 THEN kinds[0]
                        WHEN sort_array(kinds) = array('bigint', 'double') THEN 'double' ELSE 'string' END"""
    fields = field_types.selectExpr("*", f"{to_name_sql('steps')} AS name")
    types = (
        fields.groupBy("name")
        .agg(collect_set("kind").alias("kinds"))
        .selectExpr("name", f"{data_type} data_type")
    )
    depths = fields.selectExpr("steps", "posexplode(steps) AS (depth, step)").filter(
        "depth > 0"
    )
    ancestors = depths.selectExpr(
        "steps", f"{to_name_sql('slice(steps, 1, depth)')} AS name"
    )
    string_descendants = ancestors.join(
        types.filter("data_type = 'string'"), "name", "left_semi"
    )
    return types.join(
        fields.join(string_descendants, "steps", "left_anti"), "name", "left_semi"
    )


def build_schema_ddl(field_types: DataFrame) -> str:
    """Build a DDL schema string from the observed field types."""
    rows = (
        _resolve_types(field_types, lambda col: col)
        .limit(MAX_SCHEMA_FIELDS + 1)
        .collect()
    )
    if len(rows) > MAX_SCHEMA_FIELDS:
        raise ValueError(
            f"over {MAX_SCHEMA_FIELDS} fields: the keys of these objects are data, not a schema"
        )
    children = defaultdict(list)
    for segments, data_type in sorted(rows):
        children[tuple(segments[:-1])].append((tuple(segments), data_type))

    def to_ddl(segments: tuple, data_type: str) -> str:
        if data_type == "array":
            return f"ARRAY<{to_ddl(*children[segments][0])}>"
        fields = (
            f"`{path[-1][1:].replace('`', '``')}`: {to_ddl(path, dtype)}"
            for path, dtype in children[segments]
        )
        return (
            f"STRUCT< {', '.join(fields)} >"
            if data_type == "struct"
            else data_type.upper()
        )

    return to_ddl((), "struct")


def save_schema(field_types: DataFrame, path: str) -> None:
    files.write_text_atomic(
        field_types.sparkSession, path, build_schema_ddl(field_types)
    )


def load_schema(spark: SparkSession, path: str) -> str:
    return files.read_text(spark, path)


def _parse_fields(line: str) -> list[tuple[list[str], str | None]]:
    return list(_walk_json(json.loads(line, parse_int=_parse_number), []))[1:]


def _parse_number(digits: str) -> int | float:
    return (
        int(digits)
        if len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
        else float(digits)
    )


def _walk_json(
    value: object, segments: list[str]
) -> Iterator[tuple[list[str], str | None]]:
    yield segments, TYPE_NAMES.get(type(value))
    if isinstance(value, dict):
        for key, child in value.items():
            yield from _walk_json(
                child, [*segments, "." + key.encode(errors="replace").decode()]
            )
    elif isinstance(value, list):
        for element in value or [None]:
            yield from _walk_json(element, [*segments, ELEMENT])
