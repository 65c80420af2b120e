"""Strict JSON decoding and lossless encoding of messages."""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Match the body of a JSON string, and the next number or boolean literal outside any string.
STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
NEXT_LITERAL_PATTERN = (
    rf'\G((?:"{STRING_BODY_PATTERN}"|[\s{{}}\[\]:,]|null)*+)([\w.+-]++)'
)


def is_blank(line: Column) -> Column:
    return btrim(line, lit(" \t")) == ""


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one well-formed JSON object. Null yields false.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a sentinel element, which the parser reaches only if there is no trailing content.
    The sentinel contains a hash of the text, so the input cannot spoof it.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"end of message":'), sentinel.cast("string"), lit("}]")
    )
    parsed_sentinels = from_json(
        wrapped, "ARRAY<STRUCT<`end of message`: BIGINT>>", STRICT_JSON_OPTIONS
    )["end of message"]
    is_complete = F.slice(parsed_sentinels, 2, 2) == array(sentinel)
    return coalesce(text.rlike(r"\A\s*\{") & is_complete, lit(False))


def decode_json(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct with the given schema. Any other input yields null.

    A type mismatch nulls only the affected field, except that string fields accept any value as its JSON text.
    For duplicate keys, the last value is used.

    The fast path parses the text once, as a map entry between two sentinel keys that the input cannot spoof. However,
    Spark's parser rounds numbers in string fields and keeps the earlier value of a duplicate key if the last has the
    wrong type. The rare inputs that may hit either case fall back to recursive decoding, one nesting level at a time.
    """
    struct_type = StructType.fromDDL(schema)
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"entries":{"'),
        sentinel,
        lit('":'),
        text,
        lit(',"'),
        sentinel,
        lit('":null}}'),
    )
    wrapper_schema = (
        StructType()
        .add("entries", MapType(StringType(), struct_type))
        .add("fault", StringType())
    )
    string_keys_pattern = "|".join(
        sorted(set(map(re.escape, _iter_string_field_names(struct_type))))
    )
    may_be_rounded = text.rlike(
        rf'"(?:{string_keys_pattern})"\s*+:\s*+(?:-0|-?[0-9]++[.eE]|[\[{{])'
    )

    def unwrap_or_reparse(parsed: Column) -> Column:
        is_complete = map_keys(parsed["entries"]) == array(sentinel, sentinel)
        fast_path = when(is_complete, map_values(parsed["entries"])[0])
        fallback = when(
            is_json_object(text), _decode_members(_add_type_tags(text), struct_type)
        )
        return when(parsed["fault"].isNull() & ~may_be_rounded, fast_path).otherwise(
            fallback
        )

    first_pass = from_json(
        wrapped,
        wrapper_schema,
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"},
    )
    return transform(array(first_pass), unwrap_or_reparse)[0]


def _iter_string_field_names(
    data_type: DataType, field_name: str = ""
) -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_field_names(field.dataType, field.name)
    elif isinstance(data_type, ArrayType):
        yield from _iter_string_field_names(data_type.elementType, field_name)
    elif isinstance(data_type, StringType):
        yield field_name


def _add_type_tags(text: Column) -> Column:
    """Tag well-formed JSON: prefix each string with ``s``, and quote each number or boolean with an ``l`` prefix."""
    return regexp_replace(
        regexp_replace(text, f'"({STRING_BODY_PATTERN})"', '"s$1"'),
        NEXT_LITERAL_PATTERN,
        '$1"l$2"',
    )


def _decode_tagged(value: Column, data_type: DataType) -> Column:
    """Decode a type-tagged value, parsing every member as a string first to avoid type mismatches."""
    content = substring(value, 2, (1 << 31) - 2)
    if isinstance(data_type, StringType):
        untagged = regexp_replace(
            value, f'"l([^"]*+)"|(")s({STRING_BODY_PATTERN}")', "$1$2$3"
        )
        return when(value.rlike(r"\A[sl]"), content).otherwise(untagged)
    if isinstance(data_type, VariantType):
        parsed = try_parse_json(_decode_tagged(value, StringType()))
        return when(value.startswith("s"), content.cast(data_type)).otherwise(parsed)
    if isinstance(data_type, StructType):
        return when(value.startswith("{"), _decode_members(value, data_type))
    if isinstance(data_type, ArrayType):
        elements = from_json(value, "ARRAY<STRING>")
        decoded = array(
            transform(
                elements, lambda element: _decode_tagged(element, data_type.elementType)
            )
        )
        valid = F.filter(
            decoded,
            lambda arr: size(array_compact(arr)) == size(array_compact(elements)),
        )
        return when(value.startswith("["), get(valid, 0))
    is_literal = (
        value.isin("ltrue", "lfalse")
        if isinstance(data_type, BooleanType)
        else value.startswith("l")
    )
    return when(is_literal, content.try_cast(data_type))


def _decode_members(value: Column, schema: StructType) -> Column:
    # Use positional field names because Spark SQL cannot distinguish keys that differ only in case.
    tagged_schema = StructType()
    positional_schema = StructType()
    for index, field in enumerate(schema):
        tagged_schema.add(f"s{field.name}", StringType())
        positional_schema.add(f"m{index}", StringType())

    def decode_struct(members: Column) -> Column:
        return struct(
            *(
                _decode_tagged(members[f"m{i}"], f.dataType).alias(f.name)
                for i, f in enumerate(schema)
            )
        )

    return transform(
        array(from_json(value, tagged_schema).cast(positional_schema)), decode_struct
    )[0]


def has_key(text: Column, key: str) -> Column:
    """Return whether a JSON object has the given top-level key, even if its value is null."""
    return coalesce(array_contains(json_object_keys(text), key), lit(False))


def encode_json(record: Column) -> Column:
    """Serialize a record as single-line JSON, including null fields."""
    return to_json(record, {"ignoreNullFields": "false"})
