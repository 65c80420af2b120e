import json
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.support import to_multiset, make_df, read_rows, write_lines
from wordkin.functions.messages import decode_json, is_json_object
from wordkin.operators.posts import filter_has_text_key
from wordkin.plans import daily
from wordkin.sources import inference, lines
from wordkin.sources.corpus import Corpus

VALID_JSON_OBJECTS = [
    "{}",
    ' \t{"a": [1, {"b": null}]}\r\n',
    '{"a":1,"a":2}',
    '{"end of message":"x"}',
    '{"a":"}],"}',
]

# Synthetic test inputs, all intentionally invalid.
INVALID_JSON_OBJECTS = [
    *(
        None,
        "",
        "null",
        "5",
        '""',
        "[]",
        "[{}]",
        "{",
        "{}{}",
        "{},{}",
        "{} x",
        "{}}",
        "{}]",
        '{},"k":{}',
    ),
    *(
        "{'a':1}",
        "{a:1}",
        '{"a":1,}',
        '{"a":01}',
        '{"a":NaN}',
        '{"a":"\t"}',
        '{"a":"\\q"}',
        '{"a":{x},"b":1}',
    ),
    *('{},{"end of message":1}]', '{}},"entries":{"k":{}', '{}},"k":{"k":{}', "{}}}"),
]


def make_lines_df(spark, texts):
    return make_df(spark, [(text,) for text in texts], "line STRING")


@pytest.mark.parametrize(
    "is_well_formed",
    [is_json_object, lambda line: decode_json(line, "a STRING").isNotNull()],
)
def test_well_formed_line_requires_exactly_one_json_object(spark, is_well_formed):
    classified_df = make_lines_df(
        spark, VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS
    ).select("line", is_well_formed(col("line")))
    assert dict(classified_df.collect()) == dict.fromkeys(
        VALID_JSON_OBJECTS, True
    ) | dict.fromkeys(INVALID_JSON_OBJECTS, False)


def test_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        '{"n":"1","s":"a"}': (None, "a", None),
        '{"n":3000000000,"s":[1,{"k":true}]}': (None, '[1,{"k":true}]', None),
        '{"o":{"n":{"s":"inner"},"s":"b"},"S":"x"}': (None, None, (None, "b")),
        '{"o":[1],"n":1,"n":2,"s":"a","s":null}': (2, None, None),
    }
    decoded_col = decode_json(
        col("line"), "n INT, s STRING, o STRUCT<n: INT, s: STRING>"
    )
    assert (
        dict(make_lines_df(spark, expected).select("line", decoded_col).collect())
        == expected
    )


def test_duplicate_key_uses_last_value_even_on_type_mismatch(spark):
    expected = {
        '{"n":5,"n":"x","b":true}': (None, True, None, None),
        '{"n":5,"n":"5","b":true,"b":1}': (None, None, None, None),
        '{"n":"x","n":-5,"o":{"s":"u"},"o":7}': (-5, None, None, None),
        '{"o":{"s":"u"},"o":"{}","a":[{"s":"x"}],"a":{}}': (None, None, None, None),
        '{"o":7,"o":{"s":"say \\"l1\\", 2"},"a":[{"s":null}, null]}': (
            None,
            None,
            ('say "l1", 2',),
            [(None,), None],
        ),
    }
    decoded_col = decode_json(
        col("line"),
        "n BIGINT, b BOOLEAN, o STRUCT<s: STRING>, a ARRAY<STRUCT<s: STRING>>",
    )
    assert (
        dict(make_lines_df(spark, expected).select("line", decoded_col).collect())
        == expected
    )


def test_string_field_preserves_numeric_literal_formatting(spark):
    values = [
        "1.50",
        "1e3",
        "12345678901234567890.5",
        "-0",
        "7",
        "true",
        '[1.50,{"k":"1.50","l":-2E+2}]',
    ]
    lines_df = make_lines_df(
        spark, [f'{{"s": {value}, "o": {{"t" :{value}}}}}' for value in values]
    )
    decoded_df = lines_df.select(
        decode_json(col("line"), "s STRING, o STRUCT<t: STRING>").alias("post")
    )
    assert to_multiset(decoded_df.select("post.s", "post.o.t")) == to_multiset(
        zip(values, values)
    )


def test_colliding_field_paths_are_deduplicated(spark):
    field_types = inference.collect_field_types(
        make_lines_df(spark, ['{"a":{"b":1},"a.b":"s","c":[1],"c[]":2.5}'])
    )
    expected = {"a": "struct", "a.b": "string", "c": "array", "c[]": "double"}
    assert to_multiset(inference.infer_types_by_path(field_types)) == to_multiset(
        expected.items()
    )


def test_text_key_filter_accepts_null_text(spark):
    accepted_lines = ['{"text":null}', '{"te\\u0078t":5}']
    rejected_lines = [
        '{"Text":"a"}',
        '{"warning":{"text":"a"}}',
        '{"text":"a"} x',
        "{'text':'a'}",
    ]
    assert to_multiset(
        filter_has_text_key(
            make_lines_df(spark, accepted_lines + rejected_lines), "line"
        )
    ) == to_multiset((line,) for line in accepted_lines)


@pytest.mark.parametrize("query", [daily.json_encode, daily.json_encode_posts])
def test_posts_round_trip_through_json(spark, data_dir, query):
    encoded_df = query(spark, data_dir)
    messages = Counter(
        (tid, json.dumps(json.loads(value))) for tid, value in encoded_df.collect()
    )
    assert messages == Counter(
        (row["id_str"], json.dumps(row)) for row in read_rows(data_dir, "posts")
    )
    assert (
        lines.parse_post_lines(encoded_df.toDF("tid", "line"))
        .exceptAll(Corpus(spark, data_dir).scan("posts"))
        .isEmpty()
    )


def test_inferred_types(spark, tmp_path):
    json_lines = [
        '{"i":1,"d":1,"big":1,"mixed":{"below":1},"blank":"","none":null,"empty":{},"list":[],"a.b":[[{"c":true}]]}',
        '{"i":null,"d":1.0,"big":9223372036854775808,"mixed":2,"blank":3,"twice":"x","twice":1}',
        '[{"ignored":1}]',
        '{"ignored":1} x',
    ]
    path = write_lines(tmp_path / "posts.json", json_lines)
    field_types = inference.collect_field_types(lines.read_lines(spark, path))
    assert dict(inference.infer_types_by_path(field_types).collect()) == {
        **{
            "i": "bigint",
            "d": "double",
            "big": "double",
            "mixed": "string",
            "blank": "string",
            "none": "string",
        },
        **{"empty": "struct", "list": "array", "list[]": "string", "twice": "bigint"},
        **{
            "a.b": "array",
            "a.b[]": "array",
            "a.b[][]": "struct",
            "a.b[][].c": "boolean",
        },
    }
    inference.save_schema(field_types, str(tmp_path / "schema"))
    posts_df = lines.read_posts(
        spark, path, inference.load_schema(spark, str(tmp_path / "schema"))
    )
    result_df = posts_df.selectExpr("i", "mixed", "`a.b`[0][0].c")
    assert to_multiset(result_df) == to_multiset(
        [
            (1, '{"below":1}', True),
            (None, "2", None),
            (None, None, None),
            (None, None, None),
        ]
    )


def test_inferred_schema_matches_spark_for_well_formed_posts(spark, data_dir, tmp_path):
    def flatten_schema(path: str, data_type):
        yield path[1:], data_type.simpleString().partition("<")[0]
        for field in getattr(data_type, "fields", ()):
            yield from flatten_schema(f"{path}.{field.name}", field.dataType)
        if hasattr(data_type, "elementType"):
            yield from flatten_schema(f"{path}[]", data_type.elementType)

    valid_lines_df = (
        Corpus(spark, data_dir).scan("post_lines").filter(is_json_object(col("line")))
    )
    lines.write_lines(valid_lines_df, "line", str(tmp_path / "objects"))
    expected = list(
        flatten_schema("", spark.read.json(str(tmp_path / "objects")).schema)
    )[1:]
    assert to_multiset(daily.json_schema_inference(spark, data_dir)) == to_multiset(
        expected
    )
