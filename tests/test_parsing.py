"""Test that valid JSON parses despite type mismatches and duplicate keys, using synthetic bodies."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tests.support.builders import (
    BASE_DATE,
    InputTableBuilder,
    make_pool_entry,
    make_success_response,
)
from tests.support.compare import records, collect_sorted_tuples
from yieldmart import tables as t
from yieldmart.functions.parsing import parse_json
from yieldmart.plans import staging
from yieldmart.reports.drift import profile_field_types
from yieldmart.sources import feeds

SCHEMA_MISMATCH_BODY = '{"status":"success","data":[{"apy":"x","apy":2},3]}'
SCHEMA = "struct<a: string, b: double, c: array<struct<a: string, b: double, c: array<string>>>>"
SCALARS = [
    *"null true 0 -12 2.5 1234567890.1234567890123".split(),
    *map(
        json.dumps, ["", "s", "7.5", "NaN", '[{"a":"b"}]', '{"b":1}', 'é\n"1\\', "end"]
    ),
]


def make_responses_df(spark, **bodies_by_feed: list[str]):
    builder = InputTableBuilder()
    for feed, bodies in bodies_by_feed.items():
        for body in bodies:
            builder.respond(feed, body, pool_id="p", platform="", address="0x1")
    return builder.frame(spark, t.FEED_RESPONSES)


def random_json(rng: random.Random, depth: int = 0) -> str:
    """Generate JSON that mostly alternates objects and arrays, with frequent duplicate keys."""
    brackets = rng.choices(["{}", "[]", ""], [(8, 1, 2), (1, 5, 4)][depth % 2])[0]
    if not brackets or depth > 3:
        return rng.choice(SCALARS)
    keys = (
        f'"{key}" : ' * (brackets == "{}")
        for key in rng.choices("abccs", k=rng.randint(0, 5))
    )
    return (
        brackets[0]
        + ",".join(key + random_json(rng, depth + 1) for key in keys)
        + brackets[1]
    )


def conform_to_schema(value: object, data_type: DataType) -> object:
    """Coerce a parsed JSON value, whose numbers may be strings, to the given Spark data type."""
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: conform_to_schema(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [conform_to_schema(element, data_type.elementType) for element in value]
    if isinstance(data_type, StringType):
        return (
            try_parse_json(value)
            if isinstance(value, str) and re.match(r"[{[]|true", value)
            else value
        )
    is_number = data_type.typeName() == "double" and re.fullmatch(
        r"-?[\d.]+", str(value)
    )
    return float(value) if is_number else None


def try_parse_json(text: str) -> object:
    try:
        return json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return None


def test_parse_json_matches_python_parser_on_fuzzed_input(spark):
    rng = random.Random(0)
    schema = DataType.fromDDL(SCHEMA)
    texts = [random_json(rng) for _ in range(3_000)]
    for text in texts[:1_500]:
        pos = rng.randrange(len(text))
        texts += [text[:pos], text[:pos] + rng.choice('",:]}{\\') + text[pos + 1 :]]
    texts += ['{1:2,"b":[]}', '{"b":[],"a":01}', '{"b":[]},"end"]', '{"b":[]}"']
    texts.append('{"a":"' + '\\"' * 100_000)
    df = spark.createDataFrame(enumerate(texts), "number int, text string")
    parsed_rows = records(
        df.withColumn("value", expr(parse_json("text", SCHEMA, exact=True)))
    )
    assert sum(row["value"] is not None for row in parsed_rows) > 2_000
    for row in parsed_rows:
        assert conform_to_schema(row["value"], schema) == conform_to_schema(
            try_parse_json(row["text"]), schema
        ), row["text"]


def test_duplicate_keys_with_schema_mismatch_do_not_affect_routing(spark):
    responses_df = make_responses_df(
        spark,
        pools=[
            SCHEMA_MISMATCH_BODY,
            '{"status":"success","data":7,"status":"error"}',
            SCHEMA_MISMATCH_BODY[:-1],
        ],
        token=[
            '{"error":{"":1,"":2}}',
            '{"data":1,"data":2,"error":null}',
            '{"data":1,"data":2}',
        ],
        platforms=['{"status":{"code":429},"data":1,"data":2}'],
    )
    routed = sorted(
        collect_sorted_tuples(
            feeds.route(responses_df), "response_id", "outcome", "data_size"
        )
    )
    expected_outcomes = [
        "ok",
        "fatal",
        "unreadable",
        "skipped",
        "skipped",
        "ok",
        "throttled",
    ]
    assert [row[1:] for row in routed] == list(
        zip(expected_outcomes, [2, 0, 0, 0, 0, 0, 0])
    )


@pytest.mark.parametrize("exact", [False, True])
def test_extracts_all_entries_despite_duplicate_keys_and_schema_mismatch(spark, exact):
    entries_df = feeds.extract_pool_entries(
        make_responses_df(spark, pools=[SCHEMA_MISMATCH_BODY]), exact
    )
    assert collect_sorted_tuples(entries_df.select("pos", col("apy").cast("int"))) == [
        (0, 2),
        (1, None),
    ]


def test_staging_uses_last_duplicate_key_at_full_precision_on_schema_mismatch(
    spark, warehouse
):
    body = json.dumps(
        make_success_response(
            [
                make_pool_entry("a", tvlUsd="2000000"),
                "junk",
                make_pool_entry("b", apy="TWICE"),
            ]
        )
    )
    responses_df = make_responses_df(
        spark, pools=[body.replace('"TWICE"', '0, "apy": 1.2345649999999999999')]
    )
    staging.stage_feeds(warehouse, responses_df, tables=[t.STAGED_POOLS])
    staged_df = warehouse.read(t.STAGED_POOLS).selectExpr(
        "pool_id", "tvlusd", "string(apy)"
    )
    assert collect_sorted_tuples(staged_df) == [
        ("a", 2_000_000, "6.00000"),
        ("b", 5_000_000, "1.23456"),
    ]


def test_profiles_field_types_despite_duplicate_keys_and_schema_mismatch(spark):
    profile_df = profile_field_types(
        make_responses_df(spark, pools=[SCHEMA_MISMATCH_BODY])
    ).filter("json_type != 'absent'")
    assert collect_sorted_tuples(profile_df) == [
        (BASE_DATE, "pool", "apy", "number", True, 1)
    ]
