"""Schema drift detection for source API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    regexp_replace,
)

from yieldmart.sources import feeds
from yieldmart.sources.warehouse import read_table
from yieldmart.tables import FEED_RESPONSES

_MEASURES = ("tvlUsd", "apy", "apyBase", "apyReward")
EXPECTED_FIELDS = {
    "pool": ("pool", "chain", "project", "symbol", *_MEASURES, "rewardTokens"),
    "point": ("timestamp", *_MEASURES),
    "platform": ("id", "name"),
    "token": ("symbol", "market_data"),
    "market_data": tuple(
        path.removesuffix(".usd") for path in feeds.METRIC_PATHS.values()
    ),
}

# Parsed as text, the string "1" and the number 1 are indistinguishable. Every JSON string, key or
# value, is first prefixed with "s" so that a value's first character identifies its type.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_FIELD_TYPE_SQL = """case
    when place = 0 then 'absent'
    else decode(
        element_at(initials, -place),
        null, 'null', 's', 'string', '{', 'object', '[', 'array', 't', 'boolean', 'f', 'boolean',
        'number'
    )
end"""
_OBJECTS_SQL = """case feed
    when 'token' then array(marked, from_json(marked, 'smarket_data string').smarket_data)
    when 'platforms' then from_json(marked, 'array<string>')
    else from_json(from_json(marked, 'sdata string').sdata, 'array<string>')
end"""
_OBJECT_KIND_SQL = """decode(
    feed, 'pools', 'pool', 'history', 'point', 'platforms', 'platform',
    if(pos = 0, 'token', 'market_data')
)"""


def profile_field_types(responses: DataFrame) -> DataFrame:
    """Count objects per fetch day, object kind, field and JSON type, including absent fields.

    Objects are aggregated by schema first, so only the few distinct schemas are exploded. If an
    object has duplicate keys, the last value is used.
    """
    usable = feeds.route(responses).filter("outcome = 'ok'")
    prefixed_body = array(regexp_replace("body", _JSON_STRING, '"s$1"'))
    schema_counts = (
        usable.select("fetch_day", "feed", explode(prefixed_body).alias("marked"))
        .selectExpr("fetch_day", "feed", f"posexplode({_OBJECTS_SQL}) as (pos, object)")
        .filter(col("object").rlike(r"^\s*\{"))
        .selectExpr(
            "fetch_day",
            f"{_OBJECT_KIND_SQL} as kind",
            "from_json(object, 'map<string,string>') as m",
        )
        .groupBy(
            "fetch_day",
            "kind",
            expr("transform(map_keys(m), key -> substr(key, 2)) as keys"),
            expr("transform(map_values(m), value -> left(value, 1)) as initials"),
        )
        .count()
    )
    return (
        schema_counts.withColumn("wanted", _expected_fields())
        .withColumn("field", explode(array_union("keys", "wanted")))
        .withColumn("place", expr("int(array_position(reverse(keys), field))"))
        .groupBy(
            "fetch_day",
            "kind",
            "field",
            expr(_FIELD_TYPE_SQL).alias("json_type"),
            expr("array_contains(wanted, field) as expected"),
        )
        .agg(F.sum("count").alias("objects"))
    )


def _expected_fields() -> Column:
    field_arrays = [lit(list(fields)) for fields in EXPECTED_FIELDS.values()]
    return map_from_arrays(lit(list(EXPECTED_FIELDS)), array(*field_arrays))[
        col("kind")
    ]


def feed_schema_drift(spark: SparkSession, location: str) -> DataFrame:
    """Profile feed fields per day to detect new fields, missing fields and JSON type changes."""
    return profile_field_types(read_table(spark, location, FEED_RESPONSES))
