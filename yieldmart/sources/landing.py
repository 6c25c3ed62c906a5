"""The landing zone: raw responses as JSON Lines, partitioned by feed and fetch day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, when

from yieldmart.operators.keyed import union_all
from yieldmart.sources import feeds
from yieldmart.sources.scratch import new_scratch_path
from yieldmart.sources.warehouse import read_table
from yieldmart.tables import FEED_RESPONSES, to_ddl

_SCHEMA = to_ddl({**FEED_RESPONSES.columns, "fetch_day": "date"})
# Spark's default format would truncate the fetch timestamp to milliseconds.
_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Malformed bodies are tolerated, but a corrupt line means a lost response and must fail the read.
_READ_OPTIONS = {"mode": "FAILFAST"}


def land_responses(responses: DataFrame, path: str) -> None:
    """Append responses to a landing zone, one per line, keeping the body as a raw string."""
    writer = feeds.with_fetch_day(responses).write.partitionBy("feed", "fetch_day")
    writer.options(**_FORMAT_OPTIONS).mode("append").json(path)


def read_landing_zone(spark: SparkSession, path: str) -> DataFrame:
    """Read responses from a landing zone. Filters on feed and fetch day prune partitions."""
    return spark.read.schema(_SCHEMA).options(**_READ_OPTIONS).json(path)


def stream_landing_zone(spark: SparkSession, path: str) -> DataFrame:
    """Stream responses from a landing zone as files arrive."""
    return spark.readStream.schema(_SCHEMA).options(**_READ_OPTIONS).json(path)


def summarize_landing_zone(responses: DataFrame) -> DataFrame:
    """Count lines, responses, characters and records per feed and fetch day."""
    # Duplicates are identical, so aggregate them first to parse each body only once.
    responses = feeds.with_fetch_day(responses)
    deduped = responses.groupBy(
        "feed", "fetch_day", "response_id", "fetched_at", "body"
    ).count()
    known_feeds = [
        feeds.with_content(feeds.filter_by_feed(deduped, feed), feed)
        .withColumn("records", feeds.record_count(feed))
        .drop("content")
        for feed in feeds.FEEDS
    ]
    unknown_feeds = deduped.filter(~col("feed").isin(*feeds.FEEDS)).withColumn(
        "records", lit(0)
    )
    body_length = length("body")
    line_count = col("count")
    return (
        union_all([*known_feeds, unknown_feeds])
        .groupBy("feed", "fetch_day")
        .agg(
            F.sum(line_count).alias("line_count"),
            count("*").alias("responses"),
            F.sum(when(body_length.isNull(), line_count).otherwise(0)).alias(
                "null_bodies"
            ),
            F.sum(coalesce(body_length, lit(0)) * line_count).alias("body_chars"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.sum("records").alias("records"),
        )
    )


def read_landed_files(spark: SparkSession, location: str) -> DataFrame:
    """Write the stored responses to a new landing zone, then read and summarize its files."""
    path = new_scratch_path(spark, "landing")
    land_responses(read_table(spark, location, FEED_RESPONSES), path)
    return summarize_landing_zone(read_landing_zone(spark, path))
