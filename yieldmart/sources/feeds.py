"""Parse and flatten raw responses from the yield service and the market service.

Measures are read as doubles, or as their original numeric strings with ``exact``. Exact parsing is
slower, but lets staging round them correctly.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, expr, lit, posexplode, when

from yieldmart.functions.parsing import parse_local_timestamp, numeric_text, parse_json
from yieldmart.sources.warehouse import read_table
from yieldmart.tables import FEED_RESPONSES, HORIZONS, POINT_MEASURES, TOKEN_METRICS

FEEDS = ("pools", "history", "platforms", "token")

# The variant type distinguishes a null error value from a missing error key.
_STATUS_SCHEMA = "status: string, error: variant"

# The path of each token metric, relative to a document's market_data.
METRIC_PATHS = {
    "tvl": "total_value_locked.usd",
    "mcap_to_tvl": "mcap_to_tvl_ratio",
    "fdv_to_tvl": "fdv_to_tvl_ratio",
    "mcap": "market_cap.usd",
    "market_cap_rank": "market_cap_rank",
    "fdv": "fully_diluted_valuation.usd",
    **{
        f"price_change_{horizon}": f"price_change_percentage_{horizon}"
        for horizon in HORIZONS
    },
}

# Classifies a response whose body was parsed into ``content`` as a JSON object.
_OUTCOME_SQL = """case
    when content is null then 'unreadable'
    when feed in ('pools', 'history') then if(content.status = 'success', 'ok', 'fatal')
    when feed = 'token' and content.error is not null then 'skipped'
    when feed in ('token', 'platforms') and content.status is not null then 'throttled'
    when feed = 'token' then 'ok'
    else 'unreadable'
end"""


def body_schema(feed: str, dtype: str = "double") -> str:
    """Return the read schema for a feed's response body, with measures typed as ``dtype``.

    Only ``apy`` may be quoted, so it is always read as a string.
    """
    measures = f"tvlUsd: {dtype}, apy: string, apyBase: {dtype}, apyReward: {dtype}"
    price_changes = ", ".join(
        f"price_change_percentage_{horizon}: {dtype}" for horizon in HORIZONS
    )
    schemas = {
        "pools": f"""struct<{_STATUS_SCHEMA}, data: array<struct<
            pool: string, chain: string, project: string, symbol: string,
            {measures}, rewardTokens: array<string>>>>""",
        "history": f"struct<{_STATUS_SCHEMA}, data: array<struct<timestamp: string, {measures}>>>",
        "platforms": "array<struct<id: string, name: string>>",
        "token": f"""struct<{_STATUS_SCHEMA}, symbol: string, market_data: struct<
            total_value_locked: struct<usd: {dtype}>,
            market_cap: struct<usd: {dtype}>,
            fully_diluted_valuation: struct<usd: {dtype}>,
            market_cap_rank: {dtype}, mcap_to_tvl_ratio: {dtype}, fdv_to_tvl_ratio: {dtype},
            {price_changes}>>""",
    }
    return schemas[feed]


def with_fetch_day(responses: DataFrame) -> DataFrame:
    """Add ``fetch_day``, unless the source is already partitioned by it."""
    if "fetch_day" in responses.columns:
        return responses
    return responses.selectExpr("*", "to_date(fetched_at) as fetch_day")


def list_fetch_days(responses: DataFrame) -> list[date]:
    """Return the distinct fetch days in ascending order."""
    days = with_fetch_day(responses).select("fetch_day").distinct()
    return sorted(row.fetch_day for row in days.collect())


def filter_by_fetch_day(responses: DataFrame, day: date) -> DataFrame:
    """Return the responses fetched on ``day``."""
    return with_fetch_day(responses).filter(col("fetch_day") == day)


def filter_by_feed(responses: DataFrame, feed: str) -> DataFrame:
    """Return the responses for ``feed``, with a ``fetch_day`` column."""
    return with_fetch_day(responses).filter(col("feed") == feed)


def landed_once(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``."""
    return responses.dropDuplicates(["response_id"])


def with_content(responses: DataFrame, feed: str, exact: bool = False) -> DataFrame:
    """Add ``content``: the body parsed with the schema of ``feed``, or null if parsing fails."""
    schema = body_schema(feed, "string" if exact else "double")
    return responses.withColumn("content", expr(parse_json("body", schema, exact)))


def parse_responses(responses: DataFrame, feed: str, exact: bool = False) -> DataFrame:
    """Deduplicate and parse a feed of JSON objects, adding ``content`` and ``outcome``.

    Only unusable responses keep their ``body``. Already parsed input is returned unchanged, so the
    readers below can share one parse.
    """
    if "content" in responses.columns:
        return responses
    return (
        with_content(landed_once(filter_by_feed(responses, feed)), feed, exact)
        .withColumn("outcome", expr(_OUTCOME_SQL))
        .withColumn("body", when(col("outcome") != "ok", col("body")))
    )


def route(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and classify them using ``with_outcome``."""
    return with_outcome(landed_once(responses))


def with_outcome(responses: DataFrame) -> DataFrame:
    """Classify each response by its body's top-level fields, without parsing the nested data.

    ``outcome`` is 'ok', 'fatal' (rejected by the yield service), 'skipped' (an unknown token),
    'throttled' or 'unreadable'. ``data_size`` is the length of the ``data`` array.
    """
    object_sql = parse_json("body", f"struct<{_STATUS_SCHEMA}, data: array<struct<>>>")
    array_sql = parse_json("if(feed = 'platforms', body, null)", "array<string>")
    return (
        with_fetch_day(responses)
        .selectExpr("*", f"{object_sql} as content")
        .selectExpr("*", f"{array_sql} as listed")
        .selectExpr(
            "* except (content, listed)",
            f"if(listed is not null, 'ok', {_OUTCOME_SQL}) as outcome",
            "coalesce(array_size(content.data), 0) as data_size",
        )
    )


def is_usable(feed: str) -> Column:
    """Return a predicate for successful responses of ``feed``. Apply ``with_content`` first."""
    return expr(
        "content is not null" if feed == "platforms" else f"{_OUTCOME_SQL} = 'ok'"
    )


def record_count(feed: str) -> Column:
    """Return the number of records in a response of ``feed``. Apply ``with_content`` first."""
    if feed == "token":
        num_records = lit(1)
    else:
        num_records = array_size("content" if feed == "platforms" else "content.data")
    return coalesce(when(is_usable(feed), num_records), lit(0))


def _explode_data(
    responses: DataFrame,
    feed: str,
    exact: bool,
    *columns: str,
    keep_unusable: bool = False,
) -> DataFrame:
    """Explode ``data`` into rows with response metadata, ``columns`` and the four measures."""
    apy_sql = numeric_text("element.apy")
    data_sql = (
        "if(outcome = 'ok', content.data, array(null))"
        if keep_unusable
        else "content.data"
    )
    return (
        parse_responses(responses, feed, exact)
        .filter((col("outcome") == "ok") | keep_unusable)
        .selectExpr("*", f"posexplode({data_sql}) as (pos, element)")
        .selectExpr(
            "response_id",
            "pos",
            "fetch_day",
            *columns,
            "element.tvlUsd as tvlusd",
            f"{apy_sql} as apy" if exact else f"double({apy_sql}) as apy",
            "element.apyBase as apybase",
            "element.apyReward as apyreward",
        )
    )


def extract_pool_entries(responses: DataFrame, exact: bool = False) -> DataFrame:
    """Return one row per pool in each successful pool list page, with its index as ``pos``."""
    return _explode_data(
        responses,
        "pools",
        exact,
        "fetched_at",
        "element.pool as pool_id",
        "element.chain",
        "element.project",
        "element.symbol",
        "element.rewardTokens as rewardtokens",
    )


def extract_history_points(
    responses: DataFrame,
    exact: bool = False,
    *extra_cols: str,
    keep_unusable: bool = False,
) -> DataFrame:
    """Return one row per point in each successful history response, with any ``extra_cols``.

    With ``keep_unusable``, each unsuccessful response yields one row with null ``ts`` and measures.
    """
    point_cols = ["pool_id", "element.timestamp as ts"]
    return _explode_data(
        responses,
        "history",
        exact,
        *point_cols,
        *extra_cols,
        keep_unusable=keep_unusable,
    )


def extract_platform_lists(responses: DataFrame) -> DataFrame:
    """Return one row per valid platform list, with its entries in ``content``."""
    parsed = with_content(filter_by_feed(responses, "platforms"), "platforms")
    return parsed.filter(is_usable("platforms")).select(
        "response_id", "fetch_day", "content"
    )


def token_answers(responses: DataFrame, exact: bool = False) -> DataFrame:
    """Return deduplicated, flattened token responses with their ``outcome``."""
    metrics = [
        f"content.market_data.{path} as {name}" for name, path in METRIC_PATHS.items()
    ]
    return parse_responses(responses, "token", exact).selectExpr(
        "response_id",
        "fetched_at",
        "fetch_day",
        "platform",
        "address",
        "outcome",
        "content.symbol",
        *metrics,
    )


def extract_token_documents(responses: DataFrame, exact: bool = False) -> DataFrame:
    """Return the successful responses from ``token_answers``."""
    return token_answers(responses, exact).filter("outcome = 'ok'").drop("outcome")


def read_pool_feed(spark: SparkSession, location: str) -> DataFrame:
    """Read all listed pools as typed rows, without filtering."""
    return extract_pool_entries(read_table(spark, location, FEED_RESPONSES)).select(
        "response_id",
        "pos",
        "pool_id",
        "chain",
        "project",
        "symbol",
        *POINT_MEASURES,
        "rewardtokens",
    )


def read_history_feed(spark: SparkSession, location: str) -> DataFrame:
    """Read all fetched history points as typed rows, with the requested ``pool_id``."""
    return extract_history_points(
        read_table(spark, location, FEED_RESPONSES)
    ).selectExpr(
        "response_id",
        "pos",
        "pool_id",
        f"{parse_local_timestamp('ts')} as ts",
        *POINT_MEASURES,
    )


def read_platform_feed(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw chain name and platform id of every entry in each valid platform list."""
    platform_lists = landed_once(
        extract_platform_lists(read_table(spark, location, FEED_RESPONSES))
    )
    return platform_lists.select(
        "*", posexplode("content").alias("pos", "entry")
    ).select(
        "response_id",
        "pos",
        "fetch_day",
        col("entry.name").alias("chain"),
        col("entry.id").alias("platform"),
    )


def read_token_feed(spark: SparkSession, location: str) -> DataFrame:
    """Read each token market document as one flat row, leaving missing values null."""
    return (
        extract_token_documents(read_table(spark, location, FEED_RESPONSES))
        .select("response_id", "platform", "address", "symbol", *TOKEN_METRICS)
        .withColumn("market_cap_rank", col("market_cap_rank").try_cast("bigint"))
    )
