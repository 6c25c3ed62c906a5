"""Coverage and data quality reports for the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from yieldmart.functions.parsing import parse_local_timestamp
from yieldmart.functions.times import micros_between
from yieldmart.operators.keyed import union_all
from yieldmart.operators.validation import apply_rules, get_invalid_rows
from yieldmart.plans.staging import (
    POINT_RULES,
    POOL_RULES,
    TOKEN_RULES,
    filter_pool_entries,
    platform_ids,
    pool_filter_outcome,
    resolve_tokens,
    get_unusable_responses,
    get_required_tokens,
)
from yieldmart.settings import DEFAULTS, Settings
from yieldmart.sources import feeds
from yieldmart.sources.warehouse import Warehouse, read_table
from yieldmart.tables import (
    FEED_RESPONSES,
    POINT_MEASURES,
    RULE_VIOLATIONS,
    QUARANTINED_RESPONSES,
)


def count_filter_outcomes(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count entries and distinct pools per fetch day and pool filter outcome."""
    return (
        feeds.extract_pool_entries(responses)
        .groupBy("fetch_day", pool_filter_outcome(settings).alias("verdict"))
        .agg(count("*").alias("entries"), count_distinct("pool_id").alias("pools"))
    )


def rule_violations(responses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per missing, over-length or out-of-range value, even in rows staging skips.

    Ratios and price changes are bounded only by their data type and are not audited.
    """
    entries = feeds.extract_pool_entries(responses, exact=True)
    points = feeds.extract_history_points(responses, exact=True)
    documents = feeds.extract_token_documents(responses, exact=True).withColumn(
        "pos", lit(0)
    )
    audits = {
        "pools": (entries.filter(col("symbol").isin(*settings.symbols)), POOL_RULES),
        "history": (points, POINT_RULES),
        "token": (documents, [rule for rule in TOKEN_RULES if rule.kind != "float"]),
    }
    return union_all(
        get_invalid_rows(apply_rules(df, rules)).select(
            "response_id",
            "pos",
            lit(feed).alias("feed"),
            explode("reasons").alias("field", "reason"),
        )
        for feed, (df, rules) in audits.items()
    )


def token_request_attempts(responses: DataFrame) -> DataFrame:
    """Return the attempts, first definitive outcome and wait time per day and token request."""
    group_cols = ["fetch_day", "platform", "address"]
    attempts = (
        feeds.route(feeds.filter_by_feed(responses, "token"))
        .select(*group_cols, "fetched_at", "response_id", "outcome")
        .replace({"skipped": "unknown"}, subset="outcome")
    )
    is_definitive = col("outcome").isin("ok", "unknown")
    first_result = F.min(
        when(is_definitive, struct("fetched_at", "response_id", "outcome"))
    )
    return attempts.groupBy(*group_cols).agg(
        count("*").alias("attempts"),
        count_if(col("outcome") == "throttled").alias("throttled"),
        coalesce(first_result["outcome"], lit("unanswered")).alias("outcome"),
        micros_between(F.min("fetched_at"), first_result["fetched_at"]).alias(
            "waited_micros"
        ),
    )


def series_coverage(responses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Report the freshness of the fetched history per fetch day and eligible pool.

    ``status`` is 'current' if there is a point on the fetch day, which the main mart requires,
    'stale' if there are only points on other days, and 'missing' otherwise.
    """
    join_keys = ["fetch_day", "pool_id"]
    coverage = (
        feeds.extract_history_points(responses)
        .selectExpr(*join_keys, f"to_date({parse_local_timestamp('ts')}) as date_")
        .groupBy(*join_keys)
        .agg(
            expr("max(date_) as last_point"), expr("max(date_ = fetch_day) as has_day")
        )
    )
    status = "case has_day when true then 'current' when false then 'stale' else 'missing' end"
    pools = (
        filter_pool_entries(responses, settings).select(*join_keys).dropna().distinct()
    )
    return pools.join(coverage, join_keys, "left").selectExpr(
        *join_keys, "last_point", f"{status} as status"
    )


def filter_pools(spark: SparkSession, location: str) -> DataFrame:
    """Return the entries that pass the pool filter, before rounding and staging validation."""
    return filter_pool_entries(read_table(spark, location, FEED_RESPONSES)).select(
        "response_id", "pos", "fetch_day", "pool_id", "symbol", *POINT_MEASURES
    )


def history_of_kept_pools(spark: SparkSession, location: str) -> DataFrame:
    """Report which eligible pools lack current history and must be refetched before the run."""
    return series_coverage(read_table(spark, location, FEED_RESPONSES))


def resolve_token_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return each required token's outcome, selected response and number of dependent pools."""
    responses = read_table(spark, location, FEED_RESPONSES)
    required_tokens = get_required_tokens(
        filter_pool_entries(responses), platform_ids(responses)
    )
    return resolve_tokens(responses, required_tokens).select(
        "fetch_day", "chain", "address", "platform", "pools", "outcome", "response_id"
    )


def route_responses(spark: SparkSession, location: str) -> DataFrame:
    """Return the outcome of every response, quarantining unusable ones in a scratch warehouse."""
    responses = read_table(spark, location, FEED_RESPONSES)
    warehouse = Warehouse.scratch(spark)
    warehouse.append(QUARANTINED_RESPONSES, get_unusable_responses(responses))
    # Any response that was not quarantined is ok, which avoids a second scan of the bodies.
    outcomes = warehouse.read(QUARANTINED_RESPONSES).select("response_id", "outcome")
    distinct_responses = responses.select("response_id", "feed").distinct()
    return distinct_responses.join(outcomes, "response_id", "left").fillna(
        {"outcome": "ok"}
    )


def pool_filter_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Count the listed pools removed by each pool filter condition per day."""
    return count_filter_outcomes(read_table(spark, location, FEED_RESPONSES))


def enforce_column_rules(spark: SparkSession, location: str) -> DataFrame:
    """Validate the raw feeds against the staging rules and quarantine every violation."""
    violations = rule_violations(read_table(spark, location, FEED_RESPONSES))
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(RULE_VIOLATIONS, violations)
    return warehouse.read(RULE_VIOLATIONS)


def fetch_retry_report(spark: SparkSession, location: str) -> DataFrame:
    """Report attempts, throttling and wait time per token request to show which need a retry."""
    return token_request_attempts(read_table(spark, location, FEED_RESPONSES))
