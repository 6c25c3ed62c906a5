"""Staging task: parse raw responses into three typed tables and quarantine invalid input.

Every join key includes the fetch day, so one pass stages any number of days as separate batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from yieldmart.functions.reward_lists import NULL_PLACEHOLDER, format_reward_list
from yieldmart.functions.times import truncate_to_seconds
from yieldmart.operators.keyed import first_per_key, last_per_key, union_all
from yieldmart.operators.ranking import rank_distinct_values
from yieldmart.operators.skew import salted_join
from yieldmart.operators.validation import (
    Rule,
    get_valid_rows,
    apply_rules,
    get_invalid_rows,
)
from yieldmart.session import cached, run_together
from yieldmart.settings import DEFAULTS, Settings
from yieldmart.sources import feeds
from yieldmart.sources.scratch import materialize
from yieldmart.sources.warehouse import Warehouse, read_table
from yieldmart.tables import (
    FEED_RESPONSES,
    MISSING,
    PERCENT,
    REJECTED_ROWS,
    QUARANTINED_RESPONSES,
    STAGED_HISTORY,
    STAGED_POOLS,
    STAGED_TOKENS,
    STAGING_TABLES,
    TOKEN_METRICS,
    UNRESOLVED_TOKENS,
    Table,
)

POOL_ID_RULE = Rule("pool", "pool_id", max_length=36)
MEASURE_RULES = (
    Rule("tvlUsd", "tvlusd", "bigint"),
    Rule("apy", "apy", PERCENT),
    Rule("apyBase", "apybase", PERCENT, default=MISSING),
    Rule("apyReward", "apyreward", PERCENT, default=MISSING),
)
POOL_RULES = (
    POOL_ID_RULE,
    Rule("chain", "chain", max_length=30),
    Rule("project", "project", max_length=50),
    *MEASURE_RULES,
)
POINT_RULES = (Rule("timestamp", "ts", "timestamp_ntz"), *MEASURE_RULES)
TOKEN_RULES = (
    Rule("symbol", "symbol", max_length=10),
    *(
        Rule(
            field=path.removesuffix(".usd"),
            column=name,
            kind=TOKEN_METRICS[name],
            default=0 if name.startswith("price_change") else MISSING,
        )
        for name, path in feeds.METRIC_PATHS.items()
    ),
)

_POOL_DAY_KEY = ("fetch_day", "pool_id")
# Upper bound on points per response: a Spark string cannot hold a longer JSON array.
_MAX_POINTS = 1 << 30

# Maps response outcomes to token request outcomes, from highest to lowest priority.
_REQUEST_OUTCOMES = {"ok": "ok", "skipped": "unknown", "throttled": "throttled"}


class StrictModeError(ValueError):
    """Raised in strict mode when staging quarantines fatal responses or rejected rows."""


def with_lineage(table: Table) -> Table:
    """Extend a staging table with lineage columns that trace each row to its source response."""
    return table.with_notes(response_id="bigint", pos="int", fetch_day="date")


def pool_filter_outcome(settings: Settings = DEFAULTS) -> Column:
    """Return 'kept', or the first filter a pool entry fails: 'symbol', 'tvl' or 'apy'."""
    conditions = {
        "symbol": col("symbol").isin(*settings.symbols),
        "tvl": col("tvlusd").try_cast("double") > settings.min_tvl_usd,
        "apy": col("apy").try_cast("double") != 0,
    }
    failures = [
        when(~passed.eqNullSafe(True), name) for name, passed in conditions.items()
    ]
    return coalesce(*failures, lit("kept"))


def filter_pool_entries(
    responses: DataFrame, settings: Settings = DEFAULTS, exact: bool = False
) -> DataFrame:
    """Return pool entries that pass the symbol, TVL and APY filters, evaluated before rounding."""
    return feeds.extract_pool_entries(responses, exact).filter(
        pool_filter_outcome(settings) == "kept"
    )


def filter_to_eligible_pools(df: DataFrame, eligible_pools: DataFrame) -> DataFrame:
    """Return the rows whose pool passed the pool filter on their fetch day."""
    return salted_join(
        df, eligible_pools.select(*_POOL_DAY_KEY).distinct(), _POOL_DAY_KEY, "left_semi"
    )


def validate_pools(eligible_pools: DataFrame) -> DataFrame:
    """Cast and validate eligible pool entries, in fetch order."""
    return apply_rules(
        eligible_pools.orderBy("response_id", "pos"), POOL_RULES
    ).withColumns(
        {
            "ts": truncate_to_seconds(col("fetched_at")),
            "rewardtokens": format_reward_list(col("rewardtokens")),
        }
    )


def parse_history(responses: DataFrame, eligible_pools: DataFrame) -> DataFrame:
    """Parse history responses, keeping those of eligible pools and any that are unusable.

    Responses of eligible pools get a ``turn``, their rank in fetch order.

    The pool join and the ranking use only the request columns. Bodies are shuffled once, by
    ``response_id``, so a frequently polled pool does not cause skew. The partition count is fixed
    because Spark would otherwise coalesce by compressed size and parse in a few long tasks.
    """
    num_partitions = int(
        responses.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    requests = feeds.filter_by_feed(responses, "history").select(
        "feed", "response_id", *_POOL_DAY_KEY
    )
    ranks = rank_distinct_values(
        filter_to_eligible_pools(requests, eligible_pools), ["feed"], "response_id"
    )
    return (
        feeds.parse_responses(
            responses.repartition(num_partitions, "response_id"), "history", exact=True
        )
        .join(ranks.selectExpr("response_id", "below as turn"), "response_id", "left")
        .filter("turn is not null or outcome != 'ok'")
    )


def validate_history(history: DataFrame) -> DataFrame:
    """Cast and validate the points from ``parse_history``. ``place`` increases in fetch order.

    A response without data becomes one invalid row, with the response in its ``unusable`` column.
    This lets a single pass over the bodies serve both staging and quarantine.
    """
    unusable = when(col("outcome") != "ok", struct(*QUARANTINED_RESPONSES.columns))
    history = history.withColumn("unusable", unusable)
    extra_cols = ("turn", "unusable")
    points = feeds.extract_history_points(
        history, True, *extra_cols, keep_unusable=True
    )
    sort_key = col("turn") * _MAX_POINTS + col("pos")
    return (
        apply_rules(points, (POOL_ID_RULE, *POINT_RULES))
        .withColumns(
            {"place": sort_key, "record": col("record").dropFields(*extra_cols)}
        )
        .drop("turn")
    )


def platform_ids(responses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Map chains to platform ids per fetch day, using the day's latest list and the overrides."""
    latest_lists = last_per_key(
        feeds.extract_platform_lists(responses), ["fetch_day"], "response_id"
    )
    entries = (
        latest_lists.select("fetch_day", posexplode("content").alias("pos", "entry"))
        .selectExpr("fetch_day", "entry.name as chain", "entry.id as platform", "pos")
        .filter(col("chain").isNotNull() & (col("platform") != ""))
        .filter(~col("chain").isin(list(settings.platform_overrides)))
    )
    platforms = last_per_key(entries, ["fetch_day", "chain"], "pos").drop("pos")
    override_pairs = settings.platform_overrides.items()
    overrides = create_map(*(lit(text) for pair in override_pairs for text in pair))
    days = feeds.with_fetch_day(responses).select("fetch_day").distinct()
    return platforms.union(days.select("fetch_day", explode(overrides)))


def get_required_tokens(eligible_pools: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return the reward tokens of each day's eligible pools, with platform and pool count."""
    tokens = (
        eligible_pools.select(
            "fetch_day", "chain", "pool_id", explode("rewardtokens").alias("address")
        )
        .filter(col("chain").isNotNull())
        .fillna({"address": NULL_PLACEHOLDER})
        .groupBy("fetch_day", "chain", "address")
        .agg(count_distinct("pool_id").alias("pools"))
    )
    return tokens.join(platforms, ["fetch_day", "chain"], "left").fillna(
        {"platform": ""}
    )


def resolve_tokens(responses: DataFrame, required_tokens: DataFrame) -> DataFrame:
    """Join each required token to its first market document of the fetch day.

    ``outcome`` is 'ok' if a document exists, otherwise 'unknown', 'throttled' or 'unanswered'.
    """
    join_keys = ["fetch_day", "platform", "address"]
    token_responses = feeds.token_answers(responses, exact=True).filter(
        col("outcome") != "unreadable"
    )
    priority = f"array_position(array{tuple(_REQUEST_OUTCOMES)}, outcome)"
    best_responses = first_per_key(
        token_responses.drop("fetched_at"), join_keys, priority, "response_id"
    )
    results = best_responses.replace(_REQUEST_OUTCOMES, subset="outcome")
    return required_tokens.join(results, join_keys, "left").fillna(
        {"outcome": "unanswered"}
    )


def validate_tokens(resolved: DataFrame) -> DataFrame:
    """Cast and validate the tokens that have a document, preserving their order."""
    documents = resolved.filter(col("outcome") == "ok").drop("outcome")
    return apply_rules(documents, TOKEN_RULES).withColumns(
        {"contract_addr": col("address"), "pos": lit(0)}
    )


def get_unusable_responses(responses: DataFrame) -> DataFrame:
    """Return deduplicated responses that contain no data, with their raw body and outcome."""
    return feeds.landed_once(feeds.route(responses).filter(col("outcome") != "ok"))


def build_quarantine_rows(validated: Mapping[Table, DataFrame]) -> DataFrame:
    """Union the rejected rows of each table into the quarantine schema."""
    return union_all(
        get_invalid_rows(df).select(
            col("fetch_day").alias("date_"),
            lit(table.name).alias("table_name"),
            "reasons",
            "record",
        )
        for table, df in validated.items()
    )


def stage_feeds(
    warehouse: Warehouse,
    responses: DataFrame,
    settings: Settings = DEFAULTS,
    tables: Sequence[Table] = STAGING_TABLES,
    batch: str | None = None,
) -> None:
    """Append valid rows to the staging ``tables`` and quarantine input that cannot be staged.

    Staging ids increase with response and position, and for tokens with chain name, because the
    core load keeps the row with the lowest id. Restaging a named ``batch`` overwrites its
    quarantine records.
    """
    spark = warehouse.spark
    validated: dict[Table, DataFrame] = {}
    quarantine: dict[Table, DataFrame] = {}
    # The few platform lists and responses from unknown feeds are only classified by outcome here.
    route_only = ~col("feed").isin(*feeds.FEEDS)
    if STAGED_TOKENS in tables:
        route_only |= col("feed") == "platforms"
    routed_dfs = [feeds.route(responses.filter(route_only))]
    with ExitStack() as caches:

        def cache_and_track(parsed: DataFrame) -> DataFrame:
            routed_dfs.append(caches.enter_context(cached(parsed)))
            return parsed

        def stage(table: Table) -> None:
            sort_key = None
            if table is STAGED_POOLS:
                df = validate_pools(eligible_pools)
            elif table is STAGED_HISTORY:
                points = materialize(
                    validate_history(parse_history(responses, eligible_pools)), "points"
                )
                routed_dfs.append(
                    points.filter("broken and unusable is not null").select(
                        "unusable.*"
                    )
                )
                df = points.filter("unusable.outcome is null")
                sort_key = col("place")
            else:
                token_responses = cache_and_track(
                    feeds.parse_responses(responses, "token", exact=True)
                )
                required_tokens = get_required_tokens(
                    eligible_pools, platform_ids(responses, settings)
                ).drop("pools")
                sorted_tokens = resolve_tokens(
                    token_responses, required_tokens
                ).orderBy(*UNRESOLVED_TOKENS.key)
                resolved = caches.enter_context(cached(sorted_tokens))
                quarantine[UNRESOLVED_TOKENS] = resolved.filter("outcome != 'ok'")
                df = validate_tokens(resolved)
            validated[table] = df
            warehouse.insert(with_lineage(table), get_valid_rows(df), sort_key)

        pool_responses = cache_and_track(
            feeds.parse_responses(responses, "pools", exact=True)
        )
        eligible_pools = filter_pool_entries(pool_responses, settings, exact=True)
        run_together(spark, [partial(stage, table) for table in tables])
        unusable_responses = union_all(
            df.filter("outcome != 'ok'").select(*QUARANTINED_RESPONSES.columns)
            for df in routed_dfs
        )
        quarantine.update(
            {
                QUARANTINED_RESPONSES: unusable_responses,
                REJECTED_ROWS: build_quarantine_rows(validated),
            }
        )
        append_batch = partial(warehouse.append, label=batch)
        run_together(
            spark,
            [partial(append_batch, table, df) for table, df in quarantine.items()],
        )
        if settings.strict:
            _raise_if_quarantined(unusable_responses, quarantine[REJECTED_ROWS])


def _raise_if_quarantined(
    unusable_responses: DataFrame, rejected_rows: DataFrame
) -> None:
    fatal_count = unusable_responses.filter(col("outcome") == "fatal").count()
    rejected_count = rejected_rows.count()
    if fatal_count or rejected_count:
        raise StrictModeError(
            f"{fatal_count} refused responses and {rejected_count} rejected rows"
        )


def empty_staging(warehouse: Warehouse) -> None:
    """Truncate the three staging tables for the next batch."""
    for table in STAGING_TABLES:
        warehouse.truncate(table)


def count_staging_outcomes(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Count input, staged and rejected rows per fetch day and staging table."""
    table_names = [table.name for table in STAGING_TABLES]
    days = feeds.with_fetch_day(responses).select("fetch_day").distinct()
    outcome_dfs = [
        days.select("fetch_day", explode(lit(table_names)), lit(None).cast("boolean")),
        warehouse.read(REJECTED_ROWS)
        .filter(col("table_name").isin(table_names))
        .select("date_", "table_name", lit(False)),
        *(
            warehouse.read(with_lineage(table)).select(
                "fetch_day", lit(table.name), lit(True)
            )
            for table in STAGING_TABLES
        ),
    ]
    return (
        union_all(df.toDF("fetch_day", "table_name", "staged") for df in outcome_dfs)
        .groupBy("fetch_day", "table_name")
        .agg(
            count("staged").alias("rows_offered"),
            count_if("staged").alias("rows_staged"),
            count_if(~col("staged")).alias("rows_rejected"),
        )
    )


def load_staging(spark: SparkSession, location: str) -> DataFrame:
    """Stage every fetch day in a scratch warehouse and return input, staged and rejected counts."""
    responses = read_table(spark, location, FEED_RESPONSES)
    warehouse = Warehouse.scratch(spark)
    stage_feeds(warehouse, responses)
    return count_staging_outcomes(warehouse, responses)


def _stage_table(
    spark: SparkSession, location: str, table: Table, *lineage_cols: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    stage_feeds(warehouse, read_table(spark, location, FEED_RESPONSES), tables=[table])
    return (
        warehouse.read(with_lineage(table))
        .select(*lineage_cols, *table.columns)
        .drop("id")
    )


def stage_pools(spark: SparkSession, location: str) -> DataFrame:
    """Stage eligible pools in a scratch warehouse and return them with lineage columns."""
    return _stage_table(spark, location, STAGED_POOLS, "response_id", "pos")


def stage_pool_history(spark: SparkSession, location: str) -> DataFrame:
    """Stage eligible pools' history in a scratch warehouse and return it with lineage columns."""
    return _stage_table(spark, location, STAGED_HISTORY, "response_id", "pos")


def stage_reward_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Stage eligible pools' reward tokens in a scratch warehouse and return them by fetch day."""
    return _stage_table(spark, location, STAGED_TOKENS, "fetch_day")


def platform_map(spark: SparkSession, location: str) -> DataFrame:
    """Return the market service's platform id for each chain name and fetch day."""
    return platform_ids(read_table(spark, location, FEED_RESPONSES))


def token_requests(spark: SparkSession, location: str) -> DataFrame:
    """List the market documents the fetcher must request for each day's eligible pools."""
    responses = read_table(spark, location, FEED_RESPONSES)
    key = concat("platform", lit("/contract/"), "address")
    return get_required_tokens(
        filter_pool_entries(responses), platform_ids(responses)
    ).select(
        "fetch_day", "chain", "address", "platform", key.alias("request_key"), "pools"
    )
