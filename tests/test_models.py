"""Check fitted models against their invariants and single-node reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.support.builders import BASE_DATE, InputTableBuilder, day, noon, make_ratings
from tests.support.clustering import (
    assert_near_optimal_clusters,
    feature_values,
    optimal_squared_error,
    lloyd_kmeans,
    squared_error,
)
from tests.support.compare import (
    assert_same_rows,
    run_duckdb_query,
    expected_table,
    records,
    collect_sorted_tuples,
)
from yieldmart import tables as t
from yieldmart.models import clusters, prediction, rating, segments
from yieldmart.plans.marts import pool_coefficients
from yieldmart.plans.ratings import rate_tokens, rate_tokens_at_levels, store_ratings
from yieldmart.settings import Settings
from yieldmart.sources.warehouse import Warehouse


def table(location: str, table_def: t.Table) -> pd.DataFrame:
    return run_duckdb_query(location, f"FROM {table_def.name}").to_pandas()


def assert_ratings_match_rule(
    tokens: pd.DataFrame, feature: str, ratings: np.ndarray, levels: int = 5
) -> None:
    values = feature_values(tokens)[feature]
    assert_near_optimal_clusters(values, ratings, levels)

    def worst_first_key(level: int) -> tuple[float, float]:
        mask = ratings == level
        if feature == "mcap":
            return 0, values[mask].min()
        signed_changes = tokens[f"price_change_{feature}"].to_numpy(float)
        return -abs(signed_changes[mask].mean()), values[mask].min()

    assert sorted(set(ratings), key=worst_first_key) == list(
        range(1, len(set(ratings)) + 1)
    )


@pytest.mark.parametrize("query", [rate_tokens, rating.rate_tokens_by_day])
def test_every_snapshot_follows_rating_rule(spark, location, query):
    tokens = table(location, t.TOKENS)
    rated = query(spark, location).toPandas()
    assert sorted(rated["rew_token_id"]) == sorted(tokens["id"])
    joined = rated.merge(
        tokens, left_on="rew_token_id", right_on="id", suffixes=("", "own")
    )
    latest_date = joined["date_own"].max()
    assert (
        joined["date_"] == (latest_date if query is rate_tokens else joined["date_own"])
    ).all()
    for _, date_group in joined.groupby("date_"):
        for feature, column in t.RATING_COLUMNS.items():
            assert_ratings_match_rule(date_group, feature, date_group[column].values)
    expected_coefs = (
        rated[list(t.RATINGS)].to_numpy() @ [1, 2, 3, 4, 5, 15] - 30
    ) / 120
    assert rated["rew_token_coef"].to_numpy() == pytest.approx(expected_coefs)


def test_non_default_scales_follow_rating_rule(spark, location):
    tokens = table(location, t.TOKENS).sort_values("id")
    all_ratings = (
        rate_tokens_at_levels(spark, location).toPandas().sort_values("rew_token_id")
    )
    for levels in (3, 7):
        rated = all_ratings[all_ratings["levels"] == levels]
        assert list(rated["rew_token_id"]) == list(tokens["id"])
        for feature, column in t.RATING_COLUMNS.items() if len(tokens) else ():
            assert_ratings_match_rule(tokens, feature, rated[column].values, levels)
        expected_coefs = (
            (rated[list(t.RATINGS)].to_numpy() @ [1, 2, 3, 4, 5, 15] - 30)
            / 30
            / (levels - 1)
        )
        assert rated["rew_token_coef"].to_numpy() == pytest.approx(expected_coefs)


def test_coefficients_range_from_zero_to_one_across_mixed_scales(spark, tmp_path):
    builder = InputTableBuilder()
    for name, change, mcap in (
        ("best", 1, 10**9),
        ("fair", 20, 10**5),
        ("worst", 90, 10),
    ):
        changes = {f"price_change_{horizon}": change for horizon in t.HORIZONS}
        builder.add(t.TOKENS, contract_addr=name, mcap=mcap, **changes)
        builder.add(t.POOL_TOKEN_BRIDGE, pool_id=name, rew_token_addr=name)
    builder.add(t.TOKEN_RATINGS, rew_token_id=2, date_=day(-1), **make_ratings(5))
    warehouse = Warehouse(spark, builder.export(tmp_path))
    store_ratings(warehouse, BASE_DATE, Settings(rating_levels=3))
    coefficients = dict(
        collect_sorted_tuples(pool_coefficients(warehouse), "pool_id", "weight_coef")
    )
    assert coefficients == {"best": 1, "fair": (0.5 + 1) / 2, "worst": 0}


def test_rating_level_stats_match_assigned_ratings(spark, location):
    rated = rate_tokens(spark, location).toPandas().set_index("rew_token_id")
    tokens = table(location, t.TOKENS)
    expected = [
        (feature, level, members.min(), members.max(), members.mean(), len(members))
        for feature, values in feature_values(tokens).items()
        for level, members in pd.Series(values, tokens["id"]).groupby(
            rated[t.RATING_COLUMNS[feature]]
        )
    ]
    assert_same_rows(
        collect_sorted_tuples(rating.rating_levels(spark, location)), expected
    )


def test_store_ratings_overwrites_only_the_run_date(spark, tmp_path):
    builder = InputTableBuilder()
    for mcap in (10, 1000, -1):
        builder.add(t.TOKENS, contract_addr=str(mcap), mcap=mcap)
    for run_date in (day(-1), BASE_DATE):
        builder.add(t.TOKEN_RATINGS, rew_token_id=1, date_=run_date, **make_ratings(5))
    warehouse = Warehouse(spark, builder.export(tmp_path))
    for _ in range(2):
        store_ratings(warehouse, BASE_DATE)
        stored = collect_sorted_tuples(
            warehouse.read(t.TOKEN_RATINGS), "date_", "rew_token_id", "mcap_rating"
        )
        assert stored == [
            (day(-1), 1, 5),
            (BASE_DATE, 1, 2),
            (BASE_DATE, 2, 3),
            (BASE_DATE, 3, 1),
        ]


def test_saved_model_preserves_scale_with_fewer_tokens_than_levels(spark, tmp_path):
    builder = InputTableBuilder()
    for mcap in (10, 10**4, 10**8):
        builder.add(t.TOKENS, mcap=mcap)
    tokens_df = builder.frame(spark, t.TOKENS)
    model_dir = str(tmp_path / "model")
    rating.RatingModel.fit(tokens_df, scale=7).save(model_dir)
    rated_df = rating.RatingModel.load(spark, model_dir).rate(tokens_df)
    assert collect_sorted_tuples(rated_df, "id", "mcap_rating", "levels") == [
        (1, 1, 7),
        (2, 2, 7),
        (3, 3, 7),
    ]


def test_saved_model_scores_stored_and_staged_tokens_by_nearest_centroid(
    spark, location
):
    scores = rating.score_staged_tokens(spark, location).toPandas().sort_values("id")
    source_tables = {"stored": t.TOKENS, "staged": t.STAGED_TOKENS}
    tokens = {
        origin: table(location, table_def).sort_values("id")
        for origin, table_def in source_tables.items()
    }
    assert len(scores) == 6 * sum(map(len, tokens.values()))
    for feature, scored in scores.groupby("feature"):
        stored = scored[scored["origin"] == "stored"]
        assert_ratings_match_rule(tokens["stored"], feature, stored["rating"].values)
        levels = (
            stored[["centre", "rating"]]
            .drop_duplicates()
            .sort_values("centre")
            .to_numpy()
        )
        for origin, rows in scored.groupby("origin"):
            values = feature_values(tokens[origin])[feature]
            nearest = np.abs(values[:, None] - levels[:, 0]).argmin(axis=1)
            assert rows["feature_value"].values == pytest.approx(values)
            assert (rows[["centre", "rating"]].to_numpy() == levels[nearest]).all()


def test_tvl_tiers_are_near_optimal_and_cover_all_points(spark, location):
    tvl = table(location, t.STAGED_HISTORY)["tvlusd"].to_numpy()
    values = np.log(np.maximum(tvl, 0) + 1.0)
    tiers = sorted(collect_sorted_tuples(clusters.kmeans_1d(spark, location)))
    labels = np.searchsorted([upper_bound for _, _, upper_bound, *_ in tiers], tvl)
    expected = []
    for index in np.unique(labels).tolist():
        tier_tvl = tvl[labels == index].tolist()
        log_tvl = values[labels == index]
        stats = (
            min(tier_tvl),
            max(tier_tvl),
            len(log_tvl),
            log_tvl.mean(),
            squared_error(log_tvl),
        )
        expected.append((index + 1, *stats))
    assert_same_rows(tiers, expected)
    assert len(tiers) == min(5, len(set(values)))
    # The reference search is quadratic in the number of distinct values, so round to two decimals.
    bound = optimal_squared_error(values.round(2), 5) + 0.001 * squared_error(values)
    assert sum(sse for *_, sse in tiers) <= bound


def test_cluster_count_sweep_reports_correct_near_optimal_sse(spark, location):
    features = feature_values(table(location, t.TOKENS))
    fits = records(
        clusters.cluster_count_sweep(spark, location).orderBy("feature", "k")
    )
    assert len(fits) == (54 if len(features["mcap"]) else 0)
    for fit, previous_fit in zip(fits, [None, *fits]):
        values = features[fit["feature"]]
        centroids = fit["centres"]
        total_sse = squared_error(values)
        sse = ((values[:, None] - centroids) ** 2).min(axis=1).sum()
        assert centroids == sorted(set(centroids)) and len(centroids) == min(
            fit["k"], len(set(values))
        )
        assert (fit["total_error"], fit["squared_error"]) == pytest.approx(
            (total_sse, sse), rel=1e-9
        )
        assert fit["explained"] == pytest.approx(
            1 - sse / total_sse if total_sse else 1
        )
        assert sse <= optimal_squared_error(values, fit["k"]) + 0.001 * total_sse
        assert fit["k"] == 2 or fit["squared_error"] <= previous_fit["squared_error"]


def test_risk_segment_sse_is_close_to_best_of_ten_reference_fits(spark, location):
    latest = (
        table(location, t.TOKENS).sort_values("date_").groupby("contract_addr").last()
    )
    actual = (
        segments.token_risk_segments(spark, location)
        .toPandas()
        .sort_values("contract_addr")
    )
    assert list(zip(actual["contract_addr"], actual["date_"])) == list(
        latest["date_"].items()
    )
    if latest.empty:
        return
    log_features = np.column_stack(
        [
            v if feature == "mcap" else np.log1p(v)
            for feature, v in feature_values(latest).items()
        ]
    )
    points = (log_features - log_features.mean(axis=0)) / np.where(
        np.ptp(log_features, axis=0), log_features.std(axis=0), np.inf
    )
    distinct = np.unique(points, axis=0)
    labels = actual["segment"].to_numpy() - 1
    k = min(5, len(distinct))
    assert set(labels) == set(range(k))

    means = np.array([points[labels == segment].mean(axis=0) for segment in range(k)])
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    assert list(means[:, -1]) == sorted(means[:, -1])
    assert actual["distance"].values == pytest.approx(
        distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    rng = np.random.default_rng(0)
    fits = [
        lloyd_kmeans(points, rng.choice(distinct, k, replace=False)) for _ in range(10)
    ]
    best_sse = min(
        ((points - centroids[fit_labels]) ** 2).sum()
        for centroids, fit_labels, _ in fits
    )
    assert (actual["distance"] ** 2).sum() <= 1.1 * best_sse + 1e-12


def test_holdout_rating_accuracy_exceeds_minimum(spark, sample):
    rows = (
        prediction.predict_stored_ratings(spark, sample)
        .where("split = 'test'")
        .toPandas()
    )
    assert len(rows) > 100
    assert (
        (rows["label"] == rows["predicted"]).groupby(rows["feature"]).mean() > 0.6
    ).all()


def test_fitted_thresholds_outperform_nearest_median_on_holdout(spark, sample):
    def accuracy(rows: pd.DataFrame) -> pd.Series:
        rows = rows[rows["split"] == "test"]
        return (rows["label"] == rows["predicted"]).groupby(rows["feature"]).mean()

    model_accuracy = accuracy(
        prediction.predict_stored_ratings(spark, sample).toPandas()
    )
    gains = model_accuracy - accuracy(
        expected_table(sample, "nearest_median_ratings").to_pandas()
    )
    assert gains.mean() > 0 and gains.min() >= -0.05


def test_threshold_moves_from_midpoint_only_with_enough_samples(spark):
    def make_examples(
        feature: str, outlier_count: int, value: float, label: int
    ) -> list[tuple]:
        return [(feature, 5, 0.0), (feature, 2, 64.0)] * 9 + [
            (feature, label, value)
        ] * outlier_count

    rows = [
        *make_examples("up", 5, 40.5, 5),
        *make_examples("down", 5, 9.5, 2),
        *make_examples("few", 4, 40.5, 5),
    ]
    rows += [("tied", 4, 1.0), ("tied", 3, 1.0)]
    train_df = spark.createDataFrame(
        rows, "feature string, label short, value double"
    ).coalesce(2)
    assert set(
        collect_sorted_tuples(
            prediction.fit_label_thresholds(train_df), "feature", "label", "border"
        )
    ) == {
        *((feature, 5, None) for feature in ("up", "down", "few")),
        ("up", 2, 41.0),
        ("down", 2, 9.0),
        ("few", 2, 32.0),
        ("tied", 3, None),
    }


def test_lag_regression_equals_least_squares(spark, sample):
    points = (
        expected_table(sample, "series_with_symbol").to_pandas().sort_values("date_")
    )
    points["apy"] = points["apy"].astype(float)
    lags = {f"lag{lag}": points.groupby("pool_id")["apy"].shift(lag) for lag in t.LAGS}
    last_day = table(sample, t.STAGED_HISTORY)["ts"].max().normalize()
    expected = []
    for symbol, rows in points.assign(one=1.0, **lags).dropna().groupby("symbol"):
        is_test = ((last_day - pd.to_datetime(rows["date_"])).dt.days < 30).to_numpy()
        x, y = rows[["one", *lags]].to_numpy(), rows["apy"].to_numpy()
        weights = np.linalg.lstsq(x[~is_test], y[~is_test])[0]
        rmses = [
            np.sqrt(((y - y_pred)[is_test] ** 2).mean())
            for y_pred in (x @ weights, x[:, 1])
        ]
        expected.append(
            (symbol, int((~is_test).sum()), int(is_test.sum()), *weights, *rmses)
        )
    assert_same_rows(
        collect_sorted_tuples(prediction.apy_lag_regression(spark, sample)), expected
    )


def test_lag_regression_handles_rank_deficiency_and_empty_test_set(spark, tmp_path):
    noise = np.random.default_rng(0).random(200).round(5)
    series = {
        "flat": ([2.5] * 200, 0),
        "line": ([age / 10 for age in range(200)], 0),
        "young": (noise[:123], 0),
        "ended": (noise, 30),
        "short": (noise[:90], 0),
    }
    builder = InputTableBuilder()
    for name, (yields, min_age) in series.items():
        builder.add(t.STAGED_POOLS, pool_id=name, symbol=name)
        for age, apy in enumerate(yields, min_age):
            builder.add(t.STAGED_HISTORY, pool_id=name, ts=noon(-age), apy=apy)
    fits_df = prediction.apy_lag_regression(spark, builder.export(tmp_path))
    not_null_exprs = [
        f"{name} is not null"
        for name in ("intercept", "w90", "test_rmse", "naive_rmse")
    ]
    assert collect_sorted_tuples(
        fits_df.selectExpr("symbol", "train_rows", "test_rows", *not_null_exprs)
    ) == [
        ("ended", 110, 0, True, True, False, False),
        ("flat", 80, 30, False, False, False, True),
        ("line", 80, 30, False, False, False, True),
        ("young", 3, 30, False, False, False, True),
    ]
