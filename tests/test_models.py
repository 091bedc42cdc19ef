"""Validate models against brute-force references, synthetic ground truth or holdout data."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from earnlens.errors import ConvergenceError
from earnlens.models import (
    clusters,
    imputation,
    market_level,
    markov,
    neighbours,
    outlook,
    peers,
    profiles,
    regimes,
    regression,
    suspects,
    ticker_fits,
)
from earnlens.plans import modelling, sql
from earnlens.sources.landing import Landing
from tests.support import (
    assert_results_equal,
    get_data_folder,
    day,
    make_df,
    write_landing_file,
    month,
    rows,
    run_sql,
    make_valuation_row,
)


def make_synthetic_panel():
    """Generate mean-reverting ratios with late listings, gaps, data entry errors and invalid rows."""
    rng, records = np.random.default_rng(7), []
    for ticker_index in range(24):
        log_mean = rng.normal(2.9, 0.3)
        deviation = 0.0
        eps = rng.uniform(2, 50)
        for month_start in map(month, range(rng.choice([0, 0, 70, 190]), 266)):
            deviation = 0.88 * deviation + rng.normal(0, 0.05 + ticker_index / 400)
            eps *= np.exp(rng.normal(0.005, 0.005))
            ratio = np.exp(log_mean + deviation)
            reported_ratio = rng.choice(
                [ratio, None, 0, -ratio, 10 * ratio], p=[0.95, 0.044, *[0.002] * 3]
            )
            row_date = month_start.replace(day=rng.choice([1, 28], p=[0.98, 0.02]))
            records.append(
                make_valuation_row(
                    f"T{ticker_index}",
                    row_date,
                    reported_ratio,
                    close=ratio * eps,
                    eps_ttm=eps,
                )
            )
    records += [
        make_valuation_row("frozen", month(n), 33.33, close=n) for n in range(200, 266)
    ]
    return [
        *records,
        make_valuation_row("lone", "2019-05-01", 5, close=0),
        make_valuation_row("blank", "2015-01-01"),
    ]


@pytest.fixture(scope="module", params=["built", "given"])
def folder(request, tmp_path_factory):
    if request.param == "given":
        return get_data_folder("sf0.01")
    panel_folder = tmp_path_factory.mktemp("panel")
    write_landing_file(panel_folder, "stored_valuations", make_synthetic_panel())
    write_landing_file(
        panel_folder,
        "symbols",
        [{"ticker": f"T{n}", "feed_id": n % 3 or None} for n in range(24)],
    )
    return str(panel_folder)


@pytest.fixture(scope="module")
def table(spark, folder):
    return Landing(spark, folder).read("stored_valuations")


@pytest.fixture(scope="module")
def levels(folder):
    """Return log P/E ratios pivoted to one row per month and one column per ticker."""
    monthly_pdf = run_sql(folder, sql.statement("valued_months")).to_pandas()
    return np.log(
        monthly_pdf.pivot(index="date", columns="ticker", values="pe_ratio").astype(
            float
        )
    )


def make_ratio_series_df(spark, first_year=2003, **ratios_by_ticker):
    records = [
        make_valuation_row(ticker, month(month_index, first_year), ratio)
        for ticker, ratios in ratios_by_ticker.items()
        for month_index, ratio in enumerate(ratios)
    ]
    return make_df(spark, "stored_valuations", records)


def test_sigma_clipping_matches_reference_loop(spark, table):
    # The outliers in "limit" are exactly three standard deviations from the mean, so they are kept.
    edge_cases_df = make_ratio_series_df(
        spark, one=[5], equal=[0.1] * 30, none=[0, -1, None], limit=[10] * 17 + [7, 13]
    )
    input_df = table.union(edge_cases_df)
    expected = []
    for ticker, values in (
        input_df.where("pe_ratio > 0").toPandas().groupby("ticker").pe_ratio
    ):
        inliers = np.round(values.astype(float).to_numpy() * 100)
        passes = 0
        while (
            len(inliers) > 1
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        summary = (
            pytest.approx(inliers.mean() / 100),
            inliers.min() / 100,
            inliers.max() / 100,
        )
        expected.append(
            (ticker, len(inliers), len(values) - len(inliers), passes, *summary)
        )
    assert rows(ticker_fits.clipped_normal_ratio(input_df)) == expected


def test_robust_trend_minimizes_mean_absolute_error(spark, table):
    flat_df = make_ratio_series_df(spark, flat=[1] * 24, short=[1] * 23).withColumn(
        "eps_ttm", F.lit(2)
    )
    input_df = table.union(flat_df)
    valid_pdf = (
        input_df.where("day(date) = 1 AND eps_ttm > 0").toPandas().sort_values("date")
    )
    fits = rows(ticker_fits.robust_eps_growth(input_df))
    assert {fit[0] for fit in fits} == {
        t for t, n in valid_pdf.ticker.value_counts().items() if n >= 24
    }
    for ticker, count, intercept, growth, residual in fits:
        ticker_pdf = valid_pdf[valid_pdf.ticker == ticker]
        y = np.log(ticker_pdf.eps_ttm.astype(float).to_numpy())
        t = np.array(
            [row_date.year + row_date.month / 12 for row_date in ticker_pdf.date]
        )
        t -= t[0]
        i, j = np.array(list(combinations(range(count), 2))).T
        slopes = ((y[j] - y[i]) / (t[j] - t[i]))[:, None]
        min_error = (
            np.abs(y - y[i, None] - slopes * (t - t[i, None])).mean(axis=1).min()
        )
        assert residual == pytest.approx(
            np.abs(y - intercept - growth * t).mean(), abs=1e-9
        )
        assert residual <= min_error + 1e-7


def test_segments_match_brute_force_binary_segmentation(table, levels):
    def sum_squared_errors(values):
        return ((values - values.mean()) ** 2).sum()

    def split_series(series):
        values = series.to_numpy()
        costs = {
            cut: sum_squared_errors(values[:cut]) + sum_squared_errors(values[cut:])
            for cut in range(24, len(series) - 23)
        }
        cut = min(costs, key=costs.get, default=None)
        if (
            cut
            and series.nunique() > 1
            and costs[cut] < 0.75 * sum_squared_errors(values)
        ):
            return split_series(series.iloc[:cut]) + split_series(series.iloc[cut:])
        level = pytest.approx(np.exp(series.mean()))
        return [(series.name, series.index[0], series.index[-1], len(series), level)]

    expected = [
        segment
        for ticker in levels
        for segment in split_series(levels[ticker].dropna())
    ]
    assert rows(ticker_fits.ratio_level_segments(table)) == expected


def test_market_level_matches_alternating_means(table, levels):
    month_effects = levels.mean(axis=1)
    for _ in range(200):
        month_effects = levels.sub(levels.sub(month_effects, axis=0).mean()).mean(
            axis=1
        )
    result_pdf = (
        market_level.market_valuation_level(table)
        .toPandas()
        .set_index("date")
        .sort_index()
    )
    assert result_pdf.tickers.tolist() == levels.count(axis=1).tolist()
    np.testing.assert_allclose(
        result_pdf.raw_level, np.exp(levels.mean(axis=1)), rtol=1e-12
    )
    np.testing.assert_allclose(
        result_pdf.adjusted_level, np.exp(month_effects), rtol=1e-9
    )


def test_market_level_adjusts_for_new_listings_per_connected_component(spark):
    panel_df = make_ratio_series_df(
        spark, cheap=[10, 10], dear=[None, 80], later=[None, None, 5, 6]
    )
    actual = rows(
        market_level.market_valuation_level(panel_df), "date", "adjusted_level"
    )
    assert [level for _, level in actual] == pytest.approx([20, 20, 5, 6])


def test_factors_match_numpy_svd(table, levels):
    recent_pdf = levels.loc[day("2020-01-01") : day("2024-12-01")].dropna(
        axis=1, thresh=48
    )
    _, singular_values, components = np.linalg.svd(
        (recent_pdf - recent_pdf.mean()).fillna(0).T.to_numpy()
    )
    factors_pdf = (
        profiles.common_valuation_factors(table)
        .toPandas()
        .sort_values(["component", "date"])
    )
    loadings = factors_pdf.loading.to_numpy().reshape(3, 60)
    np.testing.assert_allclose(
        np.abs(loadings @ components[:3].T), np.eye(3), atol=1e-9
    )
    np.testing.assert_allclose(
        factors_pdf.explained_share[::60],
        singular_values[:3] ** 2 / (singular_values**2).sum(),
    )


def test_constant_ratios_have_no_factors(spark):
    assert profiles.common_valuation_factors(
        make_ratio_series_df(spark, 2020, frozen=[33.33] * 60)
    ).isEmpty()


def test_blockwise_peer_correlations_match_sql(spark, folder, table):
    pairs_df = peers.peer_comovement(
        table, Landing(spark, folder).read("symbols"), block_size=3
    )
    assert_results_equal(pairs_df, run_sql(folder, sql.statement("peer_comovement")))


@pytest.mark.parametrize(
    ("count", "options", "least_recall"),
    [(4, {}, 1.0), (50, {"reach": 1.0}, 1.0), (50, {}, 0.9), (1500, {}, 0.9)],
)
def test_nearest_neighbour_recall_against_brute_force(
    spark, monkeypatch, count, options, least_recall
):
    monkeypatch.setattr(neighbours, "_TILE", 64)
    points = np.random.default_rng(1).normal(size=(count, 60)).cumsum(axis=1)
    points[: count // 3] = 0
    profile_table = pa.table(
        {"ticker": [str(n) for n in range(count)], "profile": list(points)}
    )
    result_pdf = neighbours.find_nearest_profiles(
        spark.createDataFrame(profile_table), **options
    ).nearest.toPandas()

    k = min(5, count - 1)
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    query_ids = result_pdf.ticker.astype(int)
    neighbour_ids = result_pdf.neighbour.astype(int)
    assert len(result_pdf) == count * k and (query_ids != neighbour_ids).all()
    assert (result_pdf.groupby("ticker").neighbour.nunique() == k).all()
    assert (
        result_pdf.sort_values("position")
        .groupby("ticker")
        .distance.is_monotonic_increasing.all()
    )
    np.testing.assert_allclose(
        result_pdf.distance, distances[query_ids, neighbour_ids], atol=1e-9
    )
    in_top_k = result_pdf.distance <= np.sort(distances)[query_ids, k] + 1e-9
    assert (
        in_top_k[query_ids >= count // 3].mean() >= least_recall
        and in_top_k[query_ids < count // 3].all()
    )


def test_clusters_converge_with_low_inertia(table, levels):
    clusters_pdf = (
        clusters.valuation_profile_clusters(table)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    eligible_pdf = levels.dropna(axis=1, thresh=36)
    features = pd.concat(
        [
            eligible_pdf.mean(),
            eligible_pdf.std(),
            eligible_pdf.ffill().iloc[-1] - eligible_pdf.mean(),
        ],
        axis=1,
    )
    np.testing.assert_allclose(
        clusters_pdf[list(clusters.CLUSTER_FEATURES)], features, atol=1e-9
    )

    points = (features - features.mean()) / features.std()
    centroids = points.groupby(clusters_pdf.cluster_no).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == list(range(6))
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster_no).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= 0.55 * (points.to_numpy() ** 2).sum()


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    panel_df = make_ratio_series_df(
        spark, a=[10] * 36, twin=[10] * 40, b=[20] * 36, short=[5] * 35
    )
    actual = rows(clusters.valuation_profile_clusters(panel_df), "ticker", "cluster_no")
    assert actual == [("a", 0), ("b", 1), ("twin", 0)]


def test_forecast_beats_no_change_baseline(table, levels):
    forecasts_df, metrics = outlook.ratio_forecast(table)
    forecasts_pdf = forecasts_df.toPandas()
    assert len(forecasts_pdf) == levels.loc[outlook.CUT_OFF :].count().sum()
    assert (
        np.isfinite(forecasts_pdf.forecast_pe) & (forecasts_pdf.forecast_pe > 0)
    ).all()
    log_ratios = np.log(
        forecasts_pdf[["pe_ratio", "forecast_pe", "actual_pe"]].astype(float)
    ).dropna()
    assert metrics["error"] == pytest.approx(
        (log_ratios.forecast_pe - log_ratios.actual_pe).abs().mean()
    )
    assert (
        metrics["error"]
        < 0.95 * (log_ratios.pe_ratio - log_ratios.actual_pe).abs().mean()
    )


def test_derating_risk_meets_auc_threshold(table):
    risks_df, metrics = outlook.derating_risk(table)
    risks_pdf = risks_df.toPandas()
    assert risks_pdf.risk.between(0, 1).all()
    positives, negatives = (
        risks_pdf.risk[risks_pdf.derated == label].to_numpy() for label in (True, False)
    )
    auc = (1 + np.sign(positives[:, None] - negatives).mean()) / 2
    assert auc > 0.7 and metrics["area_under_roc"] == pytest.approx(auc, abs=1e-12)


@pytest.mark.parametrize(
    ("model", "column"),
    [(outlook.ratio_forecast, "forecast_pe"), (outlook.derating_risk, "risk")],
)
def test_outlook_has_no_lookahead_bias(table, model, column):
    as_of_filter = F.col("date") <= day("2018-03-01")
    full_predictions = rows(
        model(table).predictions.where(as_of_filter), "ticker", "date", column
    )
    as_of_predictions = rows(
        model(table.where(as_of_filter)).predictions, "ticker", "date", column
    )
    assert [row[2] for row in as_of_predictions] == pytest.approx(
        [row[2] for row in full_predictions], rel=1e-9
    )


def test_forecast_falls_back_to_no_change_without_training_data(spark):
    forecasts_df, _ = outlook.ratio_forecast(
        make_ratio_series_df(spark, 2020, new=[12.5])
    )
    assert rows(forecasts_df, "forecast_pe") == [(pytest.approx(12.5),)]


def test_imputation_beats_mean_baseline_without_holdout_leakage(table, levels):
    estimates_df, metrics = imputation.impute_missing_ratios(table)
    estimates_pdf = estimates_df.toPandas().set_index(["date", "ticker"]).sort_index()
    assert (
        np.isfinite(estimates_pdf.estimated_pe) & (estimates_pdf.estimated_pe > 0)
    ).all()
    is_holdout = np.isin([row_date.year for row_date in levels.index], (2012, 2019))
    baseline_errors = (levels[is_holdout] - levels[~is_holdout].mean()).abs().stack()
    error = (
        np.log(estimates_pdf.estimated_pe / estimates_pdf.actual_pe.astype(float))
        .abs()[baseline_errors.index]
        .mean()
    )
    assert (
        error == pytest.approx(metrics["error"])
        and error < 0.4 * baseline_errors.mean()
    )

    perturbed_ratio = F.expr("if(year(date) IN (2012, 2019), 3 * pe_ratio, pe_ratio)")
    perturbed_df = imputation.impute_missing_ratios(
        table.withColumn("pe_ratio", perturbed_ratio)
    ).predictions
    perturbed_estimates = [
        row[2] for row in rows(perturbed_df, "date", "ticker", "estimated_pe")
    ]
    np.testing.assert_allclose(perturbed_estimates, estimates_pdf.estimated_pe)


@pytest.mark.parametrize("model", [regimes.market_regimes, regimes.ticker_regimes])
def test_recovers_simulated_regimes(spark, model):
    states = np.repeat([1, 0, 1, 2, 1, 0, 2, 1], [30, 8, 25, 15, 20, 6, 12, 20])
    rng, records = np.random.default_rng(1), []
    for ticker in "ABCDE":
        log_returns = np.array([-0.12, 0.0, 0.08])[states] + rng.normal(
            0, 0.02, len(states)
        )
        for n, price in enumerate(1000 * np.exp(log_returns.cumsum())):
            if n != 50:
                records.append(
                    make_valuation_row(
                        ticker, month(n), price / rng.normal(40, 0.2), close=price
                    )
                )
    regimes_pdf = model(make_df(spark, "stored_valuations", records)).toPandas()

    true_states = {
        month(n): ("crash", "calm", "boom")[state] for n, state in enumerate(states)
    }
    assert (regimes_pdf.state == regimes_pdf.date.map(true_states)).mean() > 0.97
    for probability_prefix in ("p_", "to_"):
        np.testing.assert_allclose(
            regimes_pdf.filter(regex=f"^{probability_prefix}").sum(axis=1), 1
        )
    assert regimes_pdf.to_calm[regimes_pdf.state == "calm"].between(0.9, 0.99).all()


def test_suspect_scores_flag_injected_errors_but_not_real_moves(spark):
    rng = np.random.default_rng(2)
    records = []
    releases = []
    for ticker in "ABCDEFGH":
        earnings = 50 * np.exp(rng.normal(0.005, 0.01, 120).cumsum())
        earnings[90:] *= 1.3
        closes = 20 * earnings * np.exp(rng.normal(0, 0.08, 120))
        closes[70] /= 2
        ratios = closes / earnings
        if ticker == "A":
            # Inject synthetic errors: two misplaced decimal points, a zeroed value and a sign flip.
            ratios[[10, 25, 40, 55]] *= [10, 0.1, 0, -1]
        if ticker == "B":
            # Inject a stale ratio, carried forward for three months while the price barely moves.
            closes[61:64], ratios[61:64] = (
                closes[60] * np.array([1.01, 1.02, 1.01]),
                ratios[60],
            )
        records += [
            make_valuation_row(ticker, month(n), ratios[n], close=closes[n])
            for n in range(120)
        ]
        releases += [
            {
                "release_id": n,
                "ticker": ticker,
                "date": month(n),
                "published_on": month(n + 1),
            }
            | {"eps_ttm": earnings[n] if n != 30 else 0.0001}
            for n in range(0, 120, 3)
        ]
    scores_df = suspects.suspect_ratio_scores(
        make_df(spark, "stored_valuations", records),
        make_df(spark, "published_eps", releases),
        make_df(
            spark,
            "symbols",
            [{"ticker": ticker, "sector": "s"} for ticker in "ABCDEFG"],
        ),
    )
    assert scores_df.where("suspect_score BETWEEN 0 AND 1").count() == len(records)
    assert rows(scores_df.where("suspect_score > 0.5"), "ticker", "date", "reason") == [
        ("A", month(10), "spike"),
        ("A", month(25), "spike"),
        ("A", month(40), "zero_or_wrong_sign"),
        ("A", month(55), "zero_or_wrong_sign"),
        *(("B", month(n), "frozen") for n in (61, 62, 63)),
    ]


def test_closest_peers_match_all_pairs_sql(spark, folder, table):
    closest_df = peers.closest_peers(
        table, Landing(spark, folder).read("symbols"), block_size=4
    )
    assert_results_equal(closest_df, run_sql(folder, sql.statement("closest_peers")))


def test_empty_profiles_return_no_neighbours(spark):
    profiles_df = profiles.recent_profiles(
        make_ratio_series_df(spark, 2020, short=[5, 6])
    )
    assert neighbours.find_nearest_profiles(profiles_df).nearest.isEmpty()


@pytest.mark.parametrize("count", [2, 29, 30])
@pytest.mark.parametrize("family", ["gaussian", "binomial"])
def test_regression_fits_small_training_sets(spark, count, family):
    training_df = spark.range(count).withColumn("x", (F.col("id") % 2).cast("double"))
    prediction = regression.fit_predictor(
        training_df, [F.col("x"), F.lit(0.0)], F.col("x"), family
    )
    (_, low), (_, high) = rows(training_df.select("x", prediction).distinct())
    assert high - low > 0.9


def test_ticker_without_deratings_has_low_risk(spark):
    risks_df, _ = outlook.derating_risk(
        make_ratio_series_df(spark, 2008, steady=[20] * 121)
    )
    # Nine years of labelled rows, none of them a derating.
    assert rows(risks_df, "risk") == [(pytest.approx(0.5 / 109),)]


def test_model_logs_missing_training_data(spark, caplog):
    outlook.derating_risk(make_ratio_series_df(spark, 2020, new=[12.5]))
    assert "no labelled row" in caplog.text


def test_named_model_publishes_test_metrics(spark, folder):
    modelling.ratio_forecast(spark, folder)
    metrics = dict(
        rows(modelling.model_reports(spark, "ratio_forecast").read("metrics"))
    )
    assert 0 < metrics["error"] < metrics["no_change_error"] < metrics["test_rows"]


@pytest.mark.parametrize("model", [regimes.market_regimes, regimes.ticker_regimes])
def test_every_priced_month_gets_a_regime_despite_invalid_ratios(spark, model):
    log_returns = np.repeat([0, -0.2, 0, 0.1, 0, -0.2, 0], [20, 4, 20, 8, 20, 4, 20])
    closes = 1000 * np.exp(
        (
            log_returns + np.random.default_rng(3).normal(0, 0.01, len(log_returns))
        ).cumsum()
    )
    ratios = list(closes / 40)
    # The second crash starts with two null ratios, followed by one that is 10x too high.
    ratios[72:75] = [None, None, 10 * ratios[74]]
    records = [
        make_valuation_row("A", month(n), ratios[n], close=close)
        for n, close in enumerate(closes)
    ]
    actual = rows(
        model(make_df(spark, "stored_valuations", records)),
        "date",
        "state",
        "ratio_move",
    )
    assert [row[0] for row in actual] == list(map(month, range(len(closes))))
    assert [row[1:] for row in actual[72:76]] == [("crash", None)] * 4


@pytest.mark.parametrize("module", [markov, suspects, clusters, regression])
def test_fit_raises_when_not_converged(spark, monkeypatch, module):
    read = Landing(spark, get_data_folder("sf0.01")).read
    fit_functions = {
        markov: regimes.market_regimes,
        suspects: lambda df: suspects.suspect_ratio_scores(
            df, read("published_eps"), read("symbols")
        ),
        clusters: clusters.valuation_profile_clusters,
        regression: outlook.derating_risk,
    }
    monkeypatch.setattr(module, "_MAX_STEPS", 1)
    with pytest.raises(ConvergenceError):
        fit_functions[module](read("stored_valuations"))
