"""Test that fitted models converge to their optima and predictive models generalise to held-out data."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.support import (
    assert_same_rows,
    make_quake,
    collect_rows,
    run_sql,
    make_square,
    table,
    parse_utc,
    write_tables,
)
from tremorgrid.definitions import has_sql_definition, load_sql_definition
from tremorgrid.operators.logistic import fit_logistic
from tremorgrid.plans.actuarial.building_age import (
    old_building_ratio_model,
    predict_old_share,
)
from tremorgrid.plans.actuarial.losses import (
    RETURN_PERIODS,
    aggregate_loss_model,
    with_annual_losses,
)
from tremorgrid.plans.actuarial.severity import claim_severity_fit, fit_payments
from tremorgrid.plans.actuarial.take_up import TERMS, low_penetration_model
from tremorgrid.plans.clustering.zones import seismic_source_zones
from tremorgrid.registry import discover_queries
from tremorgrid.sources.tables import load

log_gamma = np.vectorize(math.lgamma)
PORTFOLIO_EXPRS = ("10D AS payment_mean", "2D AS claims_per_quake", "100 AS policies")
CONSTANT_DAMAGE_EXPRS = ("array(1D) AS damage_factors", "array(1D) AS damage_chances")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_local_maximum(
    loglik_fn, parameter: float, reported_loglik: float
) -> None:
    assert reported_loglik == pytest.approx(loglik_fn(parameter), rel=1e-10)
    assert loglik_fn(parameter * 0.999) < reported_loglik > loglik_fn(parameter * 1.001)


def test_payment_fits_maximise_the_likelihood(spark, data_dir):
    payments_sql = f"""SELECT province_key, list(ort_tazminat_tl) FROM (SELECT DISTINCT * FROM insurance)
        JOIN ({load_sql_definition("province_keys")}) USING (il) WHERE ort_tazminat_tl > 0
        GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT ort_tazminat_tl) > 1"""
    payments = dict(collect_rows(run_sql(data_dir, payments_sql)))
    fits = claim_severity_fit(spark, data_dir).collect()
    assert sorted(fit.province_key for fit in fits) == sorted(payments)
    for fit in fits:
        x = np.array(payments[fit.province_key], dtype=float)
        log_x = np.log(x)

        def gamma_loglik(k: float, x=x) -> float:
            return sum(
                (k - 1) * np.log(x)
                - x * k / x.mean()
                - k * np.log(x.mean() / k)
                - math.lgamma(k)
            )

        lognormal_loglik = -sum(
            log_x
            + np.log(2 * np.pi * log_x.var()) / 2
            + (log_x - log_x.mean()) ** 2 / (2 * log_x.var())
        )
        expected = (len(x), log_x.mean(), log_x.std(), lognormal_loglik, x.mean())
        assert (
            *fit[1:4],
            fit.lognormal_loglik,
            fit.gamma_shape * fit.gamma_scale,
        ) == pytest.approx(expected)
        assert_is_local_maximum(gamma_loglik, fit.gamma_shape, fit.gamma_loglik)
        assert fit.best_model == (
            "gamma" if fit.gamma_loglik > lognormal_loglik else "lognormal"
        )


def test_skips_fit_for_insufficient_or_constant_payments(spark):
    rows = [(n, "equal", 1, 0.5, 100) for n in range(12)] + [
        (n, "few", 1, 0.5, 100 + n) for n in range(9)
    ] * 2
    assert fit_payments(
        table(spark, "insurance", rows), table(spark, "province_aliases", [])
    ).isEmpty()


def test_low_penetration_model_gradient_is_zero_at_fitted_coefficients(spark, data_dir):
    training_sql = """
        SELECT lowest < 0.25, 1, ln(nufus_2023), eski_bina_orani, enlem - 39, boylam - 35
        FROM population JOIN building_stock USING (area_id)
        JOIN (SELECT area_id, min(penetrasyon_oran) lowest FROM insurance WHERE isfinite(penetrasyon_oran) GROUP BY 1)
            USING (area_id)
        WHERE nufus_2023 > 0 AND isfinite(eski_bina_orani + enlem + boylam)
          AND enlem BETWEEN 35 AND 43 AND boylam BETWEEN 25 AND 45"""
    rows = np.array(collect_rows(run_sql(data_dir, training_sql)), dtype=float)
    labels, features = rows[:, 0], rows[:, 1:]
    model = {row.term: row for row in low_penetration_model(spark, data_dir).collect()}
    probabilities = 1 / (
        1 + np.exp(-features @ [model[term].coefficient for term in TERMS])
    )
    assert features.T @ (labels - probabilities) == pytest.approx(np.zeros(5), abs=1e-8)
    assert {(row.areas, row.low_areas) for row in model.values()} == {
        (len(labels), labels.sum())
    }


@pytest.mark.parametrize(
    ("x", "labels"),
    [
        pytest.param([1, 2, 3, 4], [0, 0, 1, 1], id="separated"),
        pytest.param([1, 2, 2, 3], [0, 0, 1, 1], id="separated but for a tie"),
        pytest.param([1, 2, 3, 4], [1, 1, 1, 1], id="one label"),
        pytest.param([2, 2, 2, 2], [0, 1, 0, 1], id="collinear"),
    ],
)
def test_logistic_fit_returns_none_without_unique_finite_optimum(spark, x, labels):
    columns = {
        "one": np.ones(4),
        "x": np.array(x, float),
        "label": np.array(labels, bool),
    }
    training_df = spark.createDataFrame(pa.table(columns))
    assert fit_logistic(training_df.coalesce(1), "label", ["one", "x"]) is None


@pytest.mark.parametrize(
    ("x", "labels"),
    [
        pytest.param([1, 2, 3, 4, 1e9], [0, 1, 0, 1, 1], id="a far outlier"),
        pytest.param(
            [-5, -1, 1e-5, -1e-5, 1, 5], [0, 0, 0, 1, 1, 1], id="all but separated"
        ),
        pytest.param(
            [0] * 52 + [-1, -1] + [100] * 15,
            [0] * 50 + [1, 1, 1, 1] + [0] * 5 + [1] * 10,
            id="lopsided",
        ),
    ],
)
def test_logistic_fit_converges_on_ill_conditioned_data(spark, x, labels):
    features = np.c_[np.ones(len(x)), x]
    columns = {
        "one": np.ones(len(x)),
        "x": np.array(x, float),
        "label": np.array(labels, bool),
    }
    training_df = spark.createDataFrame(pa.table(columns))
    probabilities = np.exp(
        -np.logaddexp(
            0, -features @ fit_logistic(training_df.coalesce(1), "label", ["one", "x"])
        )
    )
    assert features.T @ (labels - probabilities) == pytest.approx([0, 0], abs=1e-7)


def test_old_building_model_outperforms_mean_baseline(spark, sample_dir):
    areas = old_building_ratio_model(spark, sample_dir).toArrow().to_pandas()
    assert len(areas) == load(spark, sample_dir, "population").count()
    assert areas.predicted.between(0, 1).all() and areas.filled.equals(
        areas.observed.fillna(areas.predicted)
    )
    assert (
        (areas.predicted - areas.observed) ** 2
    ).mean() ** 0.5 <= 0.8 * areas.observed.std(ddof=0)


def test_old_building_prediction_has_no_target_leakage(spark, awkward_dir):
    population_df, stock_df = (
        load(spark, awkward_dir, name) for name in ("population", "building_stock")
    )
    area_id = (
        stock_df.where("eski_bina_orani BETWEEN 0.1 AND 0.7")
        .agg(F.min("area_id"))
        .first()[0]
    )
    perturbed_df = stock_df.withColumn(
        "eski_bina_orani", expr(f"if(area_id = {area_id}, 1, eski_bina_orani)")
    )
    before, after = (
        dict(
            collect_rows(
                predict_old_share(population_df, df).select("area_id", "predicted")
            )
        )
        for df in (stock_df, perturbed_df)
    )
    assert before[area_id] == after[area_id] and before != after
    assert all(0 <= share <= 1 for share in before.values())


def test_source_zones_converge_to_compact_clusters(spark, data_dir, tmp_path):
    quakes = run_sql(data_dir, load_sql_definition("studied_quakes")).to_pandas()
    points = quakes[["boylam", "enlem"]]
    zones = (
        seismic_source_zones(spark, data_dir, str(tmp_path))
        .orderBy("zone_no")
        .toArrow()
        .to_pandas()
    )
    centroids = zones[["centre_boylam", "centre_enlem"]].to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)

    assert zones.zone_no.tolist() == list(
        range(1, 21)
    ) and centroids.tolist() == sorted(centroids.tolist())
    assert zones.sayi.tolist() == np.bincount(assignments).tolist()
    assert (
        zones.max_buyukluk.tolist()
        == quakes.buyukluk.groupby(assignments).max().tolist()
    )
    assert zones.squared_error.to_numpy() == pytest.approx(
        np.bincount(assignments, squared_distances.min(axis=1))
    )
    assert (
        np.linalg.norm(points.groupby(assignments).mean() - centroids, axis=1).max()
        <= 0.02
    )
    grid_cells = points.groupby(
        [
            ((points.boylam - 25) // 4).clip(upper=4),
            ((points.enlem - 35) // 2).clip(upper=3),
        ]
    )
    assert (
        zones.squared_error.sum()
        <= 0.8 * ((points - grid_cells.transform("mean")) ** 2).to_numpy().sum()
    )
    report_zones_df = spark.read.parquet(f"{tmp_path}/report_zones").select(
        "record_id", "zone_no"
    )
    assert_same_rows(
        report_zones_df,
        list(zip(quakes.record_id.tolist(), (assignments + 1).tolist())),
    )


@pytest.mark.parametrize("places", [3, 23])
def test_source_zones_handle_few_closely_spaced_locations(spark, tmp_path, places):
    longitudes = [30.01 + n / 10_000 for n in range(places)]
    data_dir = write_tables(
        tmp_path, quakes=[make_quake(n, boylam=x) for n, x in enumerate(longitudes * 7)]
    )
    zones = seismic_source_zones(spark, data_dir).orderBy("zone_no").collect()
    assert (
        len(zones) == min(places, 20) and sum(zone.sayi for zone in zones) == 7 * places
    )
    assert places > 20 or [zone.centre_boylam for zone in zones] == longitudes


def test_loss_distribution_matches_monte_carlo_simulation(spark):
    rng = np.random.default_rng(15)
    num_years = 400_000
    moments_by_model = {
        "lognormal": (0.3, 0.3, 25.0),
        "gamma": (4.0, 20.0, 150.0),
        "constant": (5000.0, 9000.0, 0.0),
    }
    schema = "severity_model string, quakes_mean double, quakes_variance double, payment_variance double"
    parameters_df = spark.createDataFrame(
        [(model, *moments) for model, moments in moments_by_model.items()], schema
    )
    losses_df = with_annual_losses(
        parameters_df.selectExpr("*", *PORTFOLIO_EXPRS, *CONSTANT_DAMAGE_EXPRS)
    )

    for province in losses_df.collect():
        mean, variance, payment_variance = moments_by_model[province.severity_model]
        rates = (
            rng.gamma(mean**2 / (variance - mean), variance / mean - 1, num_years)
            if variance > mean
            else mean
        )
        counts = rng.poisson(rates, num_years)
        if province.severity_model == "lognormal":
            sigma = math.sqrt(math.log1p(payment_variance / 100))
            payments = rng.lognormal(math.log(10) - sigma**2 / 2, sigma, counts.sum())
            losses = 2 * np.bincount(
                np.repeat(np.arange(num_years), counts), payments, num_years
            )
        elif province.severity_model == "gamma":
            losses = 2 * rng.gamma(
                counts * 100 / payment_variance, payment_variance / 10
            )
        else:
            losses = 20.0 * counts
        simulated = [
            losses.mean(),
            losses.std(),
            np.sort(losses)[-num_years // 200 :].mean(),
        ]
        simulated += [np.quantile(losses, 1 - 1 / period) for period in RETURN_PERIODS]
        metric_names = [
            "expected_loss",
            "loss_sd",
            "tail_loss",
            *[f"loss_1_in_{period}" for period in RETURN_PERIODS],
        ]
        assert [province[name] for name in metric_names] == pytest.approx(
            simulated, rel=0.02
        )


def test_capital_matches_normal_approximation_for_large_event_counts(spark):
    counts_df = spark.createDataFrame([(1e4,), (1e5,), (1e6,)], "quakes_mean double")
    distribution_exprs = (
        "quakes_mean AS quakes_variance",
        "'gamma' AS severity_model",
        "10D AS payment_variance",
    )
    for row in with_annual_losses(
        counts_df.selectExpr(
            "*", *distribution_exprs, *PORTFOLIO_EXPRS, *CONSTANT_DAMAGE_EXPRS
        )
    ).collect():
        stddev = 20 * math.sqrt(1.1 * row.quakes_mean)
        z = NormalDist().inv_cdf(0.995)
        assert row.capital == pytest.approx(z * stddev, rel=0.01)
        assert row.tail_loss - row.expected_loss == pytest.approx(
            200 * NormalDist().pdf(z) * stddev, rel=0.01
        )


def test_rare_severe_damage_matches_monte_carlo_simulation(spark):
    rng = np.random.default_rng(16)
    num_years = 2_000_000
    factors = [0.1, 2, 37.5]
    probabilities = [0.9, 0.08, 0.02]
    losses = sum(
        2 * f * rng.gamma(2 * rng.poisson(3 * p, num_years), 5)
        for f, p in zip(factors, probabilities)
    )
    distribution_exprs = (
        "3D AS quakes_mean",
        "3D AS quakes_variance",
        "'gamma' AS severity_model",
        "50D AS payment_variance",
    )
    damage_columns = {
        "damage_factors": lit(np.array(factors)),
        "damage_chances": lit(np.array(probabilities)),
    }
    row = with_annual_losses(
        spark.range(1)
        .selectExpr(*distribution_exprs, *PORTFOLIO_EXPRS)
        .withColumns(damage_columns)
    ).first()
    simulated = [
        losses.std(),
        np.sort(losses)[-num_years // 200 :].mean(),
        *np.quantile(losses, [0.5, 0.9, 0.995]),
    ]
    computed = [
        row.loss_sd,
        row.tail_loss,
        row.loss_1_in_2,
        row.loss_1_in_10,
        row.loss_1_in_200,
    ]
    assert computed == pytest.approx(simulated, rel=0.02)


def test_loss_increases_with_magnitude(spark, tmp_path):
    provinces = {"weak": (30, 5.0), "strong": (33, 7.0)}
    events = [
        (west + 0.5, magnitude, year)
        for west, magnitude in provinces.values()
        for year in range(1990, 2010)
    ]
    data_dir = write_tables(
        tmp_path,
        provinces=[
            (name, [make_square(west, 38.5, 1)])
            for name, (west, _) in provinces.items()
        ],
        insurance=[(n, name, 1000, 0.5, 100) for n, name in enumerate(provinces)],
        quakes=[
            make_quake(n, boylam=x, buyukluk=m, tarih=parse_utc(f"{year}-06-01"))
            for n, (x, m, year) in enumerate(events)
        ],
    )
    strong, weak = (
        aggregate_loss_model(spark, data_dir).orderBy("province_key").collect()
    )
    assert (
        strong.quakes_mean == weak.quakes_mean
        and strong.loss_1_in_200 == pytest.approx(100 * weak.loss_1_in_200)
    )
    assert weak.loss_1_in_200 == pytest.approx(3 * 100, rel=0.01)


@pytest.mark.parametrize(
    "query",
    [
        query
        for name, query in discover_queries().items()
        if not has_sql_definition(name)
    ],
)
def test_empty_tables_produce_no_estimates(spark, empty_dir, query):
    unfitted_rows = [(term, None, 0, 0) for term in TERMS]
    assert collect_rows(query(spark, empty_dir)) == (
        unfitted_rows if query is low_penetration_model else []
    )
