"""Test queries with no SQL equivalent against brute-force results, stated error bounds, or holdout sales."""

import logging
import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deedhouse.analyses import queries as analyses
from deedhouse.definitions import load_sql_definition
from deedhouse.errors import NotConvergedError
from deedhouse.estimation import queries
from deedhouse.estimation.forecast import forecast_sales
from deedhouse.model.queries import read_sales
from tests import brute_force
from tests.compare import assert_same_rows, sql_records
from tests.tables import make_edge_case_tables, raw_row, write_tables

HOME_TYPES = ("Maison", "Appartement")


def run_reference_query(name, data_dir):
    return sql_records(load_sql_definition(name), data_dir)


def group_by_key(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def column(rows, name):
    return np.array([row[name] for row in rows])


def sale_key(row):
    return row["id_mutation"], row["numero_disposition"]


def group_by_level(rows):
    groups = defaultdict(list)
    for row in rows:
        year = row["date_mutation"] and row["date_mutation"].year
        for key in (
            ("partition", year, row["code_departement"]),
            ("year", year, None),
            ("all", None, None),
        ):
            groups[key].append(row)
    return groups


def test_approximate_quantiles_are_within_one_percent_in_rank(spark, data_dir):
    groups = group_by_level(run_reference_query("home_sales", data_dir))
    result = analyses.approx_price_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in result], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for row in result:
        prices = column(groups[row[:3]], "prix_m2")
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            assert estimate in prices
            assert (
                np.mean(prices < estimate) <= quantile + 0.01
                and np.mean(prices <= estimate) >= quantile - 0.01
            )


def test_approximate_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = group_by_level(run_reference_query("typed_rows", data_dir))
    result = analyses.approx_distinct_transfers(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in result], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for row in result:
        for name, estimate in zip(("id_mutation", "id_parcelle"), row[4:]):
            exact = len({raw[name] for raw in groups[row[:3]]} - {None})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_clipped_prices_match_exact_arithmetic(spark, data_dir):
    sales = run_reference_query("sales", data_dir)
    homes = [
        row
        for row in sales
        if row["type_local"] in HOME_TYPES
        and None not in (row["code_commune"], row["prix_m2"])
    ]
    markets = group_by_key(homes, "code_commune", "type_local")
    expected = [
        (*key, *brute_force.clip([row["prix_m2"] for row in rows]))
        for key, rows in markets.items()
    ]
    assert_same_rows(
        queries.clipped_commune_prices(spark, data_dir).collect(), expected
    )


def test_hedonic_fits_match_numpy(spark, data_dir):
    expected = []
    for key, rows in group_by_key(
        run_reference_query("home_sales", data_dir), "code_departement"
    ).items():
        if len(rows) >= 30:
            years = [
                (row["date_mutation"] - date(2023, 1, 1)).days / 365.25 for row in rows
            ]
            features = [
                np.log(column(rows, "surface_reelle_bati")),
                column(rows, "type_local") == "Appartement",
                years,
            ]
            fit = brute_force.fit_regression(
                features, np.log(column(rows, "valeur_fonciere"))
            )
            expected.append((*key, len(rows), *fit))
    assert_same_rows(queries.hedonic_price_model(spark, data_dir).collect(), expected)


def test_quarterly_index_matches_dummy_variable_regression(spark, tmp_path):
    days = ("2015-01-01", "2016-01-01")
    isolated = [
        raw_row(id_mutation=day, date_mutation=day, code_commune="apart")
        for day in days
    ]
    data_dir = write_tables(
        tmp_path, mutation_rows=make_edge_case_tables()["mutation_rows"] + isolated
    )
    homes = [
        row | {"quarter": (row["month"] + 2) // 3}
        for row in run_reference_query("home_sales", data_dir)
    ]
    markets = group_by_key(homes, "code_commune", "type_local")
    periods = group_by_key(homes, "year", "quarter")
    design = [
        [(row["year"], row["quarter"]) == period for period in periods]
        + [(row["code_commune"], row["type_local"]) == market for market in markets]
        for row in homes
    ]
    effects = dict(
        zip(
            periods,
            np.linalg.lstsq(np.array(design, float), np.log(column(homes, "prix_m2")))[
                0
            ],
        )
    )
    base = min(periods, key=lambda period: (-len(periods[period]), period))
    expected = [
        (
            *period,
            len(rows),
            (
                None
                if period[0] in (2015, 2016)
                else 100 * math.exp(effects[period] - effects[base])
            ),
        )
        for period, rows in periods.items()
    ]
    assert_same_rows(
        queries.commune_adjusted_price_index(spark, data_dir).collect(), expected
    )


def test_repeat_sales_index_matches_regression_on_all_pairs(spark, sample_dir):
    resales = run_reference_query("repeat_sales", sample_dir)
    pairs = [
        (row["previous_date"].year, row["date_mutation"].year, row["price_ratio"])
        for row in resales
    ]
    pairs = [pair for pair in pairs if pair[0] != pair[1]]
    counts = Counter(year for pair in pairs for year in pair[:2])
    non_base_years = [year for year in counts if year != 2023]
    design = np.array(
        [
            [(year == sold) - (year == bought) for year in non_base_years]
            for bought, sold, _ in pairs
        ],
        float,
    )
    log_levels = dict(
        zip(
            non_base_years,
            np.linalg.lstsq(design, np.log([ratio for *_, ratio in pairs]))[0],
        )
    ) | {2023: 0.0}
    expected = [
        (year, count, 100 * math.exp(log_levels[year]))
        for year, count in counts.items()
    ]
    assert_same_rows(queries.repeat_sales_index(spark, sample_dir).collect(), expected)
    missing_base_df = queries.repeat_sales_index(spark, sample_dir, base_year=1999)
    assert {row.price_index for row in missing_base_df.collect()} == {None}


def test_valuations_beat_departement_median_baseline_on_holdout(
    spark, sample_dir, caplog
):
    homes = run_reference_query("home_sales", sample_dir)
    training = group_by_key(
        [row for row in homes if row["year"] < 2024], "code_departement"
    )
    holdout = [
        row
        for row in homes
        if row["year"] >= 2024 and (row["code_departement"],) in training
    ]
    medians = np.array(
        [
            np.median(column(training[row["code_departement"],], "prix_m2"))
            for row in holdout
        ]
    )
    baseline = np.median(
        abs(
            medians
            * column(holdout, "surface_reelle_bati")
            / column(holdout, "valeur_fonciere")
            - 1
        )
    )

    with caplog.at_level(logging.INFO, "deedhouse"):
        result = queries.estimate_home_values(spark, sample_dir).collect()
    assert_same_rows(
        map(sale_key, result), [sale_key(row) for row in homes if row["year"] >= 2024]
    )
    assert (
        np.median(
            abs(column(result, "estimate_eur") / column(result, "valeur_fonciere") - 1)
        )
        < 0.9 * baseline
    )
    assert "baseline" in caplog.text


def test_type_predictions_beat_majority_class_baseline_on_holdout(spark, sample_dir):
    result = queries.impute_property_type(spark, sample_dir).collect()
    holdout = [row for row in result if row.subset == "holdout"]
    baseline = max(Counter(row.type_local for row in holdout).values()) / len(holdout)
    assert (
        np.mean([row.predicted_type == row.type_local for row in holdout])
        > baseline + 0.15
    )


def test_models_handle_edge_cases_without_target_leakage(spark, odd_dir, tmp_path):
    sales = run_reference_query("sales", odd_dir)
    holdout = [
        row
        for row in sales
        if row["type_local"] in HOME_TYPES and (row["year"] or 0) >= 2024
    ]
    types = queries.impute_property_type(spark, odd_dir).collect()
    assert_same_rows(
        map(sale_key, types),
        map(sale_key, holdout + [row for row in sales if row["type_local"] is None]),
    )
    assert all(0 <= row.flat_probability <= 1 for row in types)
    assert all(
        row.predicted_type == HOME_TYPES[row.flat_probability >= 0.5] for row in types
    )
    valuations = queries.estimate_home_values(spark, odd_dir).collect()
    assert valuations and all(0 < row.estimate_eur < math.inf for row in valuations)

    def write_perturbed_tables(name, perturb):
        rows = [
            row
            | {"date_mutation": row["date_text"]}
            | (perturb(row) if row in holdout else {})
            for row in sales
        ]
        (tmp_path / name).mkdir()
        return write_tables(tmp_path / name, mutation_rows=rows)

    swapped_types_dir = write_perturbed_tables(
        "types", lambda row: {"type_local": HOME_TYPES[row["type_local"] == "Maison"]}
    )
    result = queries.impute_property_type(spark, swapped_types_dir).collect()
    assert_same_rows(
        [(*row[:2], row[-1]) for row in result], [(*row[:2], row[-1]) for row in types]
    )
    higher_prices_dir = write_perturbed_tables(
        "prices", lambda row: {"valeur_fonciere": row["valeur_fonciere"] * 1.01}
    )
    result = queries.estimate_home_values(spark, higher_prices_dir).collect()
    assert_same_rows(
        [(*row[:2], row[-1]) for row in result],
        [(*row[:2], row[-1]) for row in valuations],
    )


def test_price_drop_in_large_commune_does_not_skew_other_valuations(spark, tmp_path):
    def make_sales(commune, year, count, price=2e5):
        fields = {
            "code_commune": commune,
            "date_mutation": f"{year}-05-05",
            "valeur_fonciere": price,
        }
        return [
            raw_row(id_mutation=f"{commune} {year} {i}", **fields) for i in range(count)
        ]

    rows = [
        row
        for commune in range(100)
        for year in (2022, 2023, 2024)
        for row in make_sales(str(commune), year, 20)
    ]
    rows += make_sales("city", 2022, 2_000, price=6e5) + make_sales("city", 2023, 2_000)
    result = queries.estimate_home_values(
        spark, write_tables(tmp_path, mutation_rows=rows)
    ).collect()
    assert column(result, "estimate_eur") == pytest.approx(2e5, rel=0.05)


def test_models_train_on_single_sale(spark, tmp_path):
    holdout_row = raw_row(
        id_mutation="later",
        date_mutation="2024-05-05",
        code_departement="75",
        code_commune="75001",
    )
    data_dir = write_tables(tmp_path, mutation_rows=[raw_row(), holdout_row])
    assert queries.estimate_home_values(
        spark, data_dir
    ).first().estimate_eur == pytest.approx(200_000)
    assert (
        queries.impute_property_type(spark, data_dir).first().predicted_type == "Maison"
    )


def test_type_imputation_works_in_session_with_observed_metrics(spark, tmp_path):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    holdout_row = raw_row(id_mutation="later", date_mutation="2024-05-05")
    data_dir = write_tables(tmp_path, mutation_rows=[raw_row(), holdout_row])
    assert (
        queries.impute_property_type(session, data_dir).first().predicted_type
        == "Maison"
    )


def test_segments_have_low_inertia_and_are_numbered_by_price(spark, sample_dir):
    result = queries.commune_market_segments(spark, sample_dir).collect()
    expected = []
    for key, rows in group_by_key(
        run_reference_query("home_sales", sample_dir), "code_commune"
    ).items():
        if len(rows) >= 3:
            flat_share = np.mean(column(rows, "type_local") == "Appartement")
            expected.append(
                (
                    *key,
                    len(rows),
                    float(np.median(column(rows, "prix_m2"))),
                    float(flat_share),
                )
            )
    assert_same_rows([row[:4] for row in result], expected)

    points = np.array(
        [
            (math.log(row.median_eur_m2), row.flat_share, math.log(row.sales))
            for row in result
        ]
    )
    points, labels = (points - points.mean(axis=0)) / points.std(axis=0), column(
        result, "segment"
    ) - 1
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.55 * (points**2).sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize(
    "prices, segments", [([2], [1]), ([2, 2], [1, 1]), ([4, 2, 3, 2], [3, 1, 2, 1])]
)
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, prices, segments
):
    rows = [
        raw_row(
            id_mutation=f"{commune}-{i}",
            code_commune=str(commune),
            valeur_fonciere=price * 1e5,
        )
        for commune, price in enumerate(prices)
        for i in range(3)
    ]
    result_df = queries.commune_market_segments(
        spark, write_tables(tmp_path, mutation_rows=rows)
    )
    assert [row.segment for row in sorted(result_df.collect())] == segments


def test_segmentation_raises_when_not_converged(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("deedhouse.estimation.segments._MAX_ITERATIONS", 1)
    monkeypatch.setattr("deedhouse.estimation.segments._MAX_STARTS", 2)
    with pytest.raises(NotConvergedError):
        queries.commune_market_segments(spark, odd_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "larger_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = f"SELECT code_departement, year, month FROM ({load_sql_definition('sales')}) WHERE code_departement IS NOT NULL"
    counts = Counter(tuple(row.values()) for row in sql_records(statement, data_dir))
    expected = [
        (
            code,
            date(2024, month, 1),
            counts[code, 2024, month],
            counts[code, 2023, month],
        )
        for code in {code for code, year, _ in counts if year in range(2020, 2024)}
        for month in range(1, 13)
    ]
    result = queries.forecast_monthly_sales(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in result], expected)
    actual = column(result, "actual_sales")
    forecast = column(result, "forecast_sales")
    assert (forecast >= 0).all()
    assert (
        abs(forecast - actual).sum()
        < 0.9 * abs(column(result, "last_year_sales") - actual).sum()
    )


@pytest.mark.parametrize(
    "surge",
    [("'0'", "2023", "int(id % 12 + 1)"), ("string(id % 50)", "2023", "6")],
    ids=["in one departement", "in one month"],
)
def test_sales_surge_does_not_skew_other_forecasts(spark, surge):
    steady_df = spark.range(50 * 48 * 10).selectExpr(
        "string(id % 50) AS code_departement",
        "int(2020 + id DIV 50 % 4) AS year",
        "int(id DIV 200 % 12 + 1) AS month",
    )
    result = forecast_sales(
        steady_df.union(spark.range(12_000).selectExpr(*surge)), 2024
    ).collect()
    assert [
        row.forecast_sales for row in result if row.code_departement != "0"
    ] == pytest.approx([10] * 588, rel=0.1)


@pytest.mark.parametrize(
    "peaks",
    [[12] * 10, [12] + [None] * 9, range(1, 11)],
    ids=["shared", "in one", "all differ"],
)
def test_forecast_captures_seasonal_peaks_and_ignores_outliers(spark, peaks):
    rng = np.random.default_rng(1)
    rows = [
        (str(code), year, month)
        for code, peak_month in enumerate(peaks)
        for year in range(2020, 2025)
        for month in range(1, 13)
        for _ in range(rng.poisson(100 if month == peak_month else 20))
    ]
    rows += [("3", 2021, 6)] * 6_000
    result = forecast_sales(
        spark.createDataFrame(rows, "code_departement string, year int, month int"),
        2024,
    ).collect()
    actual = column(result, "actual_sales")
    assert (
        abs(column(result, "forecast_sales") - actual).sum()
        < abs(column(result, "last_year_sales") - actual).sum()
    )


def test_forecast_does_not_use_target_year_sales(spark, odd_dir):
    sales_df = read_sales(spark, odd_dir)
    history_df = sales_df.filter(col("year") < 2024)
    result_df, expected_df = (
        forecast_sales(df, 2024).drop("actual_sales") for df in (sales_df, history_df)
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


@pytest.mark.parametrize(
    "query",
    [
        queries.commune_adjusted_price_index,
        queries.repeat_sales_index,
        queries.estimate_home_values,
        queries.impute_property_type,
        queries.commune_market_segments,
        queries.forecast_monthly_sales,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
