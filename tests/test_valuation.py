"""Validate the price model and its reports against a NumPy least-squares fit on the full design matrix."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from lotwise.plans import review, sql_terms, valuation
from lotwise.sources.schemas import CENSUS_MEASURES
from lotwise.streaming.deliveries import stream_score_properties
from lotwise.valuation.features import LABEL, PRICE_FEATURES, Features
from tests.support import assert_same_rows, connect_duckdb, collect_rows

SMALL_FEATURES = Features(("size",), ("kind",))
SMALL_COLUMNS = f"size double, kind string, {LABEL} double"


def load_homes(connection) -> pd.DataFrame:
    homes = connection.sql(f"""
        SELECT h.*, c.* EXCLUDE (zip_code), ln(area) AS log_livable_area,
            year({sql_terms.parse_utc_timestamp("sale_date")})::DOUBLE AS sale_year,
            nullif(greatest({sql_terms.number("year_built")}, 0), 0) AS built, built * built AS built_squared
        FROM {sql_terms.HOMES} h LEFT JOIN census_zip c ON h.zip_code = c.zip_code::VARCHAR
        """).df()
    digests = [
        hashlib.md5(key.encode()).hexdigest()
        for key in homes["parcel_number"].fillna("")
    ]
    return homes.assign(held_out=[int(digest[:8], 16) % 100 < 20 for digest in digests])


def least_squares_predictions(
    training: pd.DataFrame, scoring: pd.DataFrame, features: Features = PRICE_FEATURES
) -> np.ndarray:
    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        columns = [np.ones(len(df))]
        for name in features.quantities:
            columns.append(
                ((df[name] - training[name].mean()) / training[name].std()).fillna(0)
            )
        for name in features.categories:
            columns += [
                df[name].fillna("<null>") == level
                for level in training[name].fillna("<null>").unique()
            ]
        return np.column_stack(columns).astype(float)

    return (
        build_design_matrix(scoring)
        @ np.linalg.lstsq(
            build_design_matrix(training), training["price"], rcond=1e-10
        )[0]
    )


def measures(prices: pd.Series, predicted: np.ndarray) -> tuple[float, float, float]:
    errors = prices.to_numpy() - np.asarray(predicted)
    return (
        float(1 - np.mean(errors**2) / np.var(prices)),
        float(np.mean(errors**2) ** 0.5),
        float(np.mean(abs(errors))),
    )


def align_by_objectid(result, records: pd.DataFrame) -> pd.DataFrame:
    return (
        result.toPandas()
        .drop_duplicates()
        .set_index("objectid", verify_integrity=True)
        .loc[records["objectid"]]
    )


@pytest.fixture(scope="module")
def homes(data_dir) -> pd.DataFrame:
    return load_homes(connect_duckdb(data_dir))


@pytest.fixture(scope="module")
def sales(homes) -> pd.DataFrame:
    return homes[homes["is_sale"]]


def test_training_matches_least_squares_and_scoring_reuses_model(
    spark, data_dir, warehouse, homes, sales
):
    training = sales[~sales["held_out"]]
    fitted = valuation.train_price_model(spark, data_dir, warehouse.root)
    scored = valuation.predict_current_assessments(spark, data_dir, warehouse.root)

    assert (fitted.count(), scored.count()) == (len(sales), len(homes))
    assert list(align_by_objectid(fitted, sales)["held_out"]) == list(sales["held_out"])
    expected = least_squares_predictions(training, training)
    np.testing.assert_allclose(
        align_by_objectid(fitted, training)["fitted_price"], expected, atol=0.01
    )
    assert list(align_by_objectid(scored, sales)["predicted_value"]) == list(
        align_by_objectid(fitted, sales)["fitted_price"]
    )
    assert np.isfinite(align_by_objectid(scored, homes)["predicted_value"]).all()
    assert scored.select("predicted_at").distinct().count() == 1
    assert warehouse.table(f"models/{valuation.PRICE_MODEL}").superseded() == []


def test_holdout_fraction_is_about_20_percent(spark, sample_dir):
    assert (
        0.15
        < valuation.split_training(spark, sample_dir).toPandas()["held_out"].mean()
        < 0.25
    )


def test_evaluation_reports_training_and_holdout_metrics(spark, data_dir, sales):
    training = sales[~sales["held_out"]]
    held_out = sales[sales["held_out"]]
    expected = [
        (
            name,
            len(split),
            *measures(split["price"], least_squares_predictions(training, split)),
        )
        for name, split in [("train", training), ("held_out", held_out)]
    ]
    assert_same_rows(
        valuation.evaluate_model(spark, data_dir), expected, tolerance=0.01
    )


def test_feature_set_metrics_match_least_squares(spark, data_dir, sales):
    feature_sets = {
        "full": PRICE_FEATURES,
        "no_zip": PRICE_FEATURES.without("zip_code"),
        "no_location": PRICE_FEATURES.without("zip_code", *CENSUS_MEASURES),
        "no_quality": PRICE_FEATURES.without("interior_condition", "quality_grade"),
        "with_sale_year": PRICE_FEATURES.with_quantities("sale_year"),
        "with_age": PRICE_FEATURES.with_quantities("built", "built_squared"),
    }
    expected = [
        (
            name,
            len(sales),
            *measures(
                sales["price"], least_squares_predictions(sales, sales, features)
            )[:2],
        )
        for name, features in feature_sets.items()
    ]
    assert_same_rows(
        valuation.compare_feature_sets(spark, data_dir), expected, tolerance=1e-7
    )


def test_prediction_intervals_have_90_percent_coverage(spark, data_dir, homes, sales):
    result = valuation.prediction_intervals(spark, data_dir)
    home_intervals = align_by_objectid(result, homes)
    sale_intervals = align_by_objectid(result, sales)
    prices = sales["price"].to_numpy()

    assert result.count() == homes["objectid"].nunique()
    assert home_intervals.eval("lower_value < predicted_value < upper_value").all()
    assert np.mean(
        (sale_intervals["lower_value"] <= prices)
        & (prices <= sale_intervals["upper_value"])
    ) == pytest.approx(0.9, abs=0.005)
    assert (
        sale_intervals.eval("upper_value - lower_value").mean()
        < 3.5 * measures(sales["price"], sale_intervals["predicted_value"])[1]
    )


def test_feature_effects_have_zero_mean_and_sum_to_prediction(
    spark, data_dir, homes, sales
):
    result = valuation.explain_predictions(spark, data_dir)
    home_effects = align_by_objectid(result, homes)
    sale_effects = align_by_objectid(result, sales)

    np.testing.assert_allclose(
        home_effects.drop(columns="predicted_value").sum(axis=1),
        home_effects["predicted_value"],
    )
    np.testing.assert_allclose(sale_effects["base_value"], sales["price"].mean())
    np.testing.assert_allclose(sale_effects.filter(like="_effect").mean(), 0, atol=1e-4)
    np.testing.assert_allclose(
        sale_effects["predicted_value"],
        least_squares_predictions(sales, sales),
        atol=0.01,
    )
    for effect, feature in [
        ("air_effect", "central_air"),
        ("location_effect", "zip_code"),
        ("area_effect", "area"),
    ]:
        assert (
            home_effects.groupby(homes[feature].to_numpy())[effect].nunique().max() == 1
        )


def test_model_terms_reproduce_predictions(spark, data_dir, sales):
    predictions = np.zeros(len(sales))
    for kind, feature, level, weight, mean in collect_rows(
        valuation.price_model_terms(spark, data_dir)
    ):
        if kind == "level":
            predictions += (
                weight
                * (
                    sales[feature].isna() if level is None else sales[feature] == level
                ).to_numpy()
            )
        else:
            predictions += weight * (
                (sales[feature] - mean).fillna(0).to_numpy()
                if kind == "quantity"
                else 1
            )
    np.testing.assert_allclose(
        predictions, least_squares_predictions(sales, sales), atol=0.01
    )


def test_errors_by_income_band(spark, data_dir, sales):
    sales_with_errors = sales.assign(
        error=abs(sales["price"] - least_squares_predictions(sales, sales))
    ).eval("share = error / price")
    expected = [
        (
            None if np.isnan(band) else int(band),
            len(group),
            *map(float, group[["price", "error", "share"]].mean()),
        )
        for band, group in sales_with_errors.groupby(
            sales["median_hh_incomee"] // 25_000 * 25_000, dropna=False
        )
    ]
    assert_same_rows(
        valuation.model_equity_by_income(spark, data_dir), expected, tolerance=1e-6
    )


def test_challenger_predictions_are_positive_and_holdout_mae_is_no_worse(
    spark, data_dir, homes, sales
):
    result = valuation.challenger_price_model(spark, data_dir)
    training = sales[~sales["held_out"]]
    held_out = sales[sales["held_out"]]
    linear_mae = measures(
        held_out["price"], least_squares_predictions(training, held_out)
    )[2]

    assert (align_by_objectid(result, homes)["predicted_value"] > 0).all()
    assert list(align_by_objectid(result, homes)["held_out"]) == list(
        homes["held_out"] & homes["is_sale"]
    )
    challenger_mae = measures(
        held_out["price"], align_by_objectid(result, held_out)["predicted_value"]
    )[2]
    assert round(challenger_mae, 2) <= round(linear_mae, 2)


def test_stream_scores_homes_with_model_trained_on_all_sales(spark, data_dir, sales):
    names = [
        "parcel_number",
        "category_code",
        "total_livable_area",
        "sale_price",
        "sale_date",
        "year_built",
    ]
    fields = ", ".join(
        f"{sql_terms.field(name)} AS {name}"
        for name in [*names, *PRICE_FEATURES.categories]
    )
    connection = connect_duckdb(data_dir)
    records_sql = f"SELECT file_id, record_no, {fields} FROM {sql_terms.VALID_RECORDS} WHERE dataset = 'properties'"
    connection.sql(f"CREATE OR REPLACE VIEW property_roll AS {records_sql}")
    delivered = load_homes(connection).set_index(["file_id", "record_no"])
    known_category_homes = delivered[
        np.all(
            [delivered[name].isin(sales[name]) for name in PRICE_FEATURES.categories],
            axis=0,
        )
    ]

    scored = (
        stream_score_properties(spark, data_dir)
        .toPandas()
        .set_index(["file_id", "record_no"])
    )
    assert sorted(scored.index) == sorted(delivered.index)
    expected = least_squares_predictions(sales, known_category_homes)
    np.testing.assert_allclose(
        scored.loc[known_category_homes.index, "predicted_value"], expected, atol=0.01
    )


def test_review_ranks_stored_predictions_and_downstream_jobs_can_read_them(
    spark, awkward_dir, warehouse
):
    result = review.review_current_assessments(spark, awkward_dir, warehouse.root)
    connection = connect_duckdb(awkward_dir)
    connection.register(
        "stored",
        warehouse.table(valuation.PREDICTIONS_TABLE)
        .read()
        .drop("predicted_at")
        .toArrow(),
    )
    expected = connection.sql(f"""
        SELECT *, delta / predicted_value * 100,
            if(delta IS NULL, NULL, row_number() OVER (PARTITION BY zip_code ORDER BY -abs(delta) NULLS LAST, objectid))
        FROM (
            SELECT DISTINCT objectid, s.property_id, zip_code, predicted_value, l.value,
                nullif(l.value, 0) - nullif(predicted_value, 0) AS delta
            FROM {sql_terms.HOMES} JOIN stored s USING (objectid) LEFT JOIN {sql_terms.LATEST_ASSESSMENTS} l USING (property_id)
        )
        """).fetchall()
    assert_same_rows(result, expected)

    gaps = review.review_gaps(
        spark, awkward_dir, predictions_from=warehouse.root
    ).dropna(subset="delta")
    expected_gaps = {(row[1], row[5]) for row in expected if row[7]}
    assert (
        expected_gaps
        and set(collect_rows(gaps.select("property_id", "delta"))) == expected_gaps
    )
