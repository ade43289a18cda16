import math

import numpy as np
import pytest

from macropanel.operators import clustering, regression
from macropanel.plans import learning
from macropanel.plans.learning import (
    RIDGE_FEATURES,
    RIDGE_LABEL,
    SCALED_PROFILE_COLUMNS,
)
from macropanel.queries import analytics, analytics_sql
from tests import brute_force
from tests.helpers import assert_rows_equal, column, make_df, run_sql, to_tuples

EXAMPLES_SCHEMA = (
    "country string, year int, inflation double, unemployment_rate double,"
    " economic_health_score double, gdp_per_capita double"
)


def load_country_profiles(input_dir):
    """Return countries and their standardized features, sorted by ascending average GDP per capita."""
    table = run_sql(
        f"FROM ({analytics_sql.STANDARDIZED_FEATURES}) ORDER BY avg_gdp_per_capita, country",
        input_dir,
    )
    return table["country"].to_pylist(), np.array(
        to_tuples(table.select(SCALED_PROFILE_COLUMNS))
    )


def run_reference_kmeans(points):
    return brute_force.lloyd_kmeans(
        points, points[[len(points) * sixths // 6 for sixths in (1, 3, 5)]]
    )


def has_expected_split_ratio(subsets):
    return (
        abs(list(subsets).count("test") - 0.2 * len(subsets))
        <= 2 * math.sqrt(len(subsets)) + 1
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_fixed_init_kmeans_matches_reference_lloyd(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    countries, points = load_country_profiles(input_dir)
    clusters, distances, iterations = run_reference_kmeans(points)
    expected = [
        (*row, iterations)
        for row in zip(countries, clusters.tolist(), distances.tolist())
    ]
    assert_rows_equal(analytics.clusters_fixed_start(spark, input_dir), expected, 1e-9)


def test_kmeans_breaks_ties_by_lowest_index_and_keeps_empty_cluster_centroid(spark):
    points_df = make_df(spark, zip([0, 0, 10]), "x double")
    actual = clustering.kmeans_from_centres(points_df, ["x"], [[0.0], [0.0], [10.0]])
    assert_rows_equal(actual, [(0.0, 0, 0.0, 2), (0.0, 0, 0.0, 2), (10.0, 2, 0.0, 2)])


def test_kmeans_converges_with_low_inertia_and_diagnostics_match(spark, larger_dir):
    countries, points = load_country_profiles(larger_dir)
    assignments = dict(
        to_tuples(
            analytics.country_clusters(spark, larger_dir).select("country", "cluster")
        )
    )
    clusters = np.array([assignments[country] for country in countries])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(3)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert distances.min(axis=1).sum() <= 1.6 * run_reference_kmeans(points)[1].sum()

    silhouette = brute_force.silhouette(points, clusters)
    expected = [
        (
            cluster,
            int((clusters == cluster).sum()),
            len(points),
            *centroids[cluster].round(2).tolist(),
            silhouette,
        )
        for cluster in range(3)
    ]
    assert_rows_equal(analytics.cluster_diagnostics(spark, larger_dir), expected, 1e-6)


def test_clusters_do_not_depend_on_partitioning(spark):
    points_df = spark.range(300).selectExpr(
        "id", "hash(id) / 1e9 AS x", "hash(id, 1) / 1e9 AS y"
    )
    first, second = (
        clustering.kmeans(df, "id", ["x", "y"], 3, seed=1)
        for df in (points_df, points_df.repartition(5))
    )
    assert_rows_equal(first, to_tuples(second))


@pytest.mark.parametrize(
    ("figures", "used"), [([], 0), ([4, 4, 4], 1), ([0] * 50 + [0.001, 900], 3)]
)
def test_cluster_count_is_capped_by_distinct_points(spark, figures, used):
    clustered_df = clustering.kmeans(
        make_df(spark, enumerate(figures), "id int, x double"), "id", ["x"], 3, seed=42
    )
    assert set(column(clustered_df, "cluster")) == set(range(used))
    assert (clustering.silhouette(clustered_df, ["x"]) is None) == (used < 2)


def test_split_preserves_rows_and_is_unbiased(spark, larger_dir):
    split_df = analytics.train_test_split(spark, larger_dir)
    expected = f"""SELECT country, {", ".join(RIDGE_FEATURES)}, {RIDGE_LABEL} FROM ({analytics_sql.ENRICHED_PANEL})
                   WHERE inflation + unemployment_rate + gdp_per_capita IS NOT NULL"""
    assert_rows_equal(split_df.drop("subset"), to_tuples(run_sql(expected, larger_dir)))
    split_pdf = split_df.toPandas()
    assert has_expected_split_ratio(split_pdf.subset)
    assert has_expected_split_ratio(
        split_pdf.nlargest(len(split_pdf) // 2, RIDGE_LABEL).subset
    )
    assert all(
        has_expected_split_ratio(year_pdf.subset)
        for _, year_pdf in split_pdf.groupby("year")
    )


def test_split_samples_duplicates_independently_regardless_of_partitioning(
    spark, as_if_huge
):
    first, second = (
        regression.train_test_split(
            df.selectExpr("IF(id % 3 = 0, NULL, id) AS x"), 0.2, seed=42
        )
        for df in (spark.range(6000), as_if_huge.range(6000).repartition(5))
    )
    assert_rows_equal(first, to_tuples(second))
    assert has_expected_split_ratio(column(first.where("x IS NULL"), "subset"))


def test_ridge_matches_closed_form_solution(spark, odd_dir):
    split_pdf = analytics.train_test_split(spark, odd_dir).toPandas()
    train = split_pdf[split_pdf.subset == "train"]
    test = split_pdf[split_pdf.subset == "test"]
    features = list(RIDGE_FEATURES)

    def standardize(pdf):
        return (
            (pdf[features] - train[features].mean()) / train[features].std()
        ).to_numpy()

    x, y = standardize(train), train[RIDGE_LABEL]
    coefs = np.linalg.solve(
        x.T @ x / len(x) + 0.1 / y.std(ddof=0) * np.eye(4),
        x.T @ (y - y.mean()) / len(x),
    )

    predictions = analytics.ridge_predictions(spark, odd_dir).toPandas()
    errors = predictions[learning.PREDICTION_COLUMN] - predictions[RIDGE_LABEL]
    assert sorted(predictions[RIDGE_LABEL]) == sorted(test[RIDGE_LABEL])
    assert list(predictions[learning.PREDICTION_COLUMN]) == pytest.approx(
        list(y.mean() + standardize(predictions) @ coefs)
    )
    assert list(predictions.abs_error) == pytest.approx(
        sorted(errors.abs(), reverse=True), abs=0.0051
    )

    summary = analytics.ridge_model_summary(spark, odd_dir).first()
    mse = (errors**2).mean()
    assert summary[:3] == (len(split_pdf), len(train), len(test))
    assert summary[3:8] == pytest.approx((y.mean(), *coefs))
    assert (summary.rmse, summary.mae) == pytest.approx(
        (math.sqrt(mse), errors.abs().mean()), abs=0.0051
    )
    assert summary.r_squared == pytest.approx(
        1 - mse / test[RIDGE_LABEL].var(ddof=0), abs=0.000051
    )


def test_constant_feature_has_zero_coefficient(spark):
    df = make_df(
        spark,
        [("a", 2000 + i, 0.1, i % 5, i % 7, 10 * i) for i in range(60)],
        EXAMPLES_SCHEMA,
    )
    summary = learning.WealthModel.train(df).summary().first()
    assert summary.coef_inflation == 0
    assert summary.r_squared == pytest.approx(1, abs=1e-3)


def test_model_is_not_fitted_when_label_is_constant(spark):
    model = learning.WealthModel.train(
        make_df(
            spark, [("a", 2000 + i, 1, 2, 3, 500) for i in range(20)], EXAMPLES_SCHEMA
        )
    )
    summary = model.summary().first()
    assert model.predictions().isEmpty()
    assert (summary.total_rows, set(summary[3:])) == (20, {None})
