"""Machine learning on the analytics layer: country clustering, GDP per capita regression and feature correlations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.config import SEED
from macropanel.operators import clustering, regression
from macropanel.operators.correlation import pearson
from macropanel.operators.groups import ALL_ROWS, sort_rows
from macropanel.operators.outliers import with_zscores
from macropanel.operators.ranking import top_k
from macropanel.operators.regression import TEST, TRAIN
from macropanel.operators.reshape import filter_complete_cases
from macropanel.plans.analytics import GROWTH, profile_mean_aggs
from macropanel.plans.marts import SCORE
from macropanel.sources.scratch import materialize

CLUSTER_FEATURES = ("gdp_per_capita", "inflation", "unemployment", "health_score")
PROFILE_COLUMNS = tuple(f"avg_{feature}" for feature in CLUSTER_FEATURES)
SCALED_PROFILE_COLUMNS = tuple(f"z_{feature}" for feature in CLUSTER_FEATURES)
NUM_CLUSTERS = 3

# Target leakage: the score is partly derived from the label, so these defaults overstate model performance.
# Exclude the score for an unbiased evaluation.
RIDGE_FEATURES = ("year", "inflation", "unemployment_rate", SCORE)
RIDGE_LABEL = "gdp_per_capita"
RIDGE_PENALTY = 0.1
PREDICTION_COLUMN = f"predicted_{RIDGE_LABEL}"
TEST_FRACTION = 0.2

SCORE_PREDICTORS = ("gdp_per_capita", "inflation", "unemployment_rate", GROWTH)


def standardized_features(df: DataFrame) -> DataFrame:
    """Compute per-country feature means and their z-scores, dropping countries with an incomplete profile."""
    profiles = materialize(
        filter_complete_cases(
            df.groupBy("country", "is_latam").agg(*profile_mean_aggs()), PROFILE_COLUMNS
        )
    )
    scaled = with_zscores(
        profiles, ALL_ROWS, dict(zip(SCALED_PROFILE_COLUMNS, PROFILE_COLUMNS))
    )
    return scaled.fillna(0.0, subset=list(SCALED_PROFILE_COLUMNS))


def cluster_countries(
    features: DataFrame, k: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Add a k-means ``cluster`` to the standardized features, numbered by ascending GDP per capita."""
    return clustering.kmeans(
        materialize(features), "country", SCALED_PROFILE_COLUMNS, k, seed
    )


def cluster_members(clustered: DataFrame) -> DataFrame:
    """Return each country's cluster assignment and unscaled features."""
    return clustered.select("country", "is_latam", "cluster", *PROFILE_COLUMNS)


def cluster_silhouette(clustered: DataFrame) -> float | None:
    """Compute the silhouette score, which measures cluster separation from -1 to 1."""
    return clustering.silhouette(clustered, SCALED_PROFILE_COLUMNS)


def cluster_diagnostics(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and standardized centroid, with the overall silhouette score."""
    centroid_aggs = {
        f"centre_{feature}": F.round(F.avg(f"z_{feature}"), 2)
        for feature in CLUSTER_FEATURES
    }
    clusters = clustered.groupBy("cluster").agg(
        F.count("*").alias("members"),
        *(expr.alias(name) for name, expr in centroid_aggs.items()),
    )
    silhouette = F.lit(cluster_silhouette(clustered)).cast("double").alias("silhouette")
    cluster_stats = ALL_ROWS.with_totals(clusters, total_members=F.sum("members"))
    return cluster_stats.select(
        "cluster", "members", "total_members", *centroid_aggs, silhouette
    )


def cluster_with_fixed_init(features: DataFrame, k: int = NUM_CLUSTERS) -> DataFrame:
    """Run k-means initialized from countries with low, middle and high GDP per capita, for reproducible clusters."""
    points = materialize(features)
    order_by = ["avg_gdp_per_capita", F.asc_nulls_last("country")]
    initial_centroids = clustering.select_initial_centres(
        points, SCALED_PROFILE_COLUMNS, order_by, k
    )
    clustered = clustering.kmeans_from_centres(
        points,
        SCALED_PROFILE_COLUMNS,
        initial_centroids or [[0.0] * len(SCALED_PROFILE_COLUMNS)],
    )
    return clustered.select(
        "country", "cluster", "squared_distance", F.col("iterations").alias("rounds")
    )


def assign_train_test_subsets(
    scored: DataFrame, features: Sequence[str] = RIDGE_FEATURES, seed: int = SEED
) -> DataFrame:
    """Drop rows with a missing feature or label and assign the rest to 'train' or 'test'."""
    columns = [*features, RIDGE_LABEL]
    examples = filter_complete_cases(scored, columns).select(
        *dict.fromkeys(["country", "year", *columns])
    )
    return regression.train_test_split(examples, TEST_FRACTION, seed)


@dataclass(frozen=True)
class WealthModel:
    """A ridge regression model for GDP per capita and its train/test split. ``fitted`` may be None."""

    examples: DataFrame
    features: Sequence[str]
    fitted: regression.RidgeModel | None

    @classmethod
    def train(
        cls,
        scored: DataFrame,
        features: Sequence[str] = RIDGE_FEATURES,
        seed: int = SEED,
    ) -> "WealthModel":
        """Split the data, then fit the feature scaling and the model on the training set only."""
        examples = materialize(assign_train_test_subsets(scored, features, seed))
        train_df = examples.filter(F.col("subset") == TRAIN)
        return cls(
            examples,
            features,
            regression.fit_ridge(train_df, features, RIDGE_LABEL, RIDGE_PENALTY),
        )

    def _held_out(self) -> DataFrame:
        test_df = self.examples.filter(F.col("subset") == TEST).drop("subset")
        if self.fitted is None:
            return test_df.withColumn(
                PREDICTION_COLUMN, F.lit(None).cast("double")
            ).filter("false")
        return test_df.withColumn(PREDICTION_COLUMN, self.fitted.prediction())

    def predictions(self) -> DataFrame:
        """Return test set predictions with their absolute errors, largest error first."""
        abs_error = F.round(F.abs(F.col(PREDICTION_COLUMN) - F.col(RIDGE_LABEL)), 2)
        return sort_rows(
            self._held_out().withColumn("abs_error", abs_error), [F.desc("abs_error")]
        )

    def summary(self) -> DataFrame:
        """Return one row with the split sizes, intercept, coefficients and test set metrics."""
        fitted_terms = self.fitted.terms() if self.fitted else {}
        term_names = ["intercept", *(f"coef_{feature}" for feature in self.features)]
        split_sizes = self.examples.agg(
            F.count("*").alias("total_rows"),
            *(
                F.count_if(F.col("subset") == subset).alias(f"{subset}_rows")
                for subset in (TRAIN, TEST)
            ),
        )
        with_terms = split_sizes.withColumns(
            {name: F.lit(fitted_terms.get(name)).cast("double") for name in term_names}
        )
        return ALL_ROWS.attach(
            with_terms,
            regression.regression_metrics(
                self._held_out(), RIDGE_LABEL, PREDICTION_COLUMN
            ),
        )


def feature_importance(
    enriched: DataFrame, features: Sequence[str] = SCORE_PREDICTORS, target: str = SCORE
) -> DataFrame:
    """Rank features by absolute Pearson correlation with the target, using complete cases only."""
    correlation_structs = [
        F.struct(
            F.lit(name).alias("indicator"),
            F.round(pearson(name, target), 4).alias("pearson_correlation"),
        )
        for name in features
    ]
    aggregated = filter_complete_cases(enriched, [*features, target]).agg(
        F.array(*correlation_structs).alias("lines")
    )
    correlations = aggregated.select(F.inline("lines")).withColumn(
        "abs_correlation", F.abs("pearson_correlation")
    )
    return top_k(
        correlations, [F.desc_nulls_last("abs_correlation"), "indicator"], len(features)
    )
