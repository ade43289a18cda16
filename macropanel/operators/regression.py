"""Ridge regression with a held-out test set."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.draws import uniform_draw
from macropanel.operators.groups import POSITION
from macropanel.operators.skew import apply_per_group

TRAIN, TEST = "train", "test"


def train_test_split(df: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Add a train/test ``subset`` column based on row content, independent of input order and partitioning.

    Duplicate rows are numbered first and assigned independently. Otherwise all copies of a heavily duplicated
    row would land in the same subset and skew the split ratio.
    """
    numbered = apply_per_group(
        df, df.columns, lambda part, groups: groups.numbered(part, df.columns[:1])
    )
    is_test = uniform_draw(seed, *df.columns, POSITION) < test_fraction
    return numbered.select(
        *df.columns, F.when(is_test, TEST).otherwise(TRAIN).alias("subset")
    )


@dataclass(frozen=True)
class RidgeModel:
    """A linear model on ``features`` that are centred by ``means`` and divided by ``scales``."""

    features: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]
    coefficients: Sequence[float]
    intercept: float

    def prediction(self) -> Column:
        """Return an expression that predicts the label from the feature columns."""
        terms = zip(self.features, self.means, self.scales, self.coefficients)
        return sum(
            ((F.col(name) - mean) / scale * coef for name, mean, scale, coef in terms),
            F.lit(self.intercept),
        )

    def terms(self) -> dict[str, float]:
        """Return the ``intercept`` and a ``coef_<feature>`` entry for each standardised feature."""
        coefs = {
            f"coef_{name}": coef for name, coef in zip(self.features, self.coefficients)
        }
        return {"intercept": self.intercept, **coefs}


def fit_ridge(
    train_df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> RidgeModel | None:
    """Fit a ridge model by minimising ``MSE + penalty / stddev(label) * sum(coefficients ** 2)``.

    The feature scaling and the solution are derived from means and covariances computed in a single pass.
    Constant features get a coefficient of 0. Returns None if there are fewer than two distinct labels.
    """
    columns = [*features, label]
    moments = train_df.agg(
        F.count("*").alias("rows"),
        F.array(*(F.min(name) < F.max(name) for name in columns)).alias("varies"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(
            *(
                F.array(*(F.covar_pop(*sorted((a, b))) for b in columns))
                for a in columns
            )
        ).alias("covariances"),
    ).first()
    if not moments.varies[-1]:
        return None
    covariances = np.array(moments.covariances) * np.outer(
        moments.varies, moments.varies
    )
    *feature_stds, label_std = np.sqrt(covariances.diagonal())
    scales = np.where(
        moments.varies[:-1],
        np.array(feature_stds) * np.sqrt(moments.rows / (moments.rows - 1)),
        1.0,
    )
    normal_matrix = covariances[:-1, :-1] / np.outer(
        scales, scales
    ) + penalty / label_std * np.eye(len(features))
    coefs = np.where(
        moments.varies[:-1],
        np.linalg.lstsq(normal_matrix, covariances[:-1, -1] / scales)[0],
        0.0,
    )
    return RidgeModel(
        features, moments.means[:-1], scales.tolist(), coefs.tolist(), moments.means[-1]
    )


def regression_metrics(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with ``rmse``, ``mae`` and ``r_squared``. ``r_squared`` is null for constant labels."""
    error = F.col(prediction_col) - F.col(label_col)
    mse = F.avg(error * error)
    return predictions.agg(
        F.round(F.sqrt(mse), 2).alias("rmse"),
        F.round(F.avg(F.abs(error)), 2).alias("mae"),
        F.when(
            F.min(label_col) < F.max(label_col),
            F.round(1 - mse / F.var_pop(label_col), 4),
        ).alias("r_squared"),
    )
