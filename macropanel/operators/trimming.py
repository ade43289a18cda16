"""Outlier-robust control limits by iterative sigma clipping: drop outliers, recompute the limits and repeat."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from macropanel.sources.local import create_local_dataframe
from macropanel.sources.scratch import materialize

# Sums of squares lose precision if centred on a mean estimate that is off by more than this many standard deviations.
_MAX_ESTIMATE_ERROR = 100


@dataclass
class _TrimState:
    """Trimming state for one group. Removal is permanent, so a single interval defines the retained values."""

    low: float = -math.inf
    high: float = math.inf
    n: int = 0
    kept: int = 0
    trims: int = 0
    mean: float = 0.0
    sd: float | None = None
    converged: bool | None = None

    def advance(self, sums: Row, sigmas: float, max_trims: int) -> None:
        """Update the state from the retained values' sums centred on ``mean``, then stop or narrow the interval."""
        self.n, self.kept = self.n or sums.kept, sums.kept
        if sums.least == sums.greatest:
            self.mean, self.sd, self.converged = (
                sums.least,
                0.0 if sums.kept > 1 else None,
                True,
            )
            return
        previous_mean = self.mean
        error = sums.linear / sums.kept
        variance = (sums.square - sums.linear * error) / (sums.kept - 1)
        self.mean += error
        if self.mean != previous_mean and error**2 > _MAX_ESTIMATE_ERROR**2 * variance:
            return
        self.sd = math.sqrt(variance)
        low = self.mean - sigmas * self.sd
        high = self.mean + sigmas * self.sd
        within_limits = low <= sums.least and sums.greatest <= high
        if within_limits or self.trims == max_trims:
            self.converged = within_limits
        else:
            self.low, self.high, self.trims = (
                max(self.low, low),
                min(self.high, high),
                self.trims + 1,
            )


def _collect_retained_sums(
    counts: DataFrame, key: str, pending: Mapping[str, _TrimState]
) -> list[Row]:
    state_map = F.create_map(
        *(
            F.lit(item)
            for name, state in pending.items()
            for item in (name, [state.low, state.high, state.mean])
        )
    )
    retained_df = counts.withColumn("own", state_map[F.col(key)]).filter(
        "value BETWEEN own[0] AND own[1]"
    )
    aggs = [
        "sum(count) AS kept",
        "sum(count * (value - own[2])) AS linear",
        "sum(count * pow(value - own[2], 2)) AS square",
        "min(value) AS least",
        "max(value) AS greatest",
    ]
    return retained_df.groupBy(key).agg(*map(F.expr, aggs)).collect()


def compute_trimmed_limits(
    df: DataFrame, key: str, sigmas: float = 3, max_trims: int = 50
) -> DataFrame:
    """Compute the sigma-clipped mean, standard deviation and control limits for a small number of named groups.

    The input is scanned once and reduced to counts per distinct value. Each iteration then runs one small
    aggregation over all pending groups and collects one row per group.
    """
    counts = materialize(df.groupBy(key, "value").count())
    states = {row[key]: _TrimState() for row in counts.select(key).distinct().collect()}
    while pending := {
        name: state for name, state in states.items() if state.converged is None
    }:
        for sums in _collect_retained_sums(counts, key, pending):
            states[sums[key]].advance(sums, sigmas, max_trims)
    schema = f"{key} string, n bigint, kept bigint, trims int, mean double, sd double, converged boolean"
    result = create_local_dataframe(
        df.sparkSession,
        ({key: name, **vars(state)} for name, state in states.items()),
        schema,
    )
    half_width = F.col("sd") * sigmas
    return result.withColumns(
        {"lcl": F.col("mean") - half_width, "ucl": F.col("mean") + half_width}
    )
