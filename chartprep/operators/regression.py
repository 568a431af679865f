"""Least-squares fits, their uncertainty, and the binned scatter plot that goes with them."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.functions.names import quoted
from chartprep.functions.numbers import double_sql
from chartprep.presets import SEED
from chartprep.sources.tables import create_small_dataframe

# The normal quantile of a two-sided 95% band, and the percentiles that bound such a band.
_Z_95 = 1.96
_BAND_95 = {"band_low": 0.025, "band_high": 0.975}

# Predictors count as linearly dependent if their correlation matrix has an eigenvalue below this.
_DEPENDENCE_TOLERANCE = 1e-11


def compute_2d_histogram(
    points: DataFrame, x: str, y: str, x_width: int, y_width: int
) -> DataFrame:
    """The number of ``points`` in each occupied cell of a grid, named by its least ``x_from`` and ``y_from``."""
    x_from, y_from = (
        F.col(name) - F.pmod(name, width)
        for name, width in ((x, x_width), (y, y_width))
    )
    cells = points.dropna(subset=[x, y]).groupBy(
        x_from.alias("x_from"), y_from.alias("y_from")
    )
    return cells.agg(F.count("*").alias("points"))


def _select_complete_pairs(points: DataFrame, x: str, y: str) -> DataFrame:
    return points.selectExpr(f"{quoted(x)} AS x", f"{quoted(y)} AS y").dropna()


def fit_line(points: DataFrame, x: str, y: str) -> DataFrame:
    """One row with the least-squares line of ``y`` on ``x`` over complete pairs; null without two distinct ``x``."""
    return _select_complete_pairs(points, x, y).selectExpr(
        "count(*) AS n",
        "if(min(x) < max(x), regr_slope(y, x), NULL) AS slope",
        "if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept",
        "avg(x) AS mean_x",
        "regr_sxx(y, x) AS squares_x",
        "regr_syy(y, x) AS squares_y",
    )


def _compute_fitted_values(points: DataFrame, x: str, y: str) -> DataFrame:
    line = fit_line(points, x, y).select(F.struct("*")).scalar()
    per_x = (
        _select_complete_pairs(points, x, y)
        .groupBy("x")
        .agg(F.count("*").alias("points"))
    )
    with_line = per_x.withColumn("line", line).select("x", "points", "line.*")
    return with_line.withColumn("fitted", F.expr("intercept + slope * x"))


def fit_trend_with_confidence_band(points: DataFrame, x: str, y: str) -> DataFrame:
    """The line's ``fitted`` value at each distinct ``x`` and a 95% band for the mean; null with under three points.

    Reads ``points`` twice, so materialize them if they are costly to compute.
    """
    residual_variance = "greatest(squares_y - slope * slope * squares_x, 0D) / (n - 2)"
    margin = f"{_Z_95}D * sqrt({residual_variance} * (1 / n + pow(x - mean_x, 2) / squares_x))"
    results = {name: name for name in ("slope", "intercept", "fitted")}
    results |= {"band_low": f"fitted - {margin}", "band_high": f"fitted + {margin}"}
    return _compute_fitted_values(points, x, y).selectExpr(
        f"x AS {quoted(x)}",
        "points",
        *[
            f"if(n > 2 AND slope IS NOT NULL, {value}, NULL) AS {name}"
            for name, value in results.items()
        ],
    )


def _fit_bootstrap_lines(pairs: DataFrame, resamples: int, seed: int) -> DataFrame:
    """The ``slope`` and ``intercept`` of each Poisson bootstrap resample that has two distinct ``x``.

    A pair that occurs n times is drawn Poisson(n) times per resample, so the work follows the distinct pairs rather
    than the rows. Its draws are seeded by its own values, which makes them independent of partitioning. They are also
    stratified, one from each equal slice of the distribution in random order, which steadies the tails of the band.
    """
    names = ["resample", "n", "x", "y", "xx", "xy", "min_x", "max_x"]

    # These are nested so that they travel with the task, and executors need not have the library installed.
    def random_bits(streams: np.ndarray) -> np.ndarray:
        """A row of SplitMix64 numbers for each seed."""
        bits = (
            streams.view(np.uint64)[:, None]
            + np.arange(1, resamples + 2, dtype=np.uint64) * 0x9E3779B97F4A7C15
        )
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            bits = (bits ^ bits >> shift) * factor
        return bits

    def draw(copies: int, streams: np.ndarray) -> np.ndarray:
        reach = int(8 * math.sqrt(copies)) + 12
        values = np.arange(max(copies - reach, 0), copies + reach)
        log_mass = np.cumsum(np.log(copies / np.maximum(values, 1)))
        cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
        bits = random_bits(streams)
        slices = (bits[:, 1:].argsort() + (bits[:, :1] >> 32) / 2**32) / resamples
        return values[np.searchsorted(cumulative, slices * cumulative[-1])]

    def weighted_sums(batches):
        sums = np.zeros((5, resamples))
        min_x = np.full(resamples, np.inf)
        max_x = np.full(resamples, -np.inf)
        for rows in (
            batch[first : first + 1024]
            for batch in batches
            for first in range(0, len(batch), 1024)
        ):
            x, y, counts, streams = (column.to_numpy() for column in rows.columns)
            weights = np.empty((len(rows), resamples))
            for copies in np.unique(counts):
                weights[counts == copies] = draw(copies, streams[counts == copies])
            sums += np.array([np.ones_like(x), x, y, x * x, x * y]) @ weights
            min_x = np.minimum(
                min_x, np.where(weights > 0, x[:, None], np.inf).min(axis=0)
            )
            max_x = np.maximum(
                max_x, np.where(weights > 0, x[:, None], -np.inf).max(axis=0)
            )
        yield pa.record_batch(
            [np.arange(resamples, dtype=float), *sums, min_x, max_x], names=names
        )

    cells = pairs.groupBy("x", "y").count()
    seeded = cells.selectExpr(
        "double(x) AS x",
        "double(y) AS y",
        "count",
        f"xxhash64({int(seed)}L, x, y) AS stream",
    )
    return (
        seeded.mapInArrow(weighted_sums, ", ".join(f"{name} DOUBLE" for name in names))
        .groupBy("resample")
        .agg(
            *[F.sum(name).alias(name) for name in names[1:6]],
            F.expr("min(min_x) < max(max_x) AS has_line"),
        )
        .filter("has_line")
        .withColumn("slope", F.expr("try_divide(n * xy - x * y, n * xx - x * x)"))
        .selectExpr("slope", "(y - slope * x) / n AS intercept")
        .dropna()
    )


def _sorted_percentile(values: str, share: float) -> Column:
    at = f"{share}D * (size({values}) - 1)"
    below = f"get({values}, int(floor({at})))"
    above = f"get({values}, int(ceil({at})))"
    return F.expr(f"{below} + ({above} - {below}) * ({at} - floor({at}))")


def fit_trend_with_bootstrap_band(
    points: DataFrame, x: str, y: str, resamples: int = 1000, seed: int = SEED
) -> DataFrame:
    """The line's ``fitted`` value at each distinct ``x``, and the band that holds 95% of its resampled values."""
    lines = _fit_bootstrap_lines(
        _select_complete_pairs(points, x, y), resamples, seed
    ).agg(F.collect_list(F.struct("*")))
    return (
        _compute_fitted_values(points, x, y)
        .withColumn("lines", lines.scalar())
        .withColumn(
            "draws",
            F.expr(
                "sort_array(transform(lines, line -> line.intercept + line.slope * x))"
            ),
        )
        .select(
            F.col("x").alias(x),
            "fitted",
            *[
                _sorted_percentile("draws", share).alias(limit)
                for limit, share in _BAND_95.items()
            ],
        )
    )


def _solve_normal_equations(products: np.ndarray) -> np.ndarray | None:
    """Slopes from the centred cross products of the predictors and, last, the outcome; None if not unique."""
    scale = np.sqrt(np.diag(products)[:-1])
    correlation = products[:-1, :-1] / np.outer(scale, scale)
    if (
        not np.isfinite(correlation).all()
        or (np.linalg.eigvalsh(correlation) < _DEPENDENCE_TOLERANCE).any()
    ):
        return None
    return np.linalg.solve(correlation, products[:-1, -1] / scale) / scale


def fit_linear_model(
    df: DataFrame, outcome: str, predictors: Sequence[str]
) -> DataFrame:
    """The least-squares ``coefficient`` of the intercept and each predictor, over the rows where all are finite.

    A constant predictor is left out and gets null. If the others are linearly dependent, all get null. Runs two jobs,
    for the means and then for the cross products about them, and solves the small system that results.
    """
    terms = [*predictors, outcome]
    rows = df.selectExpr(
        *[f"double({quoted(name)}) AS v{i}" for i, name in enumerate(terms)]
    )
    rows = rows.filter(
        " AND ".join(f"abs({name}) < {double_sql(math.inf)}" for name in rows.columns)
    )
    used, means, varies = rows.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in rows.columns)})",
        f"array({', '.join(f'min({name}) < max({name})' for name in rows.columns)})",
    ).first()

    coefficients = dict.fromkeys(["intercept", *predictors])
    if used:
        kept = [i for i in range(len(predictors)) if varies[i]]
        centred = [f"(v{i} - {double_sql(means[i])})" for i in (*kept, len(predictors))]
        sums = rows.selectExpr(
            *[f"sum({a} * {b})" for a, b in combinations_with_replacement(centred, 2)]
        ).first()
        upper = np.zeros((len(centred), len(centred)))
        upper[np.triu_indices(len(centred))] = list(sums)
        slopes = _solve_normal_equations(upper + np.triu(upper, 1).T)
        if slopes is not None:
            coefficients["intercept"] = float(
                means[-1] - slopes @ [means[i] for i in kept]
            )
            coefficients |= {
                predictors[i]: float(slope)
                for i, slope in zip(kept, slopes, strict=True)
            }
    table = [(term, coefficient, used) for term, coefficient in coefficients.items()]
    return create_small_dataframe(
        df.sparkSession, table, "term STRING, coefficient DOUBLE, rows_used BIGINT"
    )
