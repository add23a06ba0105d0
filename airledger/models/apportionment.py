"""Source apportionment of each province's pollution by non-negative matrix factorisation.

A province-month's mean concentrations are modelled as a non-negative combination of a few source profiles.
Fitting uses alternating least squares: tasks estimate each row's source strengths for the current profiles, and
their moment sums are used to update the profiles. Only those sums and the profiles pass between executors and driver.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import year_and_month
from airledger.operators.matrix_sums import sum_over_batches
from airledger.operators.series import compute_pollutant_means
from airledger.schemas import CONCENTRATIONS, POLLUTANTS, PROVINCE_MONTH, to_ddl
from airledger.workspace import materialize, register_module_by_value

register_module_by_value(__name__)

# Typical marker pollutants of each source, used to initialise the fit and label the sources.
SOURCE_MARKERS = {
    "traffic": ("no", "no2", "co"),
    "burning": ("pm2_5", "pm10", "co", "nh3"),
    "industry": ("so2",),
    "photochemical": ("o3",),
}

# Convergence tolerance: stop once an iteration explains at most this additional fraction of the total sum of
# squares, which is guaranteed to happen.
_MIN_IMPROVEMENT = 1e-3
_SHARES_SCHEMA = f"province_id bigint, year int, month int, source string, share double, {to_ddl(CONCENTRATIONS)}"


def learn_source_profiles(levels: DataFrame) -> np.ndarray:
    """Fit one profile per source, summing to 1 over pollutants. ``levels`` must share a scale; nulls are skipped."""
    is_marker = [np.isin(POLLUTANTS, markers) for markers in SOURCE_MARKERS.values()]
    profiles = np.where(is_marker, 1.0, 0.05)
    matrix_size = len(profiles) + 1
    residual_ss = np.inf
    while True:
        moments = sum_over_batches(
            levels,
            partial(_moment_sums, profiles),
            (len(POLLUTANTS), matrix_size, matrix_size),
        )
        gram = moments[:, :-1, :-1]
        target = moments[:, :-1, -1]
        total_ss = moments[:, -1, -1].sum()
        loadings = _solve_nnls(gram, target)
        norms = loadings.sum(axis=0)[:, None]
        profiles = np.divide(
            loadings.T,
            norms,
            out=profiles / profiles.sum(axis=1, keepdims=True),
            where=norms > 0,
        )

        explained_ss = 2 * (loadings * target).sum() - np.einsum(
            "pi,pij,pj->", loadings, gram, loadings
        )
        previous_residual_ss = residual_ss
        residual_ss = total_ss - explained_ss
        if not np.isfinite(residual_ss):
            raise ArithmeticError("The source profiles did not settle")
        if previous_residual_ss - residual_ss <= _MIN_IMPROVEMENT * total_ss:
            return profiles


def apportion_pollution_sources(readings: DataFrame) -> DataFrame:
    """Return each source's pollution ``share`` and attributed concentrations per province and month.

    Shares sum to 1 within a province-month. Each pollutant is normalised by its overall mean, so that
    carbon monoxide does not dominate purely because of its scale.
    """
    monthly = compute_pollutant_means(readings, *year_and_month())
    means = materialize(monthly.na.drop("all", subset=list(POLLUTANTS)))
    scales = [mean or 1.0 for mean in means.agg(*map(F.avg, POLLUTANTS)).first()]
    levels = means.withColumns(
        {
            name: F.col(name) / scale
            for name, scale in zip(POLLUTANTS, scales, strict=True)
        }
    )
    profiles = learn_source_profiles(levels.select(*POLLUTANTS))
    return levels.mapInPandas(
        partial(_compute_source_shares, profiles, np.array(scales)), _SHARES_SCHEMA
    )


def _solve_nnls(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve a batch of small non-negative least-squares problems exactly, given their normal equations.

    There are few unknowns, so every subset of free variables is tried and the best feasible solution is kept.
    """
    solutions = np.zeros_like(target)
    best_explained_ss = np.zeros(len(target))
    ridge = (
        1e-12
        * (1 + np.trace(gram, axis1=1, axis2=2))[:, None, None]
        * np.eye(target.shape[1])
    )
    for free_mask in product((0, 1), repeat=target.shape[1]):
        candidate = np.linalg.solve(
            gram * np.outer(free_mask, free_mask) + ridge,
            (target * free_mask)[:, :, None],
        )[:, :, 0]
        explained_ss = (candidate * target).sum(axis=1)
        is_better = (candidate >= 0).all(axis=1) & (explained_ss > best_explained_ss)
        solutions[is_better], best_explained_ss[is_better] = (
            candidate[is_better],
            explained_ss[is_better],
        )
    return solutions


def _estimate_source_strengths(profiles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Estimate source strengths per row. A small ridge penalty keeps a source near zero if its markers are missing."""
    gram = np.einsum(
        "np,ip,jp->nij", ~np.isnan(levels), profiles, profiles, optimize=True
    )
    return _solve_nnls(
        gram + 1e-3 * np.eye(len(profiles)), np.nan_to_num(levels) @ profiles.T
    )


def _moment_sums(profiles: np.ndarray, batch: pd.DataFrame) -> np.ndarray:
    """For each pollutant, sum the cross-products of the source strengths and its level over non-null rows."""
    levels = batch[list(POLLUTANTS)].to_numpy()
    strengths = _estimate_source_strengths(profiles, levels)
    augmented_matrices = [
        np.column_stack([strengths, level])[~np.isnan(level)] for level in levels.T
    ]
    return np.stack([matrix.T @ matrix for matrix in augmented_matrices])


def _compute_source_shares(
    profiles: np.ndarray, scales: np.ndarray, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        strengths = _estimate_source_strengths(
            profiles, batch[list(POLLUTANTS)].to_numpy()
        )
        totals = strengths.sum(axis=1)
        for source, profile, strength in zip(
            SOURCE_MARKERS, profiles, strengths.T, strict=True
        ):
            concentrations = dict(
                zip(POLLUTANTS, np.outer(profile * scales, strength), strict=True)
            )
            share = strength / np.where(totals > 0, totals, np.nan)
            yield batch[list(PROVINCE_MONTH)].assign(
                source=source, share=share, **concentrations
            )
