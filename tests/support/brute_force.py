"""Brute-force reference implementations for verifying the library's results."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd

from airledger.schemas import POLLUTANTS


def load_clean_readings(data_dir: str) -> pd.DataFrame:
    """Load the stored readings, replace invalid concentrations with NaN, and add year and month columns."""
    readings = pd.read_parquet(f"{data_dir}/air_pollution.parquet")
    values = readings[list(POLLUTANTS)]
    readings[list(POLLUTANTS)] = values.where(np.isfinite(values) & (values >= 0))
    return readings.assign(
        year=readings.date_time.dt.year, month=readings.date_time.dt.month
    )


def great_circle_km(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    """Compute the great-circle distance in km between two (lat, long) points in degrees, using chord length."""
    unit_vectors = [
        (math.cos(lat) * math.cos(long), math.cos(lat) * math.sin(long), math.sin(lat))
        for lat, long in np.radians([point_a, point_b])
    ]
    return 2 * 6371 * math.asin(min(1.0, math.dist(*unit_vectors) / 2))


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def min_total_distance(points: np.ndarray) -> float:
    """Return the total distance from the points to their geometric median, using nested ternary search."""

    def minimize(objective: Callable[[float], float], values: np.ndarray) -> float:
        low, high = values.min(), values.max()
        for _ in range(55):
            left = low + 0.45 * (high - low)
            right = high - 0.45 * (high - low)
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    lats, longs = points.T
    return minimize(
        lambda lat: minimize(
            lambda long: np.hypot(lats - lat, longs - long).sum(), longs
        ),
        lats,
    )
