"""Checks on the gazetteer's coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.geo import distance_km
from airledger.operators.geometric_median import geometric_medians
from airledger.sources.gazetteer import get_places_with_coordinates
from airledger.workspace import materialize

# No correctly located sub-district is this far from the centre of its province.
OUTLIER_DISTANCE_KM = 200.0


def find_outlier_subdistricts(
    gazetteer: DataFrame, max_distance_km: float = OUTLIER_DISTANCE_KM
) -> DataFrame:
    """Find sub-districts far from their province's geometric median and flag likely latitude/longitude swaps.

    A province uses the coordinates of its first row, so one outlier can give all its requests the wrong location.
    """
    subdistricts = get_places_with_coordinates(gazetteer)
    province_medians = materialize(
        geometric_medians(subdistricts, "province_name").selectExpr(
            "province_name", "lat AS mid_lat", "long AS mid_long"
        )
    )
    return (
        subdistricts.join(province_medians, "province_name")
        .select(
            "row_order",
            "province_name",
            "tambon_e",
            "lat",
            "long",
            distance_km("lat", "long", "mid_lat", "mid_long").alias("distance_km"),
            (
                distance_km("long", "lat", "mid_lat", "mid_long") <= max_distance_km
            ).alias("looks_swapped"),
        )
        .filter(F.col("distance_km") > max_distance_km)
    )
