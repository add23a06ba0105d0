"""Build the province table from the sub-district gazetteer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.text import strip_whitespace
from airledger.operators.latest import keep_first, keep_last
from airledger.operators.numbering import add_row_number
from airledger.schemas import PROVINCES
from airledger.sinks.warehouse import Warehouse
from airledger.sources.gazetteer import parse_places
from airledger.workspace import checkpoint

_HAS_COORDINATES = "lat IS NOT NULL AND long IS NOT NULL"


def assign_province_ids(gazetteer: DataFrame, at_centroid: bool = False) -> DataFrame:
    """Deduplicate provinces by untrimmed name and assign IDs 1..N in order of appearance.

    Coordinates come from the first sub-district, or with ``at_centroid`` from the mean of those with coordinates.
    """
    subdistricts = parse_places(gazetteer)
    if at_centroid:
        centroid_aggs = [
            F.expr(f"avg({axis}) FILTER (WHERE {_HAS_COORDINATES})").alias(axis)
            for axis in ("lat", "long")
        ]
        provinces = subdistricts.groupBy("changwat_e").agg(
            F.min("row_order").alias("row_order"), *centroid_aggs
        )
    else:
        provinces = keep_first(subdistricts, ["changwat_e"], ["row_order"])
    trimmed = provinces.select(
        "row_order",
        strip_whitespace(F.col("changwat_e")).alias("province_name"),
        "lat",
        "long",
    )
    return add_row_number(trimmed, ["row_order"], "province_id").select(
        *PROVINCES.columns
    )


def deduplicate_provinces_by_position(provinces: DataFrame) -> DataFrame:
    """Drop provinces with null coordinates and keep the highest ID for each coordinate key."""
    return keep_last(provinces.filter(_HAS_COORDINATES), PROVINCES.key, ["province_id"])


def load_provinces(
    warehouse: Warehouse, gazetteer: DataFrame, at_centroid: bool = False
) -> DataFrame:
    """Upsert a gazetteer's provinces and reject those without coordinates. Return all of them, including rejects."""
    provinces = checkpoint(assign_province_ids(gazetteer, at_centroid))
    warehouse.table(PROVINCES).upsert(deduplicate_provinces_by_position(provinces))
    warehouse.rejects.add(
        "provinces",
        provinces.filter(f"NOT ({_HAS_COORDINATES})").withColumn(
            "reason", F.lit("no position")
        ),
    )
    return provinces


def merge_gazetteer_edition(warehouse: Warehouse, gazetteer: DataFrame) -> DataFrame:
    """Upsert a gazetteer's provinces and return the merged table with each row's ``action``.

    The table is keyed by coordinates and IDs follow file order, so a new edition can renumber a province
    (``previous_id``) or leave two provinces with the same ID (``id_shared``).
    """
    table = warehouse.table(PROVINCES)
    merged = table.upsert_with_audit(
        deduplicate_provinces_by_position(assign_province_ids(gazetteer))
    )
    shared_id_flags = (
        table.read().groupBy("province_id").agg((F.count("*") > 1).alias("id_shared"))
    )
    previous_id = F.col("previous.province_id").alias("previous_id")
    return merged.join(shared_id_flags, "province_id").select(
        "lat",
        "long",
        "province_id",
        "province_name",
        previous_id,
        "action",
        "id_shared",
    )
