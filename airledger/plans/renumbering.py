"""Migrate the warehouse to a gazetteer edition with different province IDs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.plans.provinces import (
    assign_province_ids,
    deduplicate_provinces_by_position,
)
from airledger.schemas import POPULATION, PROVINCES, READINGS, TableSpec
from airledger.sinks.keyed_table import KeyedTable
from airledger.sinks.run_log import logged_run
from airledger.sinks.warehouse import Warehouse
from airledger.workspace import materialize

ID_CHANGES = TableSpec(
    name="province_id_changes",
    columns={
        "run_id": "bigint",
        "old_id": "bigint",
        "new_id": "bigint",
        "matched_by": "string",
    },
    key=("run_id", "old_id"),
)
JOB_NAME = "renumber"
# Reject reasons.
NO_NEW_ID = "no new id"
KEY_TAKEN = "key taken by a lower old id"


def match_provinces(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Map each existing ``province_id`` to a ``new_id``, with ``matched_by`` and a ``merges`` flag for shared new IDs.

    Match on exact coordinates, falling back to the lowest new ID with the exact name. Drop unmatched provinces.
    """
    ids_by_position = incoming.select(
        "lat", "long", F.col("province_id").alias("place_id")
    )
    ids_by_name = incoming.groupBy("province_name").agg(
        F.min("province_id").alias("name_id")
    )
    return (
        existing.join(ids_by_position, ["lat", "long"], "left")
        .join(ids_by_name, "province_name", "left")
        .select(
            "province_id",
            F.coalesce("place_id", "name_id").alias("new_id"),
            F.when(F.isnull("place_id"), "name").otherwise("place").alias("matched_by"),
        )
        .filter("new_id IS NOT NULL")
        .withColumn("merges", F.count("*").over(Window.partitionBy("new_id")) > 1)
    )


def renumber(
    warehouse: Warehouse, gazetteer: DataFrame, at_centroid: bool = False
) -> DataFrame:
    """Replace the province table from the gazetteer and migrate readings and population to the new IDs.

    Rows without a new ID are rejected, as are those whose new key collides with a lower old ID's. The mapping is saved
    in :data:`ID_CHANGES`. All three tables are replaced together, unless the warehouse already has this edition.

    Return the old-to-new ID mapping with migrated and rejected row counts for each old ID.
    """
    with logged_run(warehouse, JOB_NAME, "{}") as run:
        existing = materialize(warehouse.table(PROVINCES).read())
        incoming = materialize(
            deduplicate_provinces_by_position(
                assign_province_ids(gazetteer, at_centroid)
            )
        )
        id_mapping = materialize(match_provinces(existing, incoming))
        report = existing.select("province_id").join(
            id_mapping.drop("merges"), "province_id", "left"
        )
        is_up_to_date = (
            existing.exceptAll(incoming).union(incoming.exceptAll(existing)).isEmpty()
        )

        replacements = [(PROVINCES, incoming)]
        for label, spec in (("readings", READINGS), ("population", POPULATION)):
            classified = _classify_rows(warehouse.table(spec), id_mapping)
            rejected = materialize(
                classified.filter("reason IS NOT NULL").drop("new_id")
            )
            if not rejected.isEmpty():
                warehouse.rejects.add(
                    f"renumbered_{label}",
                    rejected.withColumnRenamed("province_id", "old_id"),
                )
                is_up_to_date = False
            replacements.append(
                (
                    spec,
                    classified.filter("reason IS NULL").withColumn(
                        "province_id", F.col("new_id")
                    ),
                )
            )
            report = report.join(
                _count_moved_and_rejected(
                    warehouse.table(spec).read(), rejected, label
                ),
                "province_id",
                "full",
            )

        count_cols = [
            name for name in report.columns if name.endswith(("_moved", "_set_aside"))
        ]
        report = (
            report.withColumnRenamed("province_id", "old_id")
            .fillna(0, count_cols)
            .fillna({"matched_by": "none"})
        )
        report = materialize(report)
        if is_up_to_date:
            run.log("The warehouse has this edition already")
        else:
            warehouse.table(ID_CHANGES).append(
                report.withColumn("run_id", F.lit(run.run_id))
            )
            warehouse.replace_together(*replacements)
            run.log("Provinces, readings and population renumbered")
    return report


def _classify_rows(table: KeyedTable, id_mapping: DataFrame) -> DataFrame:
    """Add ``new_id`` and any reject ``reason`` to each row. Only merging provinces are checked for duplicate keys."""
    mapped = table.read_with_versions().join(
        id_mapping.drop("matched_by"), "province_id", "left"
    )
    new_key_cols = [
        "new_id" if name == "province_id" else name for name in table.spec.key
    ]
    is_duplicate = (
        F.row_number().over(Window.partitionBy(*new_key_cols).orderBy("province_id"))
        > 1
    )
    merging = mapped.filter("merges").withColumn(
        "reason", F.when(is_duplicate, KEY_TAKEN)
    )
    non_merging = mapped.filter("merges IS NOT TRUE").withColumn(
        "reason", F.when(F.isnull("new_id"), NO_NEW_ID)
    )
    return merging.unionByName(non_merging).drop("merges")


def _count_moved_and_rejected(
    df: DataFrame, rejected: DataFrame, label: str
) -> DataFrame:
    rejected_counts = rejected.groupBy("province_id").agg(F.count("*").alias("lost"))
    row_counts = (
        df.groupBy("province_id")
        .count()
        .join(rejected_counts, "province_id", "left")
        .fillna({"lost": 0})
    )
    return row_counts.selectExpr(
        "province_id", f"count - lost AS {label}_moved", f"lost AS {label}_set_aside"
    )
