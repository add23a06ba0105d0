"""Build the population table from workbooks or from a cross-tab DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.latest import keep_last
from airledger.schemas import POPULATION
from airledger.sinks.warehouse import Warehouse
from airledger.sources.cross_tab import (
    ALL_AGES,
    filter_province_rows,
    unpivot_years,
    extract_year,
)
from airledger.sources.workbooks import extract_valid_workbook_rows
from airledger.workspace import checkpoint

# Maps each label column to its header in the workbooks.
LABEL_HEADERS = {"region": "Region", "province": "Province", "age_group": "Age group"}


def with_province_ids(counts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Left join province ids on exact name, giving one row per match and a null id for unmatched rows."""
    return counts.join(
        provinces.select("province_name", "province_id"), "province_name", "left"
    )


def extract_workbook_counts(sheet_rows: DataFrame) -> DataFrame:
    """Return the all-ages population per province name and year, from the latest workbook that reports it.

    A revised workbook may cover fewer years than the original, so deduplication is done per year.
    """
    labelled = sheet_rows.withColumns(
        {name: _cell_text_by_header(header) for name, header in LABEL_HEADERS.items()}
    )
    cells = (
        filter_province_rows(labelled, "workbook_id")
        .filter(F.col("age_group") == ALL_AGES)
        .select(
            "province_name",
            "modified_at",
            "workbook_id",
            "sheet_row",
            F.inline("cells"),
        )
        .withColumn("year", extract_year(F.col("header")))
        .filter("year IS NOT NULL")
    )
    latest = keep_last(
        cells,
        ["province_name", "year"],
        ["modified_at", "workbook_id", "sheet_row", "sheet_column"],
    )
    return latest.select(
        "province_name", "year", F.col("number_value").alias("num_population")
    )


def extract_sheet_counts(sheet: DataFrame) -> DataFrame:
    """Return the all-ages population per cross-tab row and year, keeping duplicate and revised rows."""
    return unpivot_years(
        filter_province_rows(sheet).filter(F.col("age_group") == ALL_AGES),
        "row_order",
        "province_name",
    )


def extract_latest_sheet_counts(sheet: DataFrame) -> DataFrame:
    """Return the all-ages population per province name and year, from the last cross-tab row that reports it."""
    return keep_last(
        extract_sheet_counts(sheet), ["province_name", "year"], ["row_order"]
    )


def load_population(
    warehouse: Warehouse, workbooks: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Upsert the workbooks' population counts, rejecting unknown provinces. Return both matched and unmatched rows."""
    counts = extract_workbook_counts(
        extract_valid_workbook_rows(workbooks, warehouse.rejects)
    )
    counts_with_ids = checkpoint(with_province_ids(counts, provinces))
    warehouse.table(POPULATION).upsert(_reject_unmatched(warehouse, counts_with_ids))
    return counts_with_ids.select(
        "province_name", "year", "province_id", "num_population"
    )


def merge_sheet_edition(
    warehouse: Warehouse, sheet: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Upsert a cross-tab's population counts and return the table with each row's ``action`` and previous count."""
    counts_with_ids = with_province_ids(extract_latest_sheet_counts(sheet), provinces)
    merged = warehouse.table(POPULATION).upsert_with_audit(
        _reject_unmatched(warehouse, counts_with_ids)
    )
    return merged.select(
        *POPULATION.columns,
        F.col("previous.num_population").alias("previous_population"),
        "action"
    )


def _cell_text_by_header(header: str) -> Column:
    return F.get(F.filter("cells", lambda cell: cell["header"] == header), 0)[
        "text_value"
    ]


def _reject_unmatched(warehouse: Warehouse, counts: DataFrame) -> DataFrame:
    """Store rows without a province id as rejects and return the matched rows."""
    unmatched = counts.filter("province_id IS NULL").select(
        "province_name", "year", "num_population"
    )
    warehouse.rejects.add(
        "population", unmatched.withColumn("reason", F.lit("unknown province"))
    )
    return counts.filter("province_id IS NOT NULL")
