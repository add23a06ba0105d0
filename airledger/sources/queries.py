"""Queries that export a data directory's tables to their source file formats and run the file readers on them."""

from pyspark.sql import DataFrame, SparkSession

from airledger.schemas import GAZETTEER, WORKBOOKS
from airledger.sinks.rejects import RejectStore
from airledger.sources.gazetteer import land_gazetteer, read_gazetteer, parse_places
from airledger.sources.tables import read_table
from airledger.sources.workbooks import (
    extract_valid_workbook_rows,
    explode_non_blank_cells,
    land_workbooks,
    read_landed_workbooks,
)


def scan_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-blank gazetteer row, read from CSV and parsed, with its ``coordinate_status``."""
    return parse_places(
        read_gazetteer(spark, land_gazetteer(read_table(spark, data_dir, GAZETTEER)))
    )


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the workbooks to a directory and read back every non-blank data cell with its header."""
    workbooks_df = read_landed_workbooks(
        spark, land_workbooks(read_table(spark, data_dir, WORKBOOKS))
    )
    return explode_non_blank_cells(
        extract_valid_workbook_rows(workbooks_df, RejectStore.scratch(spark))
    )
