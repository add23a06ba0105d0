"""The population cross-tab: one row per area and age group, and one column per year."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.text import normalise_province_name
from airledger.sources.tables import SchemaMismatch
from airledger.workspace import checkpoint

# Age group label of the rows that total all ages.
ALL_AGES = "Total"
# Any header that contains a digit is treated as a year column.
YEAR_IN_HEADER = "[0-9]+"


def extract_year(header: Column) -> Column:
    """Extract the year from a header, or return null if it has none."""
    return F.regexp_substr(header, F.lit(YEAR_IN_HEADER)).try_cast("int")


def year_columns(sheet_df: DataFrame) -> dict[str, int]:
    """Map the name of each year column to its year."""
    matches = {name: re.search(YEAR_IN_HEADER, name) for name in sheet_df.columns}
    years = {name: int(match.group()) for name, match in matches.items() if match}
    if not years:
        raise SchemaMismatch(
            f"None of the population sheet's columns names a year: {sheet_df.columns}"
        )
    return years


def unpivot_years(sheet_df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the year columns into ``year`` and ``num_population``, keeping ``id_columns`` and blank cells."""
    year_structs = [
        F.struct(
            F.lit(year).alias("year"),
            F.col(f"`{name}`").cast("double").alias("num_population"),
        )
        for name, year in year_columns(sheet_df).items()
    ]
    return sheet_df.select(*id_columns, F.inline(F.array(*year_structs)))


def filter_province_rows(sheet_df: DataFrame, *group_columns: str) -> DataFrame:
    """Drop regional subtotals and rows with a null province, and add the normalised ``province_name``.

    A subtotal repeats a region's label in the province column. Labels are compared before normalisation,
    so a province named like its region is kept. ``group_columns`` scopes the comparison, e.g. to one file.
    """
    # Checkpoint first: Spark splits a skewed key in the join below only if no aggregation feeds that join directly.
    regions_df = checkpoint(
        sheet_df.select(*group_columns, F.col("region").alias("province")).distinct()
    )
    return (
        sheet_df.filter("province IS NOT NULL")
        .join(regions_df, [*group_columns, "province"], "left_anti")
        .withColumn("province_name", normalise_province_name(F.col("province")))
    )
