"""Lookups against the province and population dimension tables.

Both grow with the data, so joins have no broadcast hints: Spark broadcasts a side only if it is small enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_province_name(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``province_name`` after ``province_id``. Rows with an unknown id are kept with a null name."""
    other_columns = [name for name in df.columns if name != "province_id"]
    joined_df = df.join(
        provinces.select("province_id", "province_name"), "province_id", "left"
    )
    return joined_df.select("province_id", "province_name", *other_columns)


def get_latest_population(population: DataFrame) -> DataFrame:
    """Return ``num_population`` per province for the table's latest year, omitting provinces missing that year."""
    latest_year = population.agg(F.max("year")).scalar()
    return population.filter(F.col("year") == latest_year).select(
        "province_id", "num_population"
    )
