"""The gazetteer: CSV files that list every sub-district with its district, province and coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.evaluation import evaluate_once
from airledger.functions.geo import has_valid_coordinates
from airledger.functions.text import parse_decimal, null_if_missing, strip_whitespace
from airledger.operators.numbering import add_row_number
from airledger.sources.tables import SchemaMismatch
from airledger.workspace import generate_temp_path, split_count

# Headers of the sub-district, district, province, latitude and longitude columns, matched case-insensitively.
PLACE_COLUMNS = ("tambon_e", "amphoe_e", "changwat_e", "lat", "long")

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MIN_FILES = 4


def land_gazetteer(raw_df: DataFrame) -> str:
    """Write gazetteer rows as CSV files to a new directory and return its path.

    Values may contain line breaks, so the files are not splittable. Several are always written to keep reads parallel.
    """
    output_dir = generate_temp_path(raw_df.sparkSession, "gazetteer")
    if split_count(raw_df) < _MIN_FILES:
        raw_df = raw_df.repartition(_MIN_FILES, "row_order")
    raw_df.write.options(**_CSV_OPTIONS, quoteAll="true").csv(output_dir)
    return output_dir


def read_gazetteer(
    spark: SparkSession, path: str, line_breaks_in_cells: bool = True
) -> DataFrame:
    """Read ``row_order`` and the :data:`PLACE_COLUMNS` (as strings) from a CSV file or directory.

    Columns are selected by header name, and all files must have the same header. Without a
    ``row_order`` column, rows are numbered by file name and then by line. Disable ``line_breaks_in_cells``
    to let Spark split a single large file.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=line_breaks_in_cells, enforceSchema="false"
    ).csv(path)
    headers = {name.lower(): name for name in raw_df.columns}
    missing_columns = [name for name in PLACE_COLUMNS if name not in headers]
    if missing_columns:
        raise SchemaMismatch(
            f"The gazetteer at {path} lacks the columns {missing_columns}"
        )

    columns = [F.col(headers[name]).alias(name) for name in PLACE_COLUMNS]
    if "row_order" in headers:
        return raw_df.select(
            F.col(headers["row_order"]).cast("bigint").alias("row_order"), *columns
        )
    with_position_df = raw_df.select(
        *columns,
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
    )
    numbered_df = add_row_number(
        with_position_df, ["file_path", "file_block_start", "line"], "row_order"
    )
    return numbered_df.select("row_order", *PLACE_COLUMNS)


def parse_places(raw_df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null, drop blank rows, parse the coordinates and add ``coordinate_status``."""
    cleaned_df = raw_df.select(
        "row_order",
        *(null_if_missing(F.col(name)).alias(name) for name in PLACE_COLUMNS),
    )
    parsed_df = (
        cleaned_df.na.drop("all", subset=list(PLACE_COLUMNS))
        .withColumnsRenamed({"lat": "lat_cell", "long": "long_cell"})
        .withColumn("lat", evaluate_once(parse_decimal(F.col("lat_cell"))))
        .withColumn("long", evaluate_once(parse_decimal(F.col("long_cell"))))
    )
    status = (
        F.when(
            F.expr(
                "lat_cell IS NOT NULL AND lat IS NULL OR long_cell IS NOT NULL AND long IS NULL"
            ),
            "invalid",
        )
        .when(F.expr("lat IS NULL OR long IS NULL"), "missing")
        .when(~has_valid_coordinates(), "out_of_range")
        .otherwise("ok")
    )
    return parsed_df.select(
        "row_order", *PLACE_COLUMNS, status.alias("coordinate_status")
    )


def get_places_with_coordinates(raw_df: DataFrame) -> DataFrame:
    """Return the parsed rows that have a province and both coordinates, adding the trimmed ``province_name``."""
    places_df = parse_places(raw_df).na.drop(subset=["changwat_e", "lat", "long"])
    return places_df.withColumn("province_name", strip_whitespace(F.col("changwat_e")))
