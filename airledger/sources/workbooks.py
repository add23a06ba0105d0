"""Population workbooks: spreadsheet files decoded in parallel, one file per call."""

from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.functions.times import from_epoch_micros
from airledger.operators.numbering import add_row_number
from airledger.schemas import WORKBOOKS
from airledger.sinks.rejects import RejectStore
from airledger.sources.xlsx import CellValue, UnreadableWorkbook, read_first_sheet
from airledger.workspace import (
    qualify_path,
    make_dirs,
    materialize,
    generate_temp_path,
    register_module_by_value,
    spread,
)

register_module_by_value(__name__)

# Layout of a population sheet: three title rows, the header, the data, and two footer rows.
HEADER_ROW = 4
FOOTER_ROWS = 2

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_SHEET_ROW_SCHEMA = """
    workbook_id bigint, modified_at timestamp_ntz, error string, sheet_row int,
    cells array<struct<sheet_column: int, header: string, text_value: string, number_value: double>>
"""


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read an .xlsx file, a directory of them, or a ``.parquet`` archive that holds one file per row.

    Individual files are assigned ids in path order. Prefer an archive for large collections, which are slow to list.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(WORKBOOKS.ddl).parquet(path)
    return add_row_number(
        _read_workbook_files(spark, path), ["file_path"], "workbook_id"
    ).transform(materialize)


def land_workbooks(workbooks: DataFrame) -> str:
    """Extract an archive to a new directory of ``<workbook_id>.xlsx`` files and return its path.

    The files are written by Spark tasks. Writes are idempotent: a retried task rewrites the same files.
    """
    spark = workbooks.sparkSession
    output_dir = qualify_path(spark, generate_temp_path(spark, "workbooks"))
    make_dirs(spark, output_dir)
    workbooks.select("workbook_id", "content").foreachPartition(
        partial(_write_files, arrow_uri(output_dir))
    )
    return output_dir


def read_landed_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory written by :func:`land_workbooks`, parsing each ``workbook_id`` from its file name."""
    workbook_id = F.regexp_extract("file_path", r"/(-?[0-9]+)\.xlsx$", 1).cast("bigint")
    return _read_workbook_files(spark, input_dir).withColumn("workbook_id", workbook_id)


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Decode the data rows of each workbook's first sheet. An unreadable file yields one row with an ``error``.

    ``cells`` has an entry for every column with a header or a value, so blank population counts are preserved.
    """
    schema = StructType.fromDDL(_SHEET_ROW_SCHEMA)
    files_df = spread(
        workbooks.select("workbook_id", "modified_at", "content"), "workbook_id"
    )
    return files_df.mapInArrow(
        partial(_decode_batches, to_arrow_schema(schema)), schema
    )


def extract_valid_workbook_rows(
    workbooks: DataFrame, rejects: RejectStore
) -> DataFrame:
    """Return the decoded rows of readable workbooks. Unreadable ones go to ``rejects`` without failing the job."""
    decoded_df = materialize(decode_workbooks(workbooks))
    unreadable_df = decoded_df.where("error IS NOT NULL").select(
        "workbook_id", F.col("error").alias("reason")
    )
    rejects.add(
        "workbooks",
        unreadable_df.join(workbooks.select("workbook_id", "file_path"), "workbook_id"),
    )
    return decoded_df.where("error IS NULL").drop("error")


def explode_non_blank_cells(sheet_rows_df: DataFrame) -> DataFrame:
    """Explode decoded workbook rows into one row per non-blank cell, with its position and header."""
    cells_df = sheet_rows_df.select("workbook_id", "sheet_row", F.inline("cells"))
    return cells_df.where("text_value IS NOT NULL OR number_value IS NOT NULL")


def _read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.xlsx", recursiveFileLookup="true")
        .load(path)
    )
    modified_at = from_epoch_micros(F.unix_micros("modificationTime"))
    return files_df.select(
        F.col("path").alias("file_path"), modified_at.alias("modified_at"), "content"
    )


def arrow_uri(path: str) -> str:
    """Convert a Hadoop path to an Arrow file system URI."""
    scheme, _, rest = quote(path, safe=":/@").partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def _write_files(uri: str, workbooks: Iterable[Row]) -> None:
    file_system, root = FileSystem.from_uri(uri)
    for workbook in workbooks:
        with file_system.open_output_stream(
            f"{root}/{workbook.workbook_id}.xlsx"
        ) as file:
            file.write(workbook.content)


def _decode_batches(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for workbook in batch.to_pylist():
            try:
                rows = _extract_data_rows(read_first_sheet(workbook.pop("content")))
            except UnreadableWorkbook as error:
                rows = [{"error": str(error)}]
            yield pa.RecordBatch.from_pylist([workbook | row for row in rows], schema)


def _extract_data_rows(sheet: dict[int, dict[int, CellValue]]) -> list[dict]:
    """Drop title and footer rows and attach the headers while the sheet is in memory, which avoids a shuffle."""
    headers = {
        column: _header_text(value)
        for column, value in sheet.get(HEADER_ROW, {}).items()
    }
    return [
        {"sheet_row": row_number, "cells": _attach_headers(sheet[row_number], headers)}
        for row_number in sorted(sheet)[:-FOOTER_ROWS]
        if row_number > HEADER_ROW
    ]


def _attach_headers(
    values: dict[int, CellValue], headers: dict[int, str]
) -> list[tuple]:
    cells = []
    for column in sorted(headers.keys() | values.keys()):
        value = values.get(column)
        text, number = (value, None) if isinstance(value, str) else (None, value)
        cells.append((column, headers.get(column), text, number))
    return cells


def _header_text(value: CellValue) -> str:
    return (
        str(int(value))
        if isinstance(value, float) and value.is_integer()
        else str(value)
    )
