"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "count",
    "size",
    "row",
    "key",
    "rank",
    "label",
    "digest",
    "length",
    "score",
    "spans",
    "found",
    "scan",
    "weight",
    "copies",
    "set_id",
    "keep_id",
    "kept",
    "run",
    "host",
    "path",
    "verdict",
    "_salt",
    "offset",
    "a.b",
)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(arrow_schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema_ddl
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples."""
    return table(spark, DOCUMENT_SCHEMA, rows)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate a text of random words, each one to four syllables long."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}
