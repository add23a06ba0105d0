"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages but the last preserve
their input columns, and every stage returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.exact_dedup import drop_exact_duplicates
from airledger.llm.jaccard_join import JaccardJoin
from airledger.llm.language_id import filter_by_language_score, train_language_model
from airledger.llm.mixing import cyclic_weights, mix_sources
from airledger.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_documents
from airledger.llm.queries import EOS_TOKEN_ID, SOURCE_WEIGHTS, tokenizer_file
from airledger.llm.texts import configure_arrow_batch_size
from airledger.session import build_session
from airledger.sources.tables import table_path
from airledger.workspace import generate_temp_path, write_once

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled rows and drop texts scoring below ``MIN_LANGUAGE_SCORE``.

    Texts that are null, empty or contain no letters are dropped. Nulls in other columns are allowed, and duplicate
    rows are kept or dropped together. If no row has a language label, every text containing a letter is kept.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language_score(
        docs, train_language_model(docs), MIN_LANGUAGE_SCORE
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping one row with the smallest id per group.

    Null text is treated as empty. Rows with a null id are dropped.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per group.

    Texts with no words are kept. Rows with a null id are dropped.
    """
    configure_arrow_batch_size(spark)
    return JaccardJoin(docs).first_of_each_group()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Upsampled copies keep their id.

    A null source is treated as a separate source. Texts with no words and rows with a null id are dropped, and
    duplicate input rows count once.
    """
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents and return one row per piece, with its token ids, their checksum and its sequence position.

    Every row is packed, including duplicates and null ids. A null or empty text yields only the EOS token.
    """
    configure_arrow_batch_size(spark)
    return pack_documents(
        docs, tokenizer_file(), SEQUENCE_TOKENS, EOS_TOKEN_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Run the stages on the ``documents`` table and return each stage's Parquet path under ``output``.

    Stages completed by an earlier run are skipped, so rerunning resumes after a failure. An output directory
    must therefore not be reused for a different corpus.
    """
    stage_paths = {}
    input_path = table_path(sf_dir, "documents")
    for name, stage in STAGES:
        apply_stage = partial(stage, spark, spark.read.parquet(input_path), sf_dir)
        input_path = stage_paths[name] = write_once(
            spark, f"{output}/{name}", apply_stage
        )
    return stage_paths


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` and return the packed pieces. Stages write to the shared directory."""
    *_, pieces_path = write_stages(
        spark, sf_dir, generate_temp_path(spark, "corpus")
    ).values()
    return spark.read.parquet(pieces_path)


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a folder's documents into training sequences, and say how many rows each stage left and where."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="folder for the results; give the same one again to resume"
    )
    args = parser.parse_args(arguments)
    spark = build_session()

    stage_paths = write_stages(spark, args.data_dir, args.output)
    *_, pieces_path = stage_paths.values()
    assemble = partial(assemble_sequences, spark.read.parquet(pieces_path))
    stage_paths["sequences"] = write_once(spark, f"{args.output}/sequences", assemble)
    for name, path in stage_paths.items():
        print(f"{name}: {spark.read.parquet(path).count()} rows in {path}")


if __name__ == "__main__":
    main()
