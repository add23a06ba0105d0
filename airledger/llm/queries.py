"""Report queries that run the corpus operators on a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.exact_dedup import find_exact_duplicates
from airledger.llm.exact_search import quantise, top_k
from airledger.llm.jaccard_join import JaccardJoin
from airledger.llm.language_id import identify_languages, train_language_model
from airledger.llm.license_scan import scan_licenses
from airledger.llm.mixing import cyclic_weights, plan_mix
from airledger.llm.packing import SEQUENCE_TOKENS, pack_pieces
from airledger.llm.pii import find_pii, train_pii_model
from airledger.llm.pii_kinds import ENTITY_TYPES
from airledger.llm.quality import score_quality, train_quality_model
from airledger.llm.texts import configure_arrow_batch_size
from airledger.llm.tokenizing import tokenize_into_pieces
from airledger.llm.url_filter import ALLOW, BLOCK, filter_urls
from airledger.sources.tables import table_path

# Each URL rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 256, 50, 5
MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
EOS_TOKEN_ID = 0
_NUM_FOLDS = 5


def tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the rule applied to it, and whether it is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(_read_table(spark, data_dir, "pages"), rules)


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by quantised inner product, excluding self-matches."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's explicit licence mentions (``base``), all licence labels, and highest match coverage."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    scanned = scan_licenses(_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["is_mention"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 20% of the labels for evaluation."""
    documents = _documents(spark, data_dir)
    model = train_quality_model(
        documents, _read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(documents, model).select(
        "doc_id", _is_held_out(), "score", predicted.alias("predicted")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the standard-format matches (``base``)."""

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(label: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == label))
            .cast("long")
            .alias(f"n_{label}")
        )

    detections = find_pii(_documents(spark, data_dir), train_pii_model())
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span["standard"])
    ).select(
        "doc_id",
        *(
            count_spans(entity_type.name)
            for entity_type in ENTITY_TYPES
            if entity_type.standard
        ),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out 20% of the documents for evaluation."""
    documents = _documents(spark, data_dir)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~_is_held_out()))
    )
    languages = F.array_join("mixture.language", ",").alias("languages")
    return predictions.select(
        "doc_id",
        _is_held_out(),
        F.col("language").alias("lang_pred"),
        "score",
        languages,
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and the size of each document's exact-duplicate group."""
    duplicates = find_exact_duplicates(_documents(spark, data_dir))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix the same size as the corpus."""
    documents = _documents(spark, data_dir)
    plan = plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS))
    num_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", num_sampled_words, "copies"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return JaccardJoin(_documents(spark, data_dir)).groups().drop("set_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in the training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        _documents(spark, data_dir), tokenizer_file(), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    with_checksums = pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack_pieces(with_checksums, SEQUENCE_TOKENS)


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return _read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0).alias("held_out")
