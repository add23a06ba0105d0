"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from airledger.workspace import materialize
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.llm.test_packing import assert_contiguous_packing


def test_each_stage_processes_previous_stage_output(spark):
    original = generate_text(1, 200)
    long_text = generate_text(2, 60_000)
    rows = [
        (1, original, "aa", "rare"),
        (1, original, "aa", "rare"),
        (2, original.replace(" ", "\n"), "aa", "rare"),
        (3, f"{original} lomi", None, "rare"),
        (4, None, "aa", "rare"),
        (5, "", "aa", "rare"),
        (6, "404 !!", None, None),
        (None, generate_text(3, 50), "aa", "rare"),
        (7, long_text, "aa", None),
    ]
    docs_df = corpus_df = with_conflicting_columns(documents(spark, rows))
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == corpus_df.dtypes
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    assert id_counts_by_stage == [
        {1: 2, 2: 1, 3: 1, None: 1, 7: 1},
        {1: 1, 3: 1, 7: 1},
        {1: 1, 7: 1},
        {1: 3, 7: 1},
    ]

    pieces = corpus_pipeline.pack_into_sequences(spark, docs_df, "unused").toPandas()
    assert_contiguous_packing(pieces, 2048)
    assert Counter(pieces["doc_id"][pieces["piece"] == 0]) == id_counts_by_stage[-1]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch, capsys):
    def drop_first(_, docs_df, __):
        calls.append("drop")
        return docs_df.where("doc_id > 1")

    def fail_once_then_pack(*args):
        calls.append("pack")
        if calls.count("pack") == 1:
            raise OSError("Cluster lost")
        return corpus_pipeline.pack_into_sequences(*args)

    calls = []
    argv = [str(tmp_path), str(tmp_path / "output")]
    documents(spark, [(1, "one"), (2, "two"), (3, "three")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("drop", drop_first), ("pack", fail_once_then_pack)]
    )
    with pytest.raises(OSError, match="Cluster lost"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)

    output_paths = dict(
        line.split(" rows in ") for line in capsys.readouterr().out.splitlines()
    )
    assert calls == ["drop", "pack", "pack"] and list(output_paths) == [
        "drop: 2",
        "pack: 2",
        "sequences: 1",
    ]
    assert spark.read.parquet(output_paths["sequences: 1"]).first().offsets == [0, 2]


def test_pipeline_runs_on_generated_corpus(spark, small_data):
    pieces = corpus_pipeline.run(spark, small_data).toPandas()
    assert_contiguous_packing(pieces, 2048)
    assert (
        pieces["doc_id"].nunique() > 50
        and (pieces["ids"].map(len) == 4 * pieces["length"]).all()
    )
