"""Tests for staging directory cleanup and reuse of completed output on retry."""

from pathlib import Path

import pytest

from airledger.workspace import (
    run_concurrently,
    materialize,
    releasing_stages,
    write_once,
)
from tests.support.tables import collect_sorted_tuples


def get_staging_dir(staged_df):
    return Path(staged_df.inputFiles()[0].removeprefix("file:")).parent


def test_releasing_stages_deletes_only_dirs_created_in_scope_even_on_failure(spark):
    def materialize_and_track():
        staging_dirs.append(get_staging_dir(materialize(existing_df)))

    existing_df = materialize(spark.range(3))
    staging_dirs = []
    with pytest.raises(RuntimeError, match="Stopped"), releasing_stages(spark):
        with releasing_stages(spark):
            materialize_and_track()
        run_concurrently(spark, materialize_and_track)
        assert [staging_dir.exists() for staging_dir in staging_dirs] == [False, True]
        raise RuntimeError("Stopped")

    assert not any(staging_dir.exists() for staging_dir in staging_dirs)
    assert existing_df.count() == materialize(existing_df).count() == 3


def test_write_once_reuses_completed_attempt_and_leaves_incomplete_attempt_untouched(
    spark, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "attempt_cut_off"))
    output_path = write_once(spark, str(tmp_path), lambda: materialize(spark.range(2)))

    assert (
        write_once(spark, str(tmp_path), lambda: pytest.fail("Computed twice"))
        == output_path
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(output_path)) == [(0,), (1,)]
        and (tmp_path / "attempt_cut_off").exists()
    )
