"""Tests that loads and reads shuffle only changed rows, even when there are too many keys to broadcast."""

from dataclasses import replace

import pytest

from airledger.schemas import TableSpec
from airledger.sinks import keyed_table
from airledger.sinks.warehouse import Warehouse
from airledger.sources.tables import read_table
from airledger.workspace import prefilter_by_keys
from tests.support.metrics import bytes_shuffled_by_stage, rows_shuffled_by_stage
from tests.support.tables import collect_sorted_tuples

KEY_VALUE_TABLE = TableSpec(
    "pairs",
    {"id": "int", "value": "int"},
    ("id",),
    period="id DIV 300000",
    position="id % 3 / 3",
)
STORED, CHANGED = 600_000, 60_000
EXPECTED_VALUE_COUNTS = [(0, STORED - CHANGED), (1, CHANGED)]


@pytest.fixture(autouse=True)
def nothing_is_small(set_option, monkeypatch):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(keyed_table, "BROADCAST_KEY_LIMIT", 100)


@pytest.fixture
def changed(spark):
    """Return a warehouse in which every tenth row has a pending update."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(KEY_VALUE_TABLE).append(pairs(spark, 0))
    warehouse.table(KEY_VALUE_TABLE).upsert(pairs(spark, 1, step=STORED // CHANGED))
    return warehouse


def pairs(spark, value, step=1):
    return spark.range(0, STORED, step, 6).selectExpr(
        "int(id) AS id", f"{value} AS value"
    )


def value_counts(df):
    return collect_sorted_tuples(df.groupBy("value").count())


def max_shuffled_rows(spark, action):
    return max(rows_shuffled_by_stage(spark, action))


def test_upsert_with_many_pending_rows_avoids_full_shuffle(spark, changed):
    def upsert_and_verify():
        merged = changed.table(KEY_VALUE_TABLE).upsert(pairs(spark, 2, step=STORED - 1))
        assert collect_sorted_tuples(merged, "id", "previous.value") == [
            (0, 1),
            (STORED - 1, 0),
        ]
        assert value_counts(changed.table(KEY_VALUE_TABLE).read()) == [
            (0, STORED - CHANGED - 1),
            (1, CHANGED - 1),
            (2, 2),
        ]

    assert max_shuffled_rows(spark, upsert_and_verify) < 1.2 * CHANGED


def test_large_key_lookup_finds_all_rows_when_key_types_differ(spark, changed):
    result = collect_sorted_tuples(
        changed.table(KEY_VALUE_TABLE).read_under(spark.range(5_000))
    )
    assert result[:5_000] == [(key, int(key % 10 == 0)) for key in range(5_000)]
    assert len(result) < 10_000


def test_reorganise_compacts_large_partitions_without_shuffling_them(spark, changed):
    table = changed.table(KEY_VALUE_TABLE)
    for key in (-3, -6, -9, -12, STORED):
        table.append(spark.sql(f"SELECT {key} AS id, 2 AS value"))

    assert max_shuffled_rows(spark, lambda: table.reorganise(1)) < 1.2 * CHANGED
    assert sum("/part=0/" in file for file in table.read().inputFiles()) <= 3
    assert value_counts(table.read()) == [*EXPECTED_VALUE_COUNTS, (2, 5)]


def test_reorganise_rebuckets_large_partitions(spark, changed):
    table = changed.table(KEY_VALUE_TABLE)
    table.reorganise(3)
    assert value_counts(table.read_near(spark.range(1))) == [
        (value, count // 6) for value, count in EXPECTED_VALUE_COUNTS
    ]


def test_copy_shuffles_only_to_avoid_small_files(spark, tmp_path, set_option):
    def copy_table(spec=KEY_VALUE_TABLE):
        df = Warehouse.copy_of(spark, str(tmp_path), spec).table(spec).read()
        assert collect_sorted_tuples(df.selectExpr("count(*)", "sum(id)")) == [
            (STORED, sum(range(STORED)))
        ]
        return df

    set_option("spark.sql.files.maxPartitionBytes", "4m")
    set_option("spark.sql.files.openCostInBytes", "16m")
    pairs(spark, 0).write.parquet(str(tmp_path / "pairs.parquet"))
    assert max_shuffled_rows(spark, copy_table) < 100
    assert (
        len(copy_table(replace(KEY_VALUE_TABLE, period="id % 10")).inputFiles()) == 10
    )


def test_views_and_reports_read_many_pending_rows_without_full_shuffle(spark, changed):
    def verify_read_paths():
        for warehouse in (changed, Warehouse.open(spark, changed.location)):
            assert (
                value_counts(warehouse.sql("SELECT * FROM pairs"))
                == EXPECTED_VALUE_COUNTS
            )
        assert (
            value_counts(read_table(spark, changed.location, KEY_VALUE_TABLE))
            == EXPECTED_VALUE_COUNTS
        )

    assert max_shuffled_rows(spark, verify_read_paths) < 1.2 * CHANGED


def test_large_upsert_matches_existing_rows_without_full_shuffle(spark):
    def upsert_twice():
        for previous in (0, 1):
            merged = table.upsert(pairs(spark, 1, step=STORED // CHANGED))
            assert collect_sorted_tuples(
                merged.groupBy("action", "previous.value").count()
            ) == [("updated", previous, CHANGED)]
        assert value_counts(table.read()) == EXPECTED_VALUE_COUNTS

    table = Warehouse.scratch(spark).table(KEY_VALUE_TABLE)
    table.append(pairs(spark, 0))
    assert max_shuffled_rows(spark, upsert_twice) < 1.2 * CHANGED


def test_large_insert_is_rejected_only_when_key_exists(spark, changed):
    with pytest.raises(keyed_table.KeyViolation, match="already stored"):
        changed.table(KEY_VALUE_TABLE).insert(
            spark.range(-500, 1).selectExpr("id", "2 AS value")
        )
    changed.table(KEY_VALUE_TABLE).insert(
        spark.range(-500, 0).selectExpr("id", "2 AS value")
    )
    assert value_counts(changed.table(KEY_VALUE_TABLE).read()) == [
        *EXPECTED_VALUE_COUNTS,
        (2, 500),
    ]


def test_prefilter_prunes_unmatched_rows_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("airledger.workspace.BROADCAST_KEY_LIMIT", 100)
    filtered_df = prefilter_by_keys(pairs(spark, 0), spark.range(CHANGED))
    [(matched_count, total_count)] = collect_sorted_tuples(
        filtered_df.selectExpr(f"count_if(id < {CHANGED})", "count(*)")
    )
    assert matched_count == CHANGED and total_count < 1.2 * CHANGED


@pytest.mark.parametrize("steps", [[4], [8, 4]], ids=["at_once", "after_waiting"])
def test_compacting_many_changes_does_not_shuffle_large_partitions(spark, steps):
    def upsert_batches():
        for step in steps:
            table.upsert(pairs(spark, 1, step=step))

    table = Warehouse.scratch(spark).table(KEY_VALUE_TABLE)
    table.append(pairs(spark, 0))
    assert max_shuffled_rows(spark, upsert_batches) < 1.2 * STORED / 4
    for df in (table.read(), spark.read.parquet(table.location)):
        assert value_counts(df) == [(0, STORED * 3 // 4), (1, STORED // 4)]


@pytest.mark.parametrize("limit", [1, 100], ids=["shared_scans", "own_scans"])
def test_compaction_preserves_rows_in_large_small_new_and_unchanged_partitions(
    spark, monkeypatch, limit
):
    def to_df(values_by_id):
        return spark.createDataFrame(list(values_by_id.items()), KEY_VALUE_TABLE.ddl)

    monkeypatch.setattr(keyed_table, "_LARGE_PARTITION_ROWS", 500)
    for name in ("_PARTITIONS_PER_WRITE", "_LISTED_PARTITIONS", "_PARTITION_RANGES"):
        monkeypatch.setattr(keyed_table, name, limit)
    existing = dict.fromkeys(range(4_100), 0)
    changes = dict.fromkeys([*range(1_000), *range(2_000, 6_000, 3)], 1) | {2_001: None}
    table = Warehouse.scratch(spark).table(
        replace(KEY_VALUE_TABLE, period="id DIV 1000")
    )
    table.append(to_df(existing))
    table.upsert(to_df(changes))
    assert collect_sorted_tuples(
        spark.read.parquet(table.location), "id", "value"
    ) == sorted((existing | changes).items())


def test_large_upsert_appends_pending_rows_without_extra_shuffle(spark):
    table = Warehouse.scratch(spark).table(KEY_VALUE_TABLE)
    table.append(pairs(spark, 0))
    partly_changed_df = pairs(spark, "int(id % 10 = 0)", step=5)
    assert CHANGED not in rows_shuffled_by_stage(
        spark, lambda: table.upsert(partly_changed_df)
    )
    assert value_counts(table.read()) == EXPECTED_VALUE_COUNTS


def test_full_pending_rows_are_shuffled_only_for_duplicate_keys(spark):
    def make_wide_rows(version, step):
        value_expr = f"concat({version}, sha2(string(id), 512), sha2(string(-id), 512))"
        return pairs(spark, value_expr, step)

    def verify_read_paths():
        for df in (
            table.read(),
            warehouse.sql("SELECT * FROM pairs"),
            read_table(spark, warehouse.location, spec),
        ):
            version_counts = value_counts(df.selectExpr("int(left(value, 1)) AS value"))
            assert version_counts == [
                (0, STORED - CHANGED),
                (1, CHANGED - 600),
                (2, 600),
            ]

    spec = replace(KEY_VALUE_TABLE, columns={"id": "int", "value": "string"})
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(spec)
    table.append(pairs(spark, 0))
    table.upsert(make_wide_rows(1, STORED // CHANGED))
    table.upsert(make_wide_rows(2, STORED // 600))
    assert max(bytes_shuffled_by_stage(spark, verify_read_paths)) < 50 * CHANGED
