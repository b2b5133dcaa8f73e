"""Test merge semantics, schema conformance and table writes."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from tests.rows import frame, values
from tickerloom import TableSpec
from tickerloom.operators.conform import filter_accepted, conform, filter_rejected
from tickerloom.operators.merge import upsert, with_action
from tickerloom.schemas import NEWS
from tickerloom.store import table as table_module
from tickerloom.store.table import Table

COLUMNS = "a string, b int, value int"


def make_table_spec(mode: str, keys: tuple[str, ...] = ("a", "b")) -> TableSpec:
    return TableSpec("things", COLUMNS, keys, mode)


@pytest.mark.parametrize("mode", ["skip", "replace", "anything else"])
def test_upsert_matches_row_by_row_reference(spark, mode):
    rng = random.Random(3)
    keys = [(a, b) for a in ("x", "X", "", None) for b in (1, 2, None)]
    expected = {key: 0 for key in keys[::2]}
    stored_df = frame(spark, [(*key, 0) for key in expected], COLUMNS)
    batch = [(*rng.choice(keys[2:]), rng.choice([None, 1, 2]), n) for n in range(40)]
    expected_actions = []
    for a, b, value, n in batch:
        action = (
            "insert"
            if (a, b) not in expected
            else "replace" if mode == "replace" else "skip"
        )
        if action != "skip":
            expected[a, b] = value
        expected_actions.append((n, action))

    incoming_df = frame(
        spark, rng.sample(batch, len(batch)), f"{COLUMNS}, n int"
    ).repartition(5)
    merged_df = upsert(stored_df, incoming_df, make_table_spec(mode), ["n"])
    assert values(merged_df) == sorted(
        ((*key, value) for key, value in expected.items()), key=repr
    )
    actions_df = with_action(incoming_df, stored_df, make_table_spec(mode), ["n"])
    assert sorted(values(actions_df, "n", "action")) == expected_actions


def test_keyless_table_keeps_duplicate_rows(spark, tmp_path):
    table = Table(spark, make_table_spec("replace", keys=()), str(tmp_path))
    duplicates_df = frame(spark, [("x", 1, 1)] * 2, COLUMNS)
    assert [
        table.merge(df).count()
        for df in (duplicates_df, duplicates_df.limit(0), duplicates_df)
    ] == [2, 2, 4]


def test_conform_casts_types_fills_defaults_and_reports_reject_reasons(spark):
    spec = TableSpec(
        "t",
        "id string NOT NULL, n bigint, x double, tag string",
        defaults={"tag": "'-'"},
    )
    input_rows = [
        ("a", 12.0, "1.5"),
        ("b", 1.5, None),
        ("c", None, "N/A"),
        (None, None, None),
    ]
    conformed_df = conform(
        frame(spark, input_rows, "id string, n double, x string"), spec
    )
    assert values(filter_accepted(conformed_df)) == [("a", 12, 1.5, "-")]
    assert values(filter_rejected(conformed_df), "reject_reason", "raw") == [
        ("bad_type:n", '{"id":"b","n":1.5}'),
        ("bad_type:x", '{"id":"c","x":"N/A"}'),
        ("missing:id", "{}"),
    ]


def test_conform_defaults_missing_timestamp_to_utc_now(spark):
    minimal_df = frame(
        spark,
        [("u", "t", "", "s")],
        "url string, title string, published_at string, source_name string",
    )
    (row,) = filter_accepted(conform(minimal_df, NEWS)).collect()
    assert (row.content, row.tickers_mentioned) == (None, [])
    assert abs(datetime.now(UTC).replace(tzinfo=None) - row.fetched_at) < timedelta(
        minutes=5
    )


def test_first_write_persists_seed_data(spark, tmp_path):
    seeded_table = Table(
        spark,
        make_table_spec("skip"),
        str(tmp_path),
        frame(spark, [("x", 1, 0)], COLUMNS),
    )
    assert seeded_table.read().count() == 1 and not list(tmp_path.iterdir())
    seeded_table.merge(frame(spark, [("x", 1, 5), ("y", 1, 5)], COLUMNS))
    assert values(Table(spark, make_table_spec("skip"), str(tmp_path)).read()) == [
        ("x", 1, 0),
        ("y", 1, 5),
    ]


@pytest.mark.parametrize("mode", ["skip", "replace"])
def test_failed_write_preserves_previous_version(spark, tmp_path, mode):
    def open_table():
        return Table(spark, make_table_spec(mode), str(tmp_path))

    open_table().merge(frame(spark, [("x", 1, 0)], COLUMNS))
    failing_df = spark.range(8).selectExpr(
        "'x' a", "int(id) b", "if(id = 7, raise_error('lost'), 1) value"
    )
    with pytest.raises(PySparkException):
        open_table().merge(failing_df)
    assert values(open_table().read()) == [("x", 1, 0)]
    assert open_table().merge(frame(spark, [("y", 1, 0)], COLUMNS)).count() == 2


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    first_writer, stale_writer = (
        Table(spark, make_table_spec("skip"), str(tmp_path)) for _ in range(2)
    )
    df = frame(spark, [("x", 1, 0)], COLUMNS)
    first_writer.merge(df)
    with pytest.raises(FileExistsError):
        stale_writer.merge(df)
    assert Table(spark, make_table_spec("skip"), str(tmp_path)).read().count() == 1


def test_upserts_are_merged_on_read_then_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 3)
    table = Table(spark, make_table_spec("replace"), str(tmp_path))
    snapshots = []
    for n in range(5):
        table.add(frame(spark, [("hot", None, n), ("new", n, n)], COLUMNS))
        snapshots.append(table.read())
        assert len(table.version.folders) <= 3
        assert Table(spark, table.spec, table.location).version == table.version
    table.compact()
    assert len(table.version.folders) == 1 and values(table.read()) == values(
        snapshots[-1]
    )
    for n, snapshot_df in enumerate(snapshots):
        assert values(snapshot_df) == [
            ("hot", None, n),
            *(("new", k, k) for k in range(n + 1)),
        ]


def test_small_writes_are_compacted_without_rewriting_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 3)
    table = Table(
        spark, TableSpec("ids", "id bigint", ("id",), cluster_by="id"), str(tmp_path)
    )
    table.add(spark.range(50_000))
    (large_folder,) = table.version.folders
    for n in range(1, 5):
        table.add(spark.range(-n, 1 - n, numPartitions=1))
        assert (
            len(table.version.folders) <= 3 and table.version.folders[0] == large_folder
        )
    assert table.read().distinct().count() == table.read().count() == 50_004
