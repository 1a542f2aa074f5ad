"""Tests for keyed table writes, including failure handling and idempotency."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest

from fleetspark.operators import joins
from fleetspark.sources.files import Folder
from fleetspark.sources.tables import UNDATED, Batch, Table, TableSpec
from tests.compare import assert_same_rows
from tests.failures import dying_at
from tests.rows import make_df

SPEC = TableSpec(
    "things", "id int, since date, size int, note string", key=("id",), day="since"
)
MONDAY = date(2025, 10, 6)
TUESDAY = date(2025, 10, 7)
ROWS = [(1, MONDAY, 10, "a"), (2, TUESDAY, 20, "b"), (3, None, 30, "c")]


@pytest.fixture
def things(spark):
    return lambda *rows: make_df(spark, SPEC.schema, rows)


@pytest.fixture
def table(store, things):
    table = store.table(SPEC)
    table.append(things(*ROWS))
    return table


def test_read_prunes_day_partitions(table):
    assert table.days() == ["2025-10-06", "2025-10-07", UNDATED]
    assert_same_rows(table.read([TUESDAY]), [ROWS[1]])
    assert len(table.read([TUESDAY]).inputFiles()) == 1


def test_upsert_overwrites_with_nulls_and_skips_unaffected_partitions(table, things):
    original_files = table.read([UNDATED]).inputFiles()
    table.upsert(
        things((1, TUESDAY, None, "new"), (4, TUESDAY, 40, "d")), keep=["note"]
    )
    assert_same_rows(
        table.read(), [(1, TUESDAY, None, "a"), *ROWS[1:], (4, TUESDAY, 40, "d")]
    )
    assert table.days() == ["2025-10-07", UNDATED]
    assert table.read([UNDATED]).inputFiles() == original_files


def test_upsert_rejects_duplicate_keys(table, store, things):
    with pytest.raises(Exception, match="more than once"):
        table.upsert(things((1, MONDAY, 1, "x"), (1, MONDAY, 2, "y")))
    assert_same_rows(store.table(SPEC).read(), ROWS)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_insert_new_skips_existing_keys_in_any_partition(
    table, things, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    for _ in range(2):
        table.insert_new(things((1, TUESDAY, 99, "z"), (4, MONDAY, 40, "d")))
    assert_same_rows(table.read(), [*ROWS, (4, MONDAY, 40, "d")])


def test_exchange_rewrites_only_changed_partitions(table, things):
    original_files = table.read([MONDAY]).inputFiles()
    table.exchange(table.read(), things(ROWS[0], (3, None, 31, "c")))
    assert_same_rows(table.read(), [ROWS[0], (3, None, 31, "c")])
    assert table.read([MONDAY]).inputFiles() == original_files


def test_append_is_idempotent_per_batch(store, things):
    for batch_id in (0, 0, 1, 0):
        store.table(SPEC).append(things(ROWS[batch_id]), Batch("feed", batch_id))
    assert_same_rows(store.table(SPEC).read(), ROWS[:2])


def test_failed_write_preserves_existing_rows(table, store, things):
    with dying_at("things/listings"):
        table.replace(things((9, MONDAY, 0, "")))
    assert_same_rows(store.table(SPEC).read(), ROWS)


def test_only_latest_manifest_is_required(table, store, things):
    for _ in range(10):
        table.append(things(ROWS[0]))
        table.drop([MONDAY])
    for manifest in sorted(Path(store.path).glob("things/listings/**/*.json"))[:-1]:
        manifest.unlink()
    store.table(SPEC).append(things(ROWS[0]))
    assert_same_rows(store.read("things"), ROWS)


def test_append_cost_does_not_grow_with_table_history(store, things, monkeypatch):
    monkeypatch.setattr(
        Table, "_write", lambda *_: {f"data/write=w{uuid4().hex}/day={MONDAY}"}
    )
    table, empty_df = store.table(SPEC), things()
    for batch_id in range(1_000):
        table.append(empty_df, Batch("feed", batch_id))
    first_manifest, *_, last_manifest = sorted(
        Path(store.path).glob("things/listings/**/*.json")
    )
    assert last_manifest.stat().st_size <= first_manifest.stat().st_size + len(
        "1000999"
    )

    with patch.object(
        Folder, "read_text", autospec=True, side_effect=Folder.read_text
    ) as read_spy:
        store.table(SPEC).append(empty_df, Batch("feed", 1_000))
    assert (read_spy.call_count, store.table(SPEC).version) == (1, 1_001)


def test_stale_writer_fails_on_commit_conflict(table, store, things):
    store.table(SPEC).append(things((4, MONDAY, 40, "d")))
    with pytest.raises(FileExistsError):
        table.drop([MONDAY])
    assert store.table(SPEC).read().count() == 4


def test_opening_table_rejects_schema_mismatch(table, store):
    with pytest.raises(ValueError, match="other columns"):
        store.table(replace(SPEC, schema="id bigint"))


def test_compaction_preserves_rows_and_reports_unused_folders(table, things):
    table.append(things((4, MONDAY, 40, "d")))
    table.compact()
    assert len(table.read([MONDAY]).inputFiles()) == 1
    assert table.read().count() == 4
    unused_folders = [Path(folder) for folder in table.unused_folders()]
    assert [folder.name for folder in unused_folders if folder.exists()] == [
        "day=2025-10-06"
    ] * 2
