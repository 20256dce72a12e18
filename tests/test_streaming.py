"""Incremental ingestion: restarts, late days, repeated days and folder shadowing by arrival."""

from __future__ import annotations

import datetime as dt
import os
import time

from hallscope.session import fresh_dir
from hallscope.streaming import incremental

T = dt.datetime


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _arrive(spark, source: str, name: str, rows, order: int) -> None:
    """Lay down one source file (lines invented for the test) with a file time in arrival order."""
    df = spark.createDataFrame(rows, incremental.LINE_SCHEMA).coalesce(1)
    path = f"{source}/{name}"
    df.write.parquet(path)
    stamp = time.time() - 3600 + order
    for f in os.listdir(_local(path)):
        if f.endswith(".parquet"):
            os.utime(os.path.join(_local(path), f), (stamp, stamp))


def _line(row_ord, store, folder, day, unit, net, written):
    return (row_ord, store, folder, f"2025-01-{day:02d}.csv", row_ord, "m", str(unit), str(net), "100", "-", "-",
            "-", None, written)


def _facts(spark, target):
    return sorted((r.store, r.biz_date.day, r.unit_no, r.net) for r in incremental.stored_facts(spark, target).collect())


def test_stream_stores_each_day_once_across_restarts(spark):
    source, target, checkpoint = (fresh_dir(spark, "t-src"), fresh_dir(spark, "t-dst"), fresh_dir(spark, "t-ck"))
    _arrive(spark, source, "a1", [_line(1, "s", "root", 1, 101, 10, T(2025, 1, 2, 8)),
                                  _line(2, "s", "root", 1, 101, 11, T(2025, 1, 2, 8)),
                                  _line(3, "s", "root", 2, 101, 20, T(2025, 1, 3, 8))], 1)
    incremental.ingest_incremental(spark, source, target, checkpoint, 1)
    assert _facts(spark, target) == [("s", 1, 101, 11), ("s", 2, 101, 20)]

    # A re-sent day 2 (ignored: stored days are never revised) and a late day 0 (accepted).
    _arrive(spark, source, "a2", [_line(4, "s", "root", 2, 101, 99, T(2025, 1, 9, 8))], 2)
    _arrive(spark, source, "a3", [(5, "s", "root", "2024-12-31.csv", 5, "m", "101", "7", "100", "-", "-", "-",
                                   None, T(2025, 1, 10, 8))], 3)
    incremental.ingest_incremental(spark, source, target, checkpoint, 1)
    got = sorted((r.store, str(r.biz_date), r.net) for r in incremental.stored_facts(spark, target).collect())
    assert got == [("s", "2024-12-31", 7), ("s", "2025-01-01", 11), ("s", "2025-01-02", 20)]

    # Running again with nothing new changes nothing.
    incremental.ingest_incremental(spark, source, target, checkpoint, 1)
    assert len(incremental.stored_facts(spark, target).collect()) == 3
    totals = {str(r.biz_date): (r.units, r.total_net) for r in incremental.stored_totals(spark, target).collect()}
    assert totals == {"2024-12-31": (1, 7), "2025-01-01": (1, 11), "2025-01-02": (1, 20)}


def test_a_batch_reads_only_the_months_it_touches(spark, monkeypatch):
    source, target, checkpoint = (fresh_dir(spark, "t-src"), fresh_dir(spark, "t-dst"), fresh_dir(spark, "t-ck"))
    read, plain = [], incremental.read_parts
    monkeypatch.setattr(incremental, "read_parts", lambda session, table, parts, schema: (
        read.append((table.removeprefix(target), parts)), plain(session, table, parts, schema))[1])
    for month in range(1, 5):
        row = (month, "s", "root", f"2024-{month:02d}-05.csv", 1, "m", "1", str(month), "100", "-", "-", "-", None, T(2024, month, 6))
        _arrive(spark, source, f"m{month}", [row], month)
        read.clear()
        incremental.ingest_incremental(spark, source, target, checkpoint, 1)
        assert ("/state/done", [f"month=2024-{month:02d}"]) in read
        assert [parts for table, parts in read if table == "/facts"] == [[f"batch_id={month - 1}"]]
    assert incremental.stored_totals(spark, target).count() == 4
    # No hall has a public copy, so there is no state about them.
    assert not os.path.exists(_local(target) + "/state/public") or not [d for d in os.listdir(_local(target) + "/state/public") if "=" in d]


def test_public_copy_shadows_root_files_arriving_after_it(spark):
    source, target, checkpoint = (fresh_dir(spark, "t-src"), fresh_dir(spark, "t-dst"), fresh_dir(spark, "t-ck"))
    _arrive(spark, source, "b1", [_line(1, "s", "root", 1, 101, 1, T(2025, 1, 2, 8)),
                                  _line(2, "s", "public_data", 2, 101, 2, T(2025, 1, 4, 8)),
                                  _line(3, "s", "root", 3, 101, 3, T(2025, 1, 5, 8)),
                                  _line(4, "s", "public_data", 3, 101, 4, T(2025, 1, 6, 8))], 1)
    incremental.ingest_incremental(spark, source, target, checkpoint, 1)
    # Day 1 came from root before any public file; day 3's root file came after one, so only its
    # public copy counts.
    assert _facts(spark, target) == [("s", 1, 101, 1), ("s", 2, 101, 2), ("s", 3, 101, 4)]
