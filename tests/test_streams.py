"""Streams end with the results of their batch jobs, stopped half-way and with rows in any order."""

from __future__ import annotations

import os

import pandas as pd
import pytest

import serial
from compare import rows_of_spark
from tillpoint.plans import access, ledgers, streams
from tillpoint.streaming import intake, stock_monitor

PAIRS = {
    streams.rate_limit_stream: access.rate_limit_breaches,
    streams.access_decisions_stream: access.access_decisions,
    streams.login_lockouts_stream: access.login_lockouts,
    streams.live_sales_totals_stream: access.live_sales_totals,
    streams.stock_monitor_stream: ledgers.stock_monitor,
}


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("stream", PAIRS, ids=lambda s: s.__name__)
def test_equals_batch(spark, request, stream, folder):
    root = request.getfixturevalue(folder)
    assert rows_of_spark(stream(spark, root)) == rows_of_spark(PAIRS[stream](spark, root))


def test_ledger_stands_after_late_moves(spark, odd, monkeypatch):
    runs = []
    monkeypatch.setattr(stock_monitor, "result", lambda spark, run, alerts: runs.append(run))
    streams.stock_monitor_stream(spark, odd)
    columns = ["product_id", "transaction_type", "quantity", "previous_stock", "new_stock", "notes"]
    assert rows_of_spark(stock_monitor.ledger(spark, runs[0]).select(*columns)) == rows_of_spark(ledgers.stock_move_ledger(spark, odd).select(*columns))


def test_every_request_is_taken_in_once(spark, odd):
    got = streams.request_intake_stream(spark, odd).collect()
    expected = {}
    for source in ("cart", "stock", "admin"):
        for r in pd.read_parquet(os.path.join(odd, f"{source}_requests.parquet")).itertuples():
            key = source, r.seq
            if key in expected:
                expected[key][0] += 1
                continue
            if source == "stock":
                wrong = {name for name, bad in {
                    "product_id": pd.isna(r.product_id), "quantity": not r.quantity >= 1, "notes": len(r.notes or "") > 500,
                    "transaction_type": r.transaction_type not in ("inward", "outward")}.items() if bad}
            else:
                wrong = serial.cart_errors(r.body) if source == "cart" else serial.admin_errors(r.kind, r.body)
            expected[key] = [1, sorted(wrong)]
    assert {(r.source, r.seq): [r.received, r.failed_fields] for r in got} == expected
    assert len(got) == len(expected) and all((r.status == "quarantined") == bool(r.failed_fields) for r in got)


def test_unreadable_lines_are_kept(spark, tmp_path):
    """Made-up stock requests as JSON lines, one of them cut off."""
    source = tmp_path / "moves-json"
    source.mkdir()
    good = '{"seq": 1, "product_id": 7, "transaction_type": "inward", "quantity": 2}'
    (source / "a.txt").write_text(f'{good}\n{good[:30]}\n{good.replace("1", "2", 1).replace("inward", "in")}\n')
    run = str(tmp_path / "run")
    intake.start(spark, str(source), run, "stock_requests").awaitTermination()
    assert [r.unparsed for r in spark.read.parquet(f"{run}/unreadable").collect()] == [good[:30]]
    got = {r.seq: r.failed_fields for r in intake.result(spark, run, "stock_requests").collect()}
    assert got == {1: [], 2: ["transaction_type"]}
