"""The streaming jobs equal the batch jobs, across batch boundaries and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from quotesight.operators.rollup import daily_trade_rollup
from quotesight.plans import enrichment, intake
from quotesight.sources.trades import read_trade_reports
from quotesight.streaming import jobs, rfq_stream
from quotesight.streaming.rfq_stream import read_rejects, static_archive


def _split_messages(src_dir, dest, parts):
    """Copy the message table into ``parts`` files, in offset order, plus the
    other tables, so a stream can take them file by file."""
    os.makedirs(os.path.join(dest, "rfq_messages.parquet"))
    for name in ("trade_reports", "counterparty_csv", "instrument_csv"):
        shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"))
    table = pq.read_table(os.path.join(src_dir, "rfq_messages.parquet")).sort_by("msg_offset")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dest, "rfq_messages.parquet", f"part-{i:03d}.parquet")
        files.append((path, table.slice(i * step, step)))
    return files


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_decorate_equals_batch_and_survives_restart(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    files = _split_messages(small_dir, data, 3)
    for path, part in files[:2]:
        pq.write_table(part, path)
    out = os.path.join(scratch, "out")
    trigger = {"availableNow": True}
    jobs.stream_decorate(spark, data, out_dir=out, trigger=trigger, files_per_trigger=1, echo=False)
    # Restart from the checkpoint after one more file arrives.
    pq.write_table(files[2][1], files[2][0])
    streamed = jobs.stream_decorate(spark, data, out_dir=out, trigger=trigger, files_per_trigger=1, echo=False)

    batch_dir = os.path.join(scratch, "batch")
    os.makedirs(batch_dir)
    shutil.copy(os.path.join(small_dir, "rfq_messages.parquet"), os.path.join(batch_dir, "rfq_messages.parquet"))
    shutil.copy(os.path.join(small_dir, "trade_reports.parquet"), os.path.join(batch_dir, "trade_reports.parquet"))
    expected = enrichment.decorate_rfqs(spark, batch_dir)
    assert _rows(streamed) == _rows(expected)
    assert _rows(read_rejects(spark, out)) == _rows(intake.rfq_rejects(spark, batch_dir))
    published = spark.read.text(os.path.join(out, "published", "batch_id=*"))
    assert published.count() == expected.count()


def test_stream_parse_equals_batch(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    for path, part in _split_messages(small_dir, data, 4):
        pq.write_table(part, path)
    out = os.path.join(scratch, "out")
    parsed = jobs.stream_parse_rfqs(spark, data, out_dir=out, files_per_trigger=1)
    assert _rows(parsed) == _rows(intake.parse_rfqs(spark, small_dir))
    assert len([d for d in os.listdir(os.path.join(out, "rfqs")) if d.startswith("batch_id=")]) == 4


def test_opposite_rfqs_are_matched_across_batches_and_restarts(spark, scratch):
    # Made-up requests: offset, entity, quantity, side, day of arrival.
    asked = [
        (0, 1, 10, "S", 1), (1, 2, 20, "S", 2), (2, 2, 30, "B", 3), (3, 1, 40, "S", 3), (4, 3, 5, "B", 12),
        (5, 3, 7, "S", 3), (6, 3, 8, "B", 10), (7, 1, 9, "x", 10), (8, 2, 50, "S", 9), (9, 2, 60, "B", 10),
    ]
    text = '{{"id":"a","instrumentId":"X","traderId":1,"entityId":{},"qty":{},"price":1,"side":"{}"}}'
    rows = [{"msg_offset": n, "received_at": dt.datetime(2025, 3, d, tzinfo=dt.timezone.utc), "value": text.format(e, q, s)} for n, e, q, s, d in asked]
    rows.append({"msg_offset": 10, "received_at": rows[0]["received_at"], "value": "PING"})
    # For each request, the latest earlier one of another entity on the other side, up to seven days older.
    expected = [
        (n, *max((m, f, min(q, p)) for m, f, p, t, c in asked if m < n and f != e and {s, t} == {"B", "S"} and 0 <= d - c <= 7))
        for n, e, q, s, d in asked
        if any(m < n and f != e and {s, t} == {"B", "S"} and 0 <= d - c <= 7 for m, f, _, t, c in asked)
    ]
    assert len(expected) >= 4
    folder = os.path.join(scratch, "rfq_messages.parquet")
    os.makedirs(folder)
    for part in range(0, len(rows), 3):
        pq.write_table(pa.Table.from_pylist(rows[part : part + 3]), os.path.join(folder, f"part-{part:02d}.parquet"))
        found = jobs.stream_opposite_rfqs(spark, scratch, f"{scratch}/out")
    assert _rows(found) == expected
    assert _rows(jobs.stream_opposite_rfqs(spark, scratch)) == expected
    assert [r["value"] for r in read_rejects(spark, f"{scratch}/out").collect()] == ["PING"]


def test_live_archive_stream_equals_batch(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    for path, part in _split_messages(small_dir, data, 3):
        pq.write_table(part, path)
    out = os.path.join(scratch, "out")
    streamed = jobs.stream_decorate_live_archive(spark, data, out_dir=out, files_per_trigger=1)
    assert _rows(streamed) == _rows(enrichment.decorate_rfqs(spark, small_dir))


def test_streams_read_a_folder_of_part_files(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    spark.read.parquet(os.path.join(small_dir, "rfq_messages.parquet")).repartition(3).write.parquet(os.path.join(data, "rfq_messages.parquet"))
    assert _rows(jobs.stream_parse_rfqs(spark, data)) == _rows(intake.parse_rfqs(spark, small_dir))
    assert _rows(jobs.stream_parse_rfqs(spark, small_dir)) == _rows(intake.parse_rfqs(spark, small_dir))
    assert _rows(jobs.stream_rejects(spark, data)) == _rows(intake.rfq_rejects(spark, small_dir))


def test_jobs_quarantine_what_they_refuse(spark, small_dir, scratch, caplog):
    caplog.set_level("INFO")
    loaded = intake.load_trades(spark, small_dir, f"{scratch}/trades").count()
    assert f"{loaded} trades loaded" in caplog.text
    for job, rejects in ((intake.parse_rfqs, intake.rfq_rejects), (intake.load_counterparties, intake.counterparty_rejects)):
        job(spark, small_dir, f"{scratch}/{job.__name__}")
        assert _rows(spark.read.parquet(f"{scratch}/{job.__name__}/rejects")) == _rows(rejects(spark, small_dir))
    assert _rows(spark.read.parquet(f"{scratch}/trades/rejects").select("line_no")) == _rows(intake.trade_feed_rejects(spark, small_dir).select("line_no"))


def test_neighbouring_tables_are_not_streamed(spark, small_dir, scratch):
    for name in ("rfq_messages", "rfq_messages_old"):
        shutil.copy(os.path.join(small_dir, "rfq_messages.parquet"), os.path.join(scratch, f"{name}.parquet"))
    assert jobs.stream_parse_rfqs(spark, scratch).count() == intake.parse_rfqs(spark, small_dir).count()


def test_lines_are_streamed_once_across_a_restart(spark, scratch):
    # Made-up messages: one good, one repeated, one unreadable, one blank, one with a bare number as its id.
    good = '{"id":"a","instrumentId":"X","traderId":1,"entityId":2,"qty":3,"price":4.50,"side":"B"}'
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "1.txt"), "w", newline="") as file:
        file.write(f"{good}\r\n{good}\rPING\n \n")
    assert jobs.stream_lines(spark, folder, f"{scratch}/out").count() == 2
    with open(os.path.join(folder, "2.txt"), "w") as file:
        file.write(good.replace('"a"', "1.50"))
    found = jobs.stream_lines(spark, folder, f"{scratch}/out")
    assert _rows(found.select("id", "quantity", "price")) == [("1.50", 3, 4.5), ("a", 3, 4.5), ("a", 3, 4.5)]
    assert [r["value"] for r in read_rejects(spark, f"{scratch}/out").collect()] == ["PING"]


def test_trade_rollup_grows_by_batches_and_survives_a_restart(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(os.path.join(data, "trade_feed.parquet"))
    shutil.copy(os.path.join(small_dir, "trade_reports.parquet"), data)
    lines = pq.read_table(os.path.join(small_dir, "trade_feed.parquet"))
    half = lines.num_rows // 2
    pq.write_table(lines.slice(0, half), os.path.join(data, "trade_feed.parquet", "part-0.parquet"))
    jobs.stream_trade_rollup(spark, data, f"{scratch}/out")
    pq.write_table(lines.slice(half), os.path.join(data, "trade_feed.parquet", "part-1.parquet"))
    found = jobs.stream_trade_rollup(spark, data, f"{scratch}/out")
    feed = intake.load_trades(spark, small_dir).drop("line_no")
    assert _rows(found) == _rows(daily_trade_rollup(read_trade_reports(spark, f"{small_dir}/trade_reports.parquet").unionByName(feed)))
    assert len([d for d in os.listdir(f"{scratch}/out/rollup") if d.startswith("batch_id=")]) == 3


def test_a_batch_reads_only_the_stored_keys_it_asks_for(spark, small_dir):
    archive = static_archive(read_trade_reports(spark, f"{small_dir}/trade_reports.parquet"))
    rfqs = intake.parse_rfqs(spark, small_dir).limit(1)
    part = archive.asked_by(rfqs).daily
    assert 0 < len(part.select("_scope").distinct().collect()) <= 4
    assert part.select("_scope", "_entity", "_trader", "_isin").distinct().count() <= 4
    assert archive.asked_by(rfqs.limit(0)).daily.count() == 0


def test_a_batch_is_parsed_once(spark, small_dir, scratch, monkeypatch):
    plans = []

    def enriched(rfqs, archive):
        plans.append(rfqs._jdf.queryExecution().optimizedPlan().toString())
        return rfqs

    monkeypatch.setattr(rfq_stream, "decorate", enriched)
    archive = static_archive(read_trade_reports(spark, f"{small_dir}/trade_reports.parquet"))
    messages = spark.read.parquet(f"{small_dir}/rfq_messages.parquet")
    rfq_stream.decorate_batch_handler(scratch, archive)(messages, 0)
    above, kept = plans[0].split("InMemoryRelation", 1)
    assert "from_json" in kept and "from_json" not in above
