"""Streaming jobs equal their batch counterparts, also after a restart from saved progress."""

from __future__ import annotations

import datetime as dt

from quotelens.plans import analytics, approval, intake
from quotelens.streaming import approvals as approval_stream
from quotelens.streaming import intake as intake_stream
from quotelens.streaming import quotes as quote_stream
from tests.conftest import assert_frames_close


def _same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quote_stream_summary_equals_batch_and_resumes(spark, small_dir, tmp_path):
    root = str(tmp_path / "qs")
    batch = analytics.cfo_quote_summary(spark, small_dir)
    first = quote_stream.quote_stream_summary(spark, small_dir, root)
    assert_frames_close(first.select(*batch.columns), batch)
    again = quote_stream.quote_stream_summary(spark, small_dir, root)
    assert_frames_close(again.select(*batch.columns), batch)


def test_rfq_stream_equals_batch_and_replays_nothing(spark, small_dir, tmp_path):
    root = str(tmp_path / "rs")
    streamed = intake_stream.rfq_stream_decisions(spark, small_dir, root)
    batch = intake.rfq_batch_decisions(spark, small_dir, str(tmp_path / "b"))
    assert _same(streamed, batch)
    restarted = intake_stream.rfq_stream_decisions(spark, small_dir, root)
    assert _same(restarted, batch)
    counts = intake_stream.rfq_hourly_decision_counts(spark, small_dir, root)
    assert counts.groupBy().sum("messages").first()[0] == streamed.join(
        spark.read.parquet(f"{small_dir}/rfq_inbox.parquet").where("sent_at is not null").select("message_id"),
        "message_id").count()


def test_approval_stream_commits_each_outcome_once(spark, small_dir, tmp_path):
    root = str(tmp_path / "ap")
    streamed = approval_stream.approval_stream_outcomes(spark, small_dir, root)
    batch = approval.approval_resolution(spark, small_dir, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    assert _same(streamed, batch)
    again = approval_stream.approval_stream_outcomes(spark, small_dir, root)
    assert again.count() == again.select("rfq_id").distinct().count() == batch.count()


def _split_table(src_dir, dst_dir, name, order_by, parts):
    """Copy one table as several files in ``order_by`` order, with increasing file times."""
    import os
    import time

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(f"{src_dir}/{name}.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order_by]))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def _link_tables(src_dir, dst_dir, names):
    import os

    for name in names:
        os.symlink(f"{src_dir}/{name}.parquet", os.path.join(dst_dir, f"{name}.parquet"))


def test_rfq_stream_over_many_batches_and_a_restart(spark, small_dir, tmp_path):
    import os
    import shutil

    staged = tmp_path / "staged"
    data = tmp_path / "data"
    staged.mkdir()
    data.mkdir()
    _link_tables(small_dir, str(data), ["products"])
    parts = _split_table(small_dir, str(staged), "rfq_inbox", ["received_at", "message_id"], 4)
    inbox_dir = data / "rfq_inbox.parquet"
    inbox_dir.mkdir()
    for p in parts[:2]:
        shutil.copy2(p, inbox_dir / os.path.basename(p))
    root = str(tmp_path / "stream")
    from quotelens.sources import sinks
    from quotelens.streaming.intake import DECISION_SCHEMA, intake_stream

    intake_stream(spark, str(data), root, max_files=1).trigger(availableNow=True).start().awaitTermination()
    for p in parts[2:]:
        shutil.copy2(p, inbox_dir / os.path.basename(p))
    intake_stream(spark, str(data), root, max_files=1).trigger(availableNow=True).start().awaitTermination()
    streamed = sinks.read_all_versions(spark, root, "decisions", DECISION_SCHEMA)
    assert len(sinks.live_versions(spark, root, "decisions")) == 4
    batch = intake.rfq_batch_decisions(spark, small_dir, str(tmp_path / "batch"))
    assert _same(streamed, batch)
    ledger = sinks.read_all_versions(spark, root, "request_ledger", intake.LEDGER_SCHEMA, partitioned=True)
    assert ledger.count() == ledger.select("rfq_id").distinct().count()


def test_quote_summary_stream_over_many_batches(spark, small_dir, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    _link_tables(small_dir, str(data), ["products"])
    _split_table(small_dir, str(data), "quotes", ["quote_id"], 3)
    root = str(tmp_path / "qs")
    from quotelens.sources import sinks

    quote_stream.summary_stream(spark, str(data), root, max_files=1).trigger(availableNow=True).start().awaitTermination()
    assert len(sinks.live_versions(spark, root, "cfo_quote_summary")) == 3
    streamed = sinks.read_current(spark, root, "cfo_quote_summary")
    batch = analytics.cfo_quote_summary(spark, small_dir)
    assert_frames_close(streamed.select(*batch.columns), batch)


def test_approval_gate_takes_files_in_any_order(spark, small_dir, tmp_path):
    """Newest records and deliveries first, one file at a time, stopped halfway and settled in between."""
    import os
    import shutil

    staged, data = tmp_path / "staged", tmp_path / "data"
    staged.mkdir()
    data.mkdir()
    _link_tables(small_dir, str(data), ["products", "generations"])
    parts = {name: _split_table(small_dir, str(staged), name, order, 4)[::-1]
             for name, order in (("approvals", ["created_at"]), ("rfq_inbox", ["received_at"]))}
    root = str(tmp_path / "gate")
    for first, last, as_of in ((0, 2, dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)), (2, 4, approval_stream.END_OF_TIME)):
        for name, paths in parts.items():
            (data / f"{name}.parquet").mkdir(exist_ok=True)
            for path in paths[first:last]:
                shutil.copy(path, data / f"{name}.parquet" / os.path.basename(path))
        streamed = approval_stream.approval_stream_outcomes(spark, str(data), root, max_files=1, as_of=as_of)
    batch = approval.approval_resolution(spark, small_dir, approval_stream.END_OF_TIME)
    assert _same(streamed, batch)
    again = approval_stream.approval_stream_outcomes(spark, str(data), root)
    assert _same(again, batch)


def test_gate_settles_only_what_is_final(spark, small_dir, tmp_path):
    root, as_of = str(tmp_path / "gate"), dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    early = approval_stream.approval_stream_outcomes(spark, small_dir, root, as_of=as_of)
    assert not early.isEmpty() and early.where("outcome = 'PENDING_HUMAN_APPROVAL'").isEmpty()
    assert early.exceptAll(approval.approval_resolution(spark, small_dir, as_of)).isEmpty()
    late = approval_stream.approval_stream_outcomes(spark, small_dir, root)
    assert _same(late, approval.approval_resolution(spark, small_dir, approval_stream.END_OF_TIME))


def test_intake_reads_only_the_ledger_partitions_it_needs(spark, small_dir, tmp_path):
    from tests.test_plans import plan_text

    root = str(tmp_path / "intake")
    intake.rfq_batch_decisions(spark, small_dir, root)
    inbox = spark.read.parquet(f"{small_dir}/rfq_inbox.parquet")
    request = spark.createDataFrame([(True, intake.request_ledger(spark, small_dir, root).first().rfq_id)], "is_valid boolean, rfq_id string")
    stored = intake.stored_requests(spark, root, request)
    [partitions] = [line for line in plan_text(stored).splitlines() if line.startswith("PartitionFilters")]
    assert "bucket" in partitions and len(stored.inputFiles()) >= 1
    assert stored.select("bucket").distinct().count() == 1 and not inbox.isEmpty()
