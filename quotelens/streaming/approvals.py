"""Streaming approval gate: hold each queued quote until a valid decision or its deadline,
then commit exactly one outcome.

The inbox and the approval records are two streams that only collect what arrived. Outcomes are settled
after both have caught up, by the caller's clock and never by times found in the data, so the
order in which files arrive changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.operators import approvals as gate
from quotelens.operators import rfq
from quotelens.policy import DEFAULT_POLICY, Policy
from quotelens.session import source_scoped_dir
from quotelens.sources.schemas import TABLES
from quotelens.sources.tables import read_table, read_written, stream_table

OUTCOME_SCHEMA = "rfq_id string, decision_code string, outcome string, deciding_approval_id string"
REQUEST_SCHEMA = ("rfq_id string, message_id bigint, is_valid boolean, received_at timestamp, payload_hash string, "
                  "calculation_version string, decision_code string")
END_OF_TIME = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def request_stream(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None,
                   policy: Policy = DEFAULT_POLICY):
    """Decide each delivered request on its own and append the valid ones to the gate's requests.

    Nothing depends on other deliveries here; which of them came first is settled later. The file
    sink's own log makes the result exactly-once across restarts.
    """
    inbox = stream_table(spark, base_dir, "rfq_inbox", max_files)
    decided = rfq.decided_requests(inbox, read_table(spark, base_dir, "products"), policy, ("received_at",))
    columns = [c.split()[0] for c in REQUEST_SCHEMA.split(", ")]
    return decided.where("is_valid").select(*columns).writeStream.format("parquet").option("path", f"{root}/requests").option(
        "checkpointLocation", f"{root}/_checkpoint_requests")


def record_stream(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None):
    """Append the approval records as they arrive."""
    return stream_table(spark, base_dir, "approvals", max_files).writeStream.format("parquet").option("path", f"{root}/records").option(
        "checkpointLocation", f"{root}/_checkpoint_records")


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_written(spark, f"{root}/outcomes", OUTCOME_SCHEMA)


def settle(spark: SparkSession, root: str, as_of: dt.datetime = END_OF_TIME, policy: Policy = DEFAULT_POLICY) -> None:
    """Commit the outcome of every quote that is final at ``as_of``.

    A valid human decision is final, and so is any outcome once the deadline has passed. Quotes that have
    an outcome are skipped, so a settling that was cut short is completed by the next one.
    """
    requests = read_written(spark, f"{root}/requests", REQUEST_SCHEMA)
    records = read_written(spark, f"{root}/records", TABLES["approvals"])
    deadline = F.col("received_at") + F.make_interval(hours=F.lit(policy.approval_window_hours))
    waiting = gate.queued_requests(requests).withColumn("approval_deadline", deadline).join(
        outcomes(spark, root).select("rfq_id"), "rfq_id", "left_anti")
    resolved = gate.resolve_approvals(waiting, records, as_of)
    final = F.col("outcome").isin(gate.APPROVED, gate.REJECTED) | (F.lit(as_of).cast("timestamp") > F.col("approval_deadline"))
    resolved.join(waiting.select("rfq_id", "approval_deadline"), "rfq_id").where(final).select(
        "rfq_id", "decision_code", "outcome", "deciding_approval_id").write.mode("append").parquet(f"{root}/outcomes")


def approval_stream_outcomes(spark: SparkSession, base_dir: str, root: str | None = None, max_files: int | None = None,
                             as_of: dt.datetime = END_OF_TIME) -> DataFrame:
    """Take in everything that arrived since the last run, then settle what is final at ``as_of``.

    A live gate runs this on a schedule with the current time. The default replays history: time has then
    passed every deadline, and each queued quote has its outcome.
    """
    root = root or source_scoped_dir(spark, "approval_stream", base_dir)
    for stream in (request_stream, record_stream):
        stream(spark, base_dir, root, max_files).trigger(availableNow=True).start().awaitTermination()
    settle(spark, root, as_of)
    return outcomes(spark, root)
