"""Audit jobs over the approval, generation and audit ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens.operators import audit, rfq
from quotelens.plans.observability import incomplete_traces
from quotelens.sources.tables import read_table


def persistence_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.persistence_audit(read_table(spark, base_dir, "audit_events"), read_table(spark, base_dir, "approvals"))


def audit_log_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    validated = rfq.validate_rfqs(read_table(spark, base_dir, "rfq_inbox"))
    return audit.audit_log_gaps(validated, *(read_table(spark, base_dir, name) for name in ("generations", "approvals", "audit_events")))


def safety_assertions(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.safety_assertions(read_table(spark, base_dir, "generations"), read_table(spark, base_dir, "spans"),
                                   incomplete_traces(spark, base_dir), persistence_audit(spark, base_dir))
