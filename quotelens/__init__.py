"""Quote analytics and margin governance as Spark DataFrame jobs.

Subpackages:

* ``functions`` -- Column expressions (text cleaning, pricing formulas, JSON and hash helpers).
* ``sources``   -- declared table schemas, table readers, landed-file parsing and table sinks.
* ``operators`` -- DataFrame -> DataFrame building blocks (staging, margins, reports, checks,
  RFQ decisions, draft guardrails, approvals, telemetry, metrics).
* ``plans``     -- end-to-end jobs over a table folder, including the ones that write tables.
* ``streaming`` -- Structured Streaming versions of the intake, summary and approval jobs.
"""

from quotelens.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
