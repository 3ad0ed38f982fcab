"""Structured Streaming jobs: the live CFO summary, RFQ intake with hourly counts, and the
approval gate. Each job resumes from its checkpoint and commits every micro-batch once."""
