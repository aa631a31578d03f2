"""Structured Streaming jobs that keep cleaned ledgers, reports and audits current."""
