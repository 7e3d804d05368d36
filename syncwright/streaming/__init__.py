"""Structured Streaming jobs that keep replicas and audit logs current from change feeds."""
