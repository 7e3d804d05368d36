"""Declared schemas, typed table reads, namespace copies and the per-run output store."""
