"""Column-level helpers: null-safe comparison and rate text parsing."""
