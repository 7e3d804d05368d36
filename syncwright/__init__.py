"""syncwright: keep reporting tables in sync with their sources and record what changed.

The library is a set of DataFrame-to-DataFrame operators (merge, change feeds,
replica maintenance, audit trails, identity numbering, constraint checks) and the
jobs built from them. Everything runs as Spark plans: joins, aggregations and
windows that Catalyst optimizes and executors run in parallel.
"""

__version__ = "0.1.0"
