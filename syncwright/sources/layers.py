"""Keyed tables kept as a base and layers of changed rows.

Plain Parquet has no row-level update. Rewriting a large table for a few changed rows costs as much as
all of its rows. Here each run writes only the rows it changed, as a layer of its own; readers put the
layers over the base. After some runs the layers are compacted into a new base, so a read never meets
more than a bounded number of them. Layers and bases are outputs of a ``RunStore``: they become visible
with their run's commit, together with whatever else the run publishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncwright.sources.runs import RunStore

REMOVED = "_removed"


def layer_rows(touched: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """A layer for the ``touched`` keys: their new ``rows``, and a mark for those that have none."""
    marked = rows.withColumn(REMOVED, F.lit(False))
    return marked.unionByName(touched.join(rows.select(key), key, "left_anti").withColumn(REMOVED, F.lit(True)), allowMissingColumns=True)


class LayeredTable:
    """A table named ``name`` in ``store`` with unique ``key``; ``start`` holds its rows before any run.

    Run ids must grow in text order. The current rows are those of the newest layer that has their key.
    """

    def __init__(self, store: RunStore, name: str, start: DataFrame, key: str):
        self.store, self.start, self.key = store, start, key
        self.base, self.layer = f"{name}_base", f"{name}_layer"
        self.layer_schema = T.StructType([*start.schema.fields, T.StructField(REMOVED, T.BooleanType())])

    def _over(self, base: DataFrame, layers: DataFrame) -> DataFrame:
        columns = self.start.columns
        newest = layers.groupBy(self.key).agg(F.max_by(F.struct(*[c for c in columns if c != self.key], REMOVED), "run_id").alias("row"))
        present = newest.where(~F.col(f"row.{REMOVED}"))
        rows = present.select(*[F.col(c) if c == self.key else F.col(f"row.{c}").alias(c) for c in columns])
        return base.join(newest.select(self.key), self.key, "left_anti").select(*columns).unionByName(rows)

    def _state(self) -> tuple[DataFrame, dict[str, str]]:
        """The newest base, and the runs with later layers and their attempts."""
        last = self.store.newest_with(self.base)
        base = self.store.read(self.base, last, self.start.schema) if last else self.start
        return base, self.store.attempts_with(self.layer, after=last)

    def current(self) -> DataFrame:
        """The rows after all committed runs."""
        base, later = self._state()
        return self._over(base, self.store.read_attempts(self.layer, later, self.layer_schema)) if later else base

    def write_layer(self, run_id: str, rows: DataFrame, compact_after: int | None = None) -> list[str]:
        """Write what a run changes; returns the outputs to commit with it.

        ``rows`` has the table's columns and ``_removed``, true for keys that leave. If ``compact_after``
        committed layers have gathered, the run also writes a new base with its own changes in it.
        """
        base, later = self._state()
        written = self.store.write(self.layer, run_id, rows.select(*self.layer_schema.fieldNames()))
        if compact_after is None or len(later) < compact_after:
            return [self.layer]
        layers = self.store.read_attempts(self.layer, later, self.layer_schema).unionByName(written.withColumn("run_id", F.lit(run_id)))
        self.store.write(self.base, run_id, self._over(base, layers))
        return [self.layer, self.base]

    def compact(self, run_id: str) -> list[str]:
        """Write the current rows as a new base, as a run of its own; returns the output to commit."""
        self.store.write(self.base, run_id, self.current())
        return [self.base]
