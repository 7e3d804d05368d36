"""Per-run outputs published together through a commit log.

A job run writes each of its outputs (new snapshot, appended audit rows,
quarantined rows, violations) into a folder of its own attempt,
``<root>/<output>/run_id=<id>/attempt=<a>``. Only then does it append one row to
``<root>/commits/run_id=<id>`` naming that attempt. Readers see a run's outputs
only once its commit row exists, and only the committed attempt's files, so the
outputs appear together or not at all. A rerun of a committed run id returns the
published result without writing again. A rerun after a failure writes a fresh
attempt and leaves the failed attempt's files untouched (nothing is deleted; an
operator may remove uncommitted attempts).

Everything is plain Parquet written by Spark, so the store works on any shared file
system the cluster uses for ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("outputs", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)


class RunStore:
    """Outputs of one job, versioned by run id and published by a commit row.

    Each instance is one attempt: everything it writes goes to its own attempt
    folders, which it may replace while it runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attempt = uuid.uuid4().hex

    def path(self, output: str, run_id: str, attempt: str | None = None) -> str:
        return f"{self.root}/{output}/run_id={run_id}/attempt={attempt or self.attempt}"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def committed_attempts(self) -> dict[str, str]:
        """Run id to its published attempt (the first committed, should two exist)."""
        commits = self._commits()
        if commits is None:
            return {}
        rows = commits.groupBy("run_id").agg(F.min_by("attempt", "committed_at").alias("attempt")).collect()
        return {r.run_id: r.attempt for r in rows}

    def is_committed(self, run_id: str) -> bool:
        commits = self._commits()
        if commits is None:
            return False
        return not commits.where(F.col("run_id") == run_id).isEmpty()

    def _holding(self, output: str) -> DataFrame | None:
        commits = self._commits()
        return None if commits is None else commits.where(F.array_contains(F.split("outputs", ","), output))

    def newest_with(self, output: str) -> str | None:
        """The committed run with the largest id that published ``output``."""
        commits = self._holding(output)
        return None if commits is None else commits.agg(F.max("run_id")).first()[0]

    def attempts_with(self, output: str, after: str | None = None) -> dict[str, str]:
        """Committed runs that published ``output``, with their attempts; only ids larger than ``after``."""
        commits = self._holding(output)
        if commits is None:
            return {}
        newer = commits.where(F.col("run_id") > after) if after else commits
        return {r["run_id"]: r["attempt"] for r in newer.groupBy("run_id").agg(F.min_by("attempt", "committed_at").alias("attempt")).collect()}

    def committed_runs(self) -> list[str]:
        return sorted(self.committed_attempts())

    def last_committed(self) -> str | None:
        """The run committed last; runs committed at the same time are ordered by id."""
        commits = self._commits()
        last = None if commits is None else commits.orderBy(F.desc("committed_at"), F.desc("run_id")).first()
        return last["run_id"] if last else None

    def write(self, output: str, run_id: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write one output of a run into this attempt's folder and read it back."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(output, run_id))
        return self.spark.read.schema(df.schema).parquet(self.path(output, run_id))

    def read(self, output: str, run_id: str, schema: T.StructType) -> DataFrame:
        """An output of a run: the committed attempt's, or else this attempt's own."""
        attempt = self.committed_attempts().get(run_id, self.attempt)
        return self.spark.read.schema(schema).parquet(self.path(output, run_id, attempt))

    def commit(self, run_id: str, outputs: list[str], at: datetime) -> None:
        row = self.spark.createDataFrame([(at, ",".join(outputs), self.attempt, run_id)], COMMIT_SCHEMA)
        row.drop("run_id").coalesce(1).write.mode("append").parquet(f"{self.root}/commits/run_id={run_id}")

    def write_runs(self, output: str, df: DataFrame, gather: bool = True) -> set[str]:
        """Write an output of many runs at once, given by a column run_id; returns the runs that have rows.

        A run's rows are brought together in few files, but a run too large for one task gets several.
        Without ``gather`` every task writes its own rows, which spares their exchange.
        """
        attempts = (df.hint("rebalance", "run_id") if gather else df).withColumn("attempt", F.lit(self.attempt))
        attempts.write.mode("append").partitionBy("run_id", "attempt").parquet(f"{self.root}/{output}")
        found = self.spark.read.schema("run_id string, attempt string").parquet(f"{self.root}/{output}").where(F.col("attempt") == self.attempt)
        return {r["run_id"] for r in found.select("run_id").distinct().collect()}

    def commit_runs(self, outputs: dict[str, list[str]], at: datetime) -> None:
        """Make many runs visible at once, each with its outputs."""
        rows = [(at, ",".join(names), self.attempt, run_id) for run_id, names in outputs.items()]
        if rows:
            commits = self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
            commits.write.mode("append").partitionBy("run_id").parquet(f"{self.root}/commits")

    def read_published(self, output: str, schema: T.StructType) -> DataFrame:
        """All committed runs of an output (an append-only log), with their run_id.

        A committed run whose folder is missing is an error, never an empty log.
        """
        return self.read_attempts(output, self.attempts_with(output), schema)

    def read_attempts(self, output: str, attempts: dict[str, str], schema: T.StructType) -> DataFrame:
        """An output of several runs, given as run ids with their attempts, with a column run_id."""
        full = T.StructType(list(schema.fields) + [T.StructField("run_id", T.StringType())])
        if not attempts:
            return self.spark.createDataFrame([], full)
        with_attempt = T.StructType(list(full.fields) + [T.StructField("attempt", T.StringType())])
        df = self.spark.read.schema(with_attempt).option("basePath", f"{self.root}/{output}").parquet(
            *[self.path(output, run, attempt) for run, attempt in sorted(attempts.items())]
        )
        return df.drop("attempt")


def publish(
    store: RunStore,
    run_id: str,
    outputs: dict[str, DataFrame],
    at: datetime,
    gates: tuple[str, ...] = (),
    partition_by: dict[str, list[str]] | None = None,
) -> dict[str, DataFrame]:
    """Write every output of a run, then commit it unless a gate output has rows.

    Outputs are written in the given order (put the snapshot last) and read back,
    which also cuts their lineage. Gates are violation outputs: any row in one
    blocks the commit, so nothing of the run becomes visible. Returns the written
    outputs as DataFrames read from storage.
    """
    written = {}
    for name, df in outputs.items():
        written[name] = store.write(name, run_id, df, (partition_by or {}).get(name))
    if all(written[g].isEmpty() for g in gates):
        store.commit(run_id, list(outputs), at)
    return written
