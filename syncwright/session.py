"""Session helpers: a local session for development and the shared output folder.

Jobs that write (reports, audit logs, quarantine tables, stream state) put their
files under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings that matter for the jobs here: adaptive execution re-plans joins from
# runtime sizes, splits skewed join partitions and coalesces small shuffle outputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Stream state (per-key registers, seen change seqs) grows with the keys; RocksDB
    # keeps it off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "syncwright") -> SparkSession:
    """A local session for development, tests and timing runs (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only when a local session names none is a fresh local folder created and registered as the
    checkpoint folder; on a cluster that is an error.
    """
    # The setting comes first: the folder that Spark makes below it is another one in each session,
    # and a rerun must find what earlier sessions published.
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(configured)
        configured = spark.sparkContext.getCheckpointDir() or configured
    return configured.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Output folder of a job over the given inputs, inside the checkpoint folder.

    The inputs' paths are hashed into the folder name so that the same job over two
    different input sets never shares published runs.
    """
    digest = hashlib.sha1("|".join(os.path.abspath(p) if "://" not in p else p for p in inputs).encode()).hexdigest()[:12]
    from syncwright import __version__

    return f"{checkpoint_root(spark)}/syncwright-{__version__}/{job}/{digest}"
