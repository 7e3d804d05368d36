"""Reading tables under their declared schemas, and copying them between namespaces."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from syncwright.session import checkpoint_root
from syncwright.sources.schemas import SPECS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of ``root`` under its declared schema.

    The schema is given to the reader, so nothing is inferred, and filters and
    column selections applied later push down into the Parquet scan.
    """
    spec = SPECS[name]
    return spark.read.schema(spec.schema).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder, and read from there.

    Its plan runs once, however many consumers the result has, and a lost executor costs no more than
    the tasks it was running. Wide intermediate rows are read once or twice only, so they are packed
    tightly to spare the shared folder.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def copy_to_namespace(spark: SparkSession, tables: dict[str, DataFrame], namespace: str, location: str) -> dict[str, str]:
    """Copy DataFrames unchanged into catalog tables of another namespace.

    The namespace (a catalog database) is created at ``location`` if absent. Each
    copy is written as Parquet to a fresh folder under it and registered as an
    external table, replacing only the catalog entry of an earlier copy (its files
    stay). Rows, column names and types are kept as they are. Returns the
    qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    copy_id = uuid.uuid4().hex
    names = {}
    for name, df in tables.items():
        qualified = f"`{namespace}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        df.write.format("parquet").option("path", f"{location.rstrip('/')}/{name}/copy={copy_id}").saveAsTable(qualified)
        names[name] = qualified
    return names
