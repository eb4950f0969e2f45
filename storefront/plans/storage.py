"""Where jobs write their tables: the cluster's shared checkpoint folder.

Written tables and checkpoints must live on storage that every executor and
a restarted driver can reach, so the root is the session's
``spark.checkpoint.dir``. Only a local session without one gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="storefront-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), "storefront", *parts])


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole content of the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_catalog_table(df: DataFrame, database: str, name: str) -> DataFrame:
    """Write ``df`` as the whole content of a table of Spark's catalog and read it back.

    Its files lie in the shared folder, so a catalog that was lost can be filled anew over them.
    """
    path = output_path(df.sparkSession, "catalog", database, name)
    df.write.mode("overwrite").option("path", path).saveAsTable(f"`{database}`.`{name}`")
    return df.sparkSession.table(f"`{database}`.`{name}`")
