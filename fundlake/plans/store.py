"""Where a run's tables live.

Tables of a run go under a fresh folder inside the shared location the
cluster names in ``spark.checkpoint.dir``, so every executor and any restarted
job sees the same files.  A session on one machine may leave it unset; its
tables then go to the SQL warehouse directory.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


class TableStore:
    """Paths of the named tables of one run."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> TableStore:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return cls(f"{shared_root(spark)}/fundlake/{label}-{stamp}-{uuid.uuid4().hex[:10]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, label: str) -> TableStore:
        return TableStore(f"{self.root}/{label}")
