"""Tables that are written together and become visible together.

A job has more than one output: results, warnings, timeouts, late rows. Here each
output is a table of its own under one folder. A run writes its rows as a new part
of every table, then a single commit row that names the part. Readers follow the
commits only, so they see all that a finished run wrote and nothing of a stopped one.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens import storage

COMMITS = "commits"
COMMITS_SCHEMA = "version long, load string, schemas map<string, string>, part string"


class TableSet:
    """The tables under ``root``.

    :meth:`add` lets them grow, :meth:`replace` starts them anew. Parts that are no
    longer shown stay in storage, so readers that have begun can finish.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def _commits(self) -> DataFrame:
        path = os.path.join(self.root, COMMITS)
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], COMMITS_SCHEMA)
        return self.spark.read.schema(COMMITS_SCHEMA).parquet(path)

    def _version(self) -> int:
        return self._commits().agg(F.max("version")).first()[0] or 0

    def _shown(self) -> DataFrame:
        """What readers follow: the latest version's commits, one row for each load.

        If two writers commit the same load, all readers take the same one of them.
        """
        return (self._commits().filter(F.col("version") == self._version()).groupBy("load")
                .agg(F.min("part").alias("part"), F.min_by("schemas", "part").alias("schemas")))

    def _write(self, version: int, load: str, outputs: dict[str, DataFrame]) -> None:
        if COMMITS in outputs:
            raise ValueError(f"{COMMITS} can't be the name of a table")
        part = f"p{uuid.uuid4().hex}"
        for table, rows in outputs.items():
            rows.write.parquet(os.path.join(self.root, table, f"part={part}"))
        schemas = {table: rows.schema.json() for table, rows in outputs.items()}
        # One row in one file, which appears under its name when it is complete.
        self.spark.createDataFrame([(version, load, schemas)], COMMITS_SCHEMA.rpartition(",")[0]) \
            .coalesce(1).write.parquet(os.path.join(self.root, COMMITS, f"part={part}"))

    def has(self, load: str) -> bool:
        """Whether ``load`` has been added."""
        return not self._shown().filter(F.col("load") == load).isEmpty()

    def add(self, load: str, outputs: dict[str, DataFrame]) -> bool:
        """Add rows to the tables, once for each name of a load.

        Returns False, and writes nothing, if the load was added before.
        """
        if self.has(load):
            return False
        self._write(self._version(), load, outputs)
        return True

    def replace(self, outputs: dict[str, DataFrame]) -> None:
        """Show these rows, and no others, from now on."""
        self._write(self._version() + 1, "", outputs)

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """A table as the finished runs left it.

        Before any has written it, it is empty if a schema is given and an error if not.
        """
        shown = self._shown().select("part", F.col("schemas")[table].alias("schema")).filter("schema is not null")
        latest = shown.agg(F.max_by("schema", "part")).first()[0]
        if latest:
            # One short name for each load comes to the driver, as file names do in any scan.
            paths = [os.path.join(self.root, table, f"part={c.part}") for c in shown.select("part").sort("part").collect()]
            return self.spark.read.schema(StructType.fromJson(json.loads(latest))).parquet(*paths)
        if schema is None:
            raise LookupError(f"no finished run has written {table} under {self.root}")
        return self.spark.createDataFrame([], schema)
