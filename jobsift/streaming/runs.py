"""A keyed table that a stream keeps up to date, stored as merged runs.

Every micro-batch writes its own rows as one run.  Whenever ``fanout`` runs of
a level are complete they are merged into one run of the next level, so a row
is rewritten once per level, and what a micro-batch writes follows its own
size, not that of the table.  Readers merge the few runs that are current.

A manifest written last makes a batch visible; it names the current runs.  A
batch that was stopped and is replayed writes the same runs again.  Runs that
no manifest needs any more are removed one batch later if the same job made
them; runs left by a job that was stopped stay until the table is rewritten.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FANOUT = 8


def current_runs(batches: int, fanout: int = FANOUT) -> list[tuple[int, int]]:
    """(level, last batch) of the runs that together hold the first ``batches``
    micro-batches, the longest first."""
    runs, at, level = [], 0, 0
    while fanout ** (level + 1) <= batches:
        level += 1
    for level in range(level, -1, -1):
        while at + fanout**level <= batches:
            at += fanout**level
            runs.append((level, at - 1))
    return runs


class RunTable:
    """One stored table, fed by one stream whose batch ids count from 0.

    ``merge`` turns rows into the rows to keep.  It must give the same result
    whether it is applied at once or to parts first.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], fanout: int = FANOUT
    ):
        self.spark, self.path, self.schema, self.merge, self.fanout = spark, path.rstrip("/"), schema, merge, fanout
        self._made: set[tuple[int, int]] = set()
        self._unused: set[tuple[int, int]] = set()

    def _run(self, level: int, last: int) -> str:
        return f"{self.path}/runs/level={level}/last={last}"

    def _read(self, runs: list[tuple[int, int]]) -> DataFrame:
        parts = [self.spark.read.schema(self.schema).parquet(self._run(*run)) for run in runs]
        return reduce(DataFrame.unionByName, parts)

    def _write(self, rows: DataFrame, run: tuple[int, int]) -> None:
        self.merge(rows.select(*self.schema.names)).write.mode("overwrite").parquet(self._run(*run))
        self._made.add(run)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the rows of one micro-batch into the table."""
        done = batch_id + 1
        self._write(rows, (0, batch_id))
        level = 1
        while done % self.fanout**level == 0:
            each = self.fanout ** (level - 1)
            self._write(self._read([(level - 1, done - 1 - i * each) for i in range(self.fanout)]), (level, batch_id))
            level += 1
        runs = current_runs(done, self.fanout)
        manifest = self.spark.createDataFrame([(batch_id, level, last) for level, last in runs], "batch BIGINT, level INT, last BIGINT")
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/manifests/{batch_id:012d}")
        self._remove(self._unused - set(runs))
        self._unused = self._made - set(runs)

    def _remove(self, runs: set[tuple[int, int]]) -> None:
        """Delete runs that this object wrote itself."""
        jvm, conf = self.spark._jvm, self.spark._jsparkSession.sessionState().newHadoopConf()
        for run in runs & self._made:
            folder = jvm.org.apache.hadoop.fs.Path(self._run(*run))
            folder.getFileSystem(conf).delete(folder, True)
            self._made.discard(run)

    def read(self) -> DataFrame:
        """The table as of the last complete micro-batch; empty before the first."""
        try:
            manifests = self.spark.read.option("recursiveFileLookup", True).schema("batch BIGINT, level INT, last BIGINT").parquet(f"{self.path}/manifests")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)
        newest = manifests.agg(F.max("batch")).first()[0]
        if newest is None:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self._read(current_runs(newest + 1, self.fanout)))
