"""Tables of one row per key that micro-batches update, on plain Parquet files.

Rows are dealt into buckets. A batch writes the buckets that it changes anew,
into a folder of its own, and last of all a record that names the current
folder of every bucket. Readers follow the newest record. A batch that stops at
any point before that leaves the table as it was, and a batch applied again
after its record is there changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 32
# Replaced buckets and records stay for so many further batches, for readers that still use them.
KEPT_BATCHES = 10


def _remove_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class KeyedTable:
    """A stored table with one row per key, for one writer and any number of readers.

    ``combine`` gives, for each column that is no key, the aggregate that joins
    its stored value with the values that a batch brings. Keys that batches tend
    to change together should share a bucket, as only changed buckets are
    written: ``near`` is the expression that decides it, the whole key if None.
    NULL is an ordinary key value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: T.StructType,
        values: T.StructType,
        combine: Mapping[str, Callable[[str], Column]],
        near: Column | None = None,
        buckets: int = BUCKETS,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys.names
        self.schema = T.StructType([*keys.fields, *values.fields])
        self.combined = [combine[f.name](f.name).cast(f.dataType).alias(f.name) for f in values]
        near = F.xxhash64(*self.keys) if near is None else F.xxhash64(near)
        self.bucket = F.pmod(near, F.lit(buckets)).cast("int") if self.keys else F.lit(0)
        self._replaced: list[tuple[int, str]] = []
        self._written: set[str] = set()

    def _newest(self) -> tuple[int, dict[int, str]]:
        """The last batch recorded, -1 if none, and the folder of each bucket."""
        try:
            records = self.spark.read.schema("batch_id long, folders map<int, string>").parquet(f"{self.path}/records/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, {}
        newest = records.orderBy(F.desc("batch_id")).first()
        return tuple(newest) if newest else (-1, {})

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """The table as the last finished batch left it."""
        return self._rows(sorted(self._newest()[1].values()))

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Combines ``changes`` with the stored rows of their keys, once for each ``batch_id``."""
        last, folders = self._newest()
        if batch_id <= last:
            return
        changes = changes.select(*self.schema.names).withColumn("bucket", self.bucket).persist()
        changed = [row.bucket for row in changes.select("bucket").distinct().collect()]
        if not changed:
            return
        stored = self._rows([folders[b] for b in changed if b in folders]).withColumn("bucket", self.bucket)
        target = f"{self.path}/rows/{batch_id}-{uuid.uuid4().hex[:12]}"
        merged = stored.unionByName(changes).groupBy("bucket", *self.keys).agg(*self.combined)
        merged.write.partitionBy("bucket").parquet(target)
        changes.unpersist()
        written = {b: f"{target}/bucket={b}" for b in changed}
        self._publish(batch_id, folders | written)
        self._written.update(written.values())
        self._tidy(batch_id, [folders[b] for b in changed if b in folders])

    def _publish(self, batch_id: int, folders: dict[int, str]) -> None:
        record = f"{self.path}/records/{batch_id}-{uuid.uuid4().hex[:12]}"
        named = F.create_map(*[F.lit(x) for pair in folders.items() for x in pair])
        row = self.spark.range(0, 1, 1, 1).select(F.lit(batch_id).alias("batch_id"), named.alias("folders"))
        row.write.parquet(record)
        self._written.add(record)
        self._replaced.append((batch_id + 1, record))

    def _tidy(self, batch_id: int, replaced: list[str]) -> None:
        """Removes what this object wrote and later batches replaced; folders of earlier runs stay."""
        self._replaced += [(batch_id, folder) for folder in replaced]
        old = [folder for since, folder in self._replaced if since <= batch_id - KEPT_BATCHES]
        self._replaced = [(since, folder) for since, folder in self._replaced if since > batch_id - KEPT_BATCHES]
        for folder in self._written.intersection(old):
            _remove_folder(self.spark, folder)
            self._written.remove(folder)


class KeyedTotals(KeyedTable):
    """A ``KeyedTable`` of whole-number totals, to which each batch adds its own."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: T.StructType,
        totals: list[str],
        near: Column | None = None,
        buckets: int = BUCKETS,
    ):
        values = T.StructType([T.StructField(name, T.LongType()) for name in totals])
        super().__init__(spark, path, keys, values, dict.fromkeys(totals, F.sum), near, buckets)
