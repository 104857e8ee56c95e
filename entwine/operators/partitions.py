"""A table kept as versioned partitions, so an update rewrites only the partitions it touches.

Layout: ``<root>/epoch=<e>/<column>=<value>/`` holds partition ``value`` as written at epoch
``e``. ``<root>/_removed/epoch=<e>/`` lists partitions the epoch removed, and
``<root>/_max/epoch=<e>/`` records a running maximum of one id column. Only epochs the caller
reports as committed are read; a partition's current version is the one from the latest
committed epoch that wrote or removed it. Readers never see a half-written update, and an update
that touches a few partitions reads and rewrites only those. The driver lists folders (one per
partition and epoch), never data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class VersionedPartitions:
    def __init__(self, spark: SparkSession, root: str, column: str, key: Column | None = None,
                 id_column: str | None = None):
        """``column`` names the partition; ``key`` computes it when it is not a table column
        (a hash bucket, say); ``id_column`` is the column whose running maximum is kept."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.column = column
        self.key = key
        self.id_column = id_column

    # ---- naming ------------------------------------------------------------------------------

    def _dir(self, value) -> str:
        escape = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog \
            .ExternalCatalogUtils.escapePathName
        return f"{self.column}={escape(str(value))}"

    def partition_key(self) -> Column:
        return self.key if self.key is not None else F.col(self.column)

    def written(self, epoch: int) -> bool:
        return _exists(self.spark, f"{self.root}/epoch={epoch}/_SUCCESS")

    # ---- reading -----------------------------------------------------------------------------

    def _current(self, committed: list[int], wanted: set[str] | None = None) -> dict[str, int]:
        latest: dict[str, int | None] = {}
        for epoch in sorted(committed):
            folder = f"{self.root}/epoch={epoch}"
            # Buckets are few, but a table may hold any number of other partitions, so only the wanted ones are looked up.
            listed = wanted is None or self.key is not None
            for name in _children(self.spark, folder) if listed else [n for n in wanted if _exists(self.spark, f"{folder}/{n}")]:
                if name.startswith(f"{self.column}="):
                    latest[name] = epoch
            removed = f"{self.root}/_removed/epoch={epoch}"
            if _exists(self.spark, f"{removed}/_SUCCESS"):
                for row in self.spark.read.parquet(removed).collect():
                    latest[row.dir] = None
        return {name: e for name, e in latest.items() if e is not None}

    def read(self, committed: list[int], schema, values: list | None = None) -> DataFrame:
        """The current rows, or those of the given partition values."""
        wanted = None if values is None else {self._dir(v) for v in values}
        current = self._current(committed, wanted)
        if wanted is not None:
            current = {n: e for n, e in current.items() if n in wanted}
        paths = [f"{self.root}/epoch={e}/{n}" for n, e in sorted(current.items())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self._files(paths, schema)

    def _files(self, paths: list[str], schema) -> DataFrame:
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths).select(*schema.fieldNames())

    def touched(self, rows: DataFrame) -> list:
        """The partition values of ``rows`` (one value per partition reaches the driver)."""
        return [r.k for r in rows.select(self.partition_key().alias("k")).distinct().collect()]

    # ---- writing -----------------------------------------------------------------------------

    def write(self, table: DataFrame, epoch: int, removed: list | None = None,
              replace: bool = False) -> None:
        """Write whole partitions as the epoch's version of them; ``removed`` partitions vanish.

        An epoch folder is written once: writing it again fails, unless ``replace`` is set by a
        caller retrying its own uncommitted epoch (a stream replaying a micro-batch).
        """
        mode = "overwrite" if replace else "errorifexists"
        if self.key is not None:
            table = table.withColumn(self.column, self.key)
        (table.write.mode(mode).partitionBy(self.column)
         .parquet(f"{self.root}/epoch={epoch}"))
        if removed:
            dirs = [(self._dir(v),) for v in removed]
            self.spark.createDataFrame(dirs, "dir string").coalesce(1).write.mode(mode) \
                .parquet(f"{self.root}/_removed/epoch={epoch}")

    def max_id(self, committed: list[int]) -> int | None:
        """The running maximum of the id column as of the newest committed epoch that kept one."""
        done = [e for e in sorted(committed) if _exists(self.spark, f"{self.root}/_max/epoch={e}/_SUCCESS")]
        if not done:
            return None
        return self.spark.read.parquet(f"{self.root}/_max/epoch={done[-1]}").first()["max_id"]

    def record_max_id(self, epoch: int, value: int | None, replace: bool = False) -> None:
        self.spark.createDataFrame([(value,)], "max_id bigint").coalesce(1) \
            .write.mode("overwrite" if replace else "errorifexists") \
            .parquet(f"{self.root}/_max/epoch={epoch}")

    def write_tracked(self, table: DataFrame, epoch: int, committed: list[int], schema,
                      removed: list | None = None, replace: bool = False) -> DataFrame:
        """Write, read the written partitions back, and record the new running maximum id."""
        before = self.max_id(committed)
        self.write(table, epoch, removed, replace)
        written = self._files([f"{self.root}/epoch={epoch}"], schema)
        top = written.agg(F.max(self.id_column)).first()[0] if self.id_column else None
        values = [v for v in (before, top) if v is not None]
        self.record_max_id(epoch, max(values) if values else None, replace)
        return written


DEFAULT_BUCKETS = 64


def identity_buckets(spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS) -> VersionedPartitions:
    """An entity table in identity-hash buckets: (subtype, canonical_name) decides the bucket."""
    bucket = F.pmod(F.xxhash64("subtype", "canonical_name"), F.lit(buckets)).cast("int")
    return VersionedPartitions(spark, root, "bucket", key=bucket, id_column="object_id")
