"""A stored table with one row per key, kept current by deliveries.

Rows are split into buckets by a hash of their key. A delivery adds a part to
each bucket that its keys fall in, and reading picks the newest row among a
bucket's parts. Whenever ``FAN`` parts of a bucket have come through equally
many such steps, they are put together as one, so a row is rewritten a few
times (the logarithm of the number of deliveries), not at every delivery. What
the table holds is stated by a log with one small entry per delivery: the
folders of every bucket, with how often they were put together. An entry appears
under its final name in one step, after all its files are written. A stop
half-way therefore leaves the table as it was, and a delivery that the log
names already is not merged again.

    <root>/log/000007                       which folders hold which bucket
    <root>/data/<delivery>-<id>/bucket=12   delivered rows of one bucket
    <root>/data/<delivery>-<id>-together    parts put together after that delivery
    <root>/rejected/<delivery>-<id>         delivered rows without a key
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"
FAN = 32


@dataclass
class Version:
    """What the table holds after a delivery."""

    number: int = 0
    deliveries: list[str] = field(default_factory=list)
    buckets: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    rejected: list[str] = field(default_factory=list)
    schema: dict | None = None
    count: int = 0


class KeyedStore:
    """The table under ``root``: of each key the row that is largest in ``newest``, then in all columns in order.

    Missing values count as smallest and NaN as largest. ``buckets`` is fixed
    by the first delivery; choose it so that a bucket fits one task. One
    writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, newest: Sequence[str], buckets: int = 64):
        self.spark, self.root, self.key, self.newest, self.count = spark, root.rstrip("/"), key, list(newest), buckets
        self._made: set[tuple[str, str]] = set()

    # The log

    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def version(self) -> Version:
        """The newest complete entry of the log."""
        files = self._files()
        if not files.exists(self._path("log")):
            return Version()
        names = sorted(x.getPath().getName() for x in files.listStatus(self._path("log")) if x.getPath().getName().isdigit())
        if not names:
            return Version()
        text = self.spark.read.text(f"{self.root}/log/{names[-1]}", wholetext=True).first()[0]
        version = Version(**json.loads(text))
        # A log written when every bucket was one folder names just that.
        version.buckets = {b: [(x, 0)] if isinstance(x, str) else [tuple(p) for p in x] for b, x in version.buckets.items()}
        return version

    def _commit(self, version: Version) -> None:
        files, draft = self._files(), self._path("log", f"draft-{uuid.uuid4().hex}")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(vars(version)).encode()))
        stream.close()
        final = self._path("log", f"{version.number:06d}")
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"another writer has made version {version.number} of {self.root}")

    # The rows

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(self.count)).cast("int"))

    def _chosen(self, rows: DataFrame) -> DataFrame:
        """One row per key; map tasks choose among their own rows first, so a frequent key never travels whole."""
        columns = [c for c in rows.columns if c != BUCKET]
        ranked = F.struct(*self.newest, *[c for c in columns if c not in (self.key, *self.newest)])
        chosen = rows.groupBy(BUCKET, self.key).agg(F.max(ranked).alias("_row"))
        return chosen.select(BUCKET, *[self.key if c == self.key else f"_row.{c}" for c in columns])

    def _stored(self, version: Version, parts: Sequence[tuple[str, str]]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = [f"{self.root}/data/{folder}/bucket={b}" for folder, b in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The whole table as the last delivery left it; read it again after the next one."""
        version = self.version()
        if version.schema is None:
            raise ValueError(f"nothing has been delivered to {self.root}")
        stored = self._stored(version, [(folder, b) for b, parts in version.buckets.items() for folder, _ in parts])
        if all(len(parts) == 1 for parts in version.buckets.values()):
            return stored
        self.count = version.count
        return self._chosen(self._placed(stored)).drop(BUCKET)

    def rejected(self) -> DataFrame:
        """All delivered rows without a key."""
        version = self.version()
        paths = [f"{self.root}/rejected/{name}" for name in version.rejected]
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(*paths)

    def merge(self, delivery: str, rows: DataFrame) -> bool:
        """Merge a delivery into the table; False if the log shows that it was merged before."""
        version = self.version()
        if delivery in version.deliveries:
            return False
        self.count = version.count or self.count
        folder = f"{delivery}-{uuid.uuid4().hex[:12]}"
        rows.where(F.col(self.key).isNull()).write.parquet(f"{self.root}/rejected/{folder}")
        new = self._placed(rows.where(F.col(self.key).isNotNull()))
        touched = self._write(self._chosen(new).repartition(BUCKET), folder)
        schema = version.schema or json.loads(rows.schema.json())
        log = [*version.deliveries, delivery], dict(version.buckets), [*version.rejected, folder]
        version = Version(version.number + 1, *log, schema, self.count)
        together, replaced = f"{folder}-together", []
        for b in touched:
            parts, level = [*version.buckets.get(b, []), (folder, 0)], 0
            while len(parts) >= FAN and all(x == level for _, x in parts[-FAN:]):
                replaced += [(name, b) for name, _ in parts[-FAN:] if name != together]
                parts, level = [*parts[:-FAN], (together, level + 1)], level + 1
            version.buckets[b] = parts
        if replaced:
            stored = self._placed(self._stored(version, replaced))
            self._write(self._chosen(stored.repartition(BUCKET)), together)
        self._commit(version)
        self._made |= {(folder, b) for b in touched} | {(together, b) for _, b in replaced}
        self._drop([x for x in replaced if x in self._made])
        return True

    def _write(self, rows: DataFrame, folder: str) -> list[str]:
        """Write rows as parts of their buckets, and say which buckets got one."""
        rows.withColumnRenamed(BUCKET, "bucket").write.partitionBy("bucket").parquet(f"{self.root}/data/{folder}")
        names = [x.getPath().getName() for x in self._files().listStatus(self._path("data", folder))]
        return sorted(x.removeprefix("bucket=") for x in names if x.startswith("bucket="))

    def _drop(self, replaced: list[tuple[str, str]]) -> None:
        """Delete parts of buckets that this object wrote and has since put together."""
        for folder, bucket in replaced:
            self._files().delete(self._path("data", folder, f"bucket={bucket}"), True)
            self._made.discard((folder, bucket))
