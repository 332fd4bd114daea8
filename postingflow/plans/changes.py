"""Tables that grow by committed changes.

A store is a folder of tables, each cut into partitions by a key.  A commit
writes only what changed, for all its tables, and takes effect when its
listing, written last, names the new files; a commit that was stopped half-way
is simply written again.  Where a partition has gathered too many layers of
changes, the commit merges it into one; files of other partitions stay as they
are.

Nothing is deleted: files that no listing names any more may be removed once no
reader needs them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from postingflow import schemas
from postingflow.plans.store import read_if_there

LISTING = "name string, part string, folder string, layer long"


@dataclass(frozen=True)
class Table:
    """How a table is kept.

    ``by`` are the columns whose values decide a row's partition: one of
    ``parts`` hash buckets, or with ``parts`` 0 one partition for each value.
    The rows that a commit has for a ``key`` replace all earlier rows of that
    key; without a key, rows are only added.  A partition is merged once it has
    more than ``layers`` layers; with 1, every commit rewrites the partitions
    that it touches.
    """

    schema: StructType
    by: tuple[str, ...]
    parts: int = 16
    key: tuple[str, ...] = ()
    layers: int = 16

    def part(self) -> Column:
        if self.parts:
            return F.pmod(F.xxhash64(*self.by), F.lit(self.parts)).cast("string")
        return F.coalesce(F.regexp_replace(F.col(self.by[0]).cast("string"), r"\W", "_"), F.lit("none"))

    @property
    def stored(self) -> StructType:
        """The columns on disk; all values may be null, in lists too."""
        columns = StructType([*self.schema.fields, StructField("_gone", BooleanType()), StructField("_layer", LongType())])
        return StructType.fromDDL(schemas.ddl(columns))


class ChangeStore:
    """The tables under ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, Table]):
        self.spark, self.path, self.tables = spark, path, tables
        commits = read_if_there(spark, f"{path}/_commits", LISTING)
        files = commits.inputFiles() if commits is not None else []
        self.last = max((int(f.split("/commit=")[1].split("/")[0]) for f in files), default=-1)
        rows = spark.read.schema(LISTING).parquet(f"{path}/_commits/commit={self.last}").collect() if files else []
        self.batches = {r.part: r.layer for r in rows if not r.name}
        self.listed = [tuple(r) for r in rows if r.name]

    def commit(
        self, batch: str, added: dict[str, DataFrame], gone: dict[str, DataFrame] | None = None,
        rewritten: dict[str, DataFrame] | None = None, after_write: Callable[[str], None] | None = None,
    ) -> bool:
        """Store the changes of a batch; False, and nothing stored, if the batch was committed before.

        ``gone`` has keys whose rows are to disappear unless ``added`` has new
        ones.  ``rewritten`` has the whole new content of partitions: of every
        partition that occurs in it, earlier rows are dropped.  ``after_write``
        is called with the name of each table once it is written.
        """
        if batch in self.batches:
            return False
        n, listed = self.last + 1, list(self.listed)
        for name in self.tables:
            table, new = self.tables[name], []
            if name in added:
                rows = added[name].withColumn("_gone", F.lit(False))
                if gone and name in gone:
                    left = gone[name].select(*table.key).distinct().join(added[name].select(*table.key), list(table.key), "left_anti")
                    rows = rows.unionByName(left.withColumn("_gone", F.lit(True)), allowMissingColumns=True)
                new = self._write(name, rows, n, "changes")
            if rewritten and name in rewritten:
                whole = self._write(name, rewritten[name].withColumn("_gone", F.lit(False)), n, "whole")
                parts = {part for _, part, *_ in whole}
                listed = [e for e in listed if e[0] != name or e[1] not in parts]
                new += whole
            listed += new
            depth = Counter(part for of, part, *_ in listed if of == name)
            full = {part for _, part, *_ in new if depth[part] > table.layers}
            if full:
                merged = self._rows(name, [e for e in listed if e[0] == name and e[1] in full])
                listed = [e for e in listed if e[0] != name or e[1] not in full] + self._write(name, merged, n, "merged")
            if after_write and (new or full):
                after_write(name)
        batches = {**self.batches, batch: n}
        rows = [*listed, *(("", b, "", at) for b, at in batches.items())]
        self.spark.createDataFrame(rows, LISTING).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/_commits/commit={n}")
        self.last, self.listed, self.batches = n, listed, batches
        return True

    def _write(self, name: str, rows: DataFrame, n: int, kind: str) -> list[tuple]:
        """Write rows by partition, large partitions in several files; their listing."""
        table, folder = self.tables[name], f"{self.path}/{name}/commit={n}/{kind}"
        if kind != "merged":  # merged rows keep the number of the commit that brought them
            rows = rows.withColumn("_layer", F.lit(n).cast("long"))
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in table.stored.fields])
        rows.withColumn("_part", table.part()).hint("rebalance", "_part").write.mode("overwrite").partitionBy("_part").parquet(folder)
        files = self.spark.read.schema(table.stored).parquet(folder).inputFiles()
        parts = sorted({f.split("/_part=")[1].split("/")[0] for f in files if "/_part=" in f})
        return [(name, part, f"{folder}/_part={part}", n) for part in parts]

    def _rows(self, name: str, listed: list[tuple], of: DataFrame | None = None) -> DataFrame:
        table = self.tables[name]
        if not listed:
            return self.spark.createDataFrame([], table.stored)
        rows = self.spark.read.schema(table.stored).parquet(*[folder for _, _, folder, _ in listed])
        if of is not None:
            rows = rows.join(of, list(table.by), "left_semi")
        if table.key and max(Counter(part for _, part, *_ in listed).values()) > 1:
            same = F.lit(True)
            for c in table.key:
                same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
            newest = rows.groupBy(*[F.col(c).alias(f"_of_{c}") for c in table.key]).agg(F.max("_layer").alias("_newest"))
            rows = rows.join(newest, same & (F.col("_layer") == F.col("_newest")), "left_semi")
        return rows.where(~F.col("_gone"))

    def read(self, name: str, of: DataFrame | None = None) -> DataFrame:
        """A table's current rows; with ``of`` only those whose ``by`` columns occur there.

        Only partitions that can hold such rows are read.
        """
        table, listed = self.tables[name], [e for e in self.listed if e[0] == name]
        if of is not None:
            of = of.select(*table.by).distinct()
            wanted = {r.part for r in of.select(table.part().alias("part")).distinct().collect()}  # at most one row a partition
            listed = [e for e in listed if e[1] in wanted]
        return self._rows(name, listed, of).select(*table.schema.names)

    def added(self, name: str, batch: str) -> DataFrame:
        """The rows that a batch brought to a table, as far as no later batch replaced them."""
        n = self.batches[batch]
        rows = self._rows(name, [e for e in self.listed if e[0] == name and e[3] >= n])
        return rows.where(F.col("_layer") == n).select(*self.tables[name].schema.names)
