"""Reading staged tables and writing tables safely.

* read_table: a staged table with its declared schema.
* VersionedTable: replace a table with a result derived from itself. Each
  version is written to a new folder and made current afterwards by a small
  commit file, so readers never see a half-written table and the files being
  read are never overwritten.
* TableSet: the same for several tables, whose new versions become current
  together or not at all.
* table_append / append_with_quarantine: loads into a table folder, one
  sub-folder per load committed by a small file, counted with an
  Observation (no extra pass). Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekeep.schemas import TABLES
from tablekeep.sources import fs


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """A staged table under ``root`` read with its declared schema."""
    schema = schema or TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of the schema, by name, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class VersionedTable:
    """A table whose versions live in their own folders under ``path``.

    ``_commits/<n>`` names the folder of version n; the highest n is current.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType,
                 fmt: str = "parquet", options: dict[str, str] | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.fmt, self.options = fmt, dict(options or {})

    def _commits(self) -> list[int]:
        return sorted(int(n) for n in fs.list_names(self.spark, self.path + "/_commits")
                      if n.isdigit())

    def current_version(self) -> int | None:
        c = self._commits()
        return c[-1] if c else None

    def _commit(self, version: int) -> dict:
        return json.loads(fs.read_text(self.spark, f"{self.path}/_commits/{version:08d}"))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{self._commit(version)['folder']}"

    def schema_of(self, version: int | None = None) -> StructType:
        """Schema of a version (a replace may change the columns)."""
        v = self.current_version() if version is None else version
        if v is None:
            return self.schema
        meta = self._commit(v)
        return StructType.fromJson(json.loads(meta["schema"])) if "schema" in meta else self.schema

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """The current (or a given) version; an absent table reads as empty."""
        v = self.current_version() if version is None else version
        if v is None:
            return empty(self.spark, self.schema)
        return (self.spark.read.format(self.fmt).options(**self.options)
                .schema(self.schema_of(v)).load(self._folder(v)))

    def replace(self, df: DataFrame, partition_by: list[str] | None = None,
                schema: StructType | None = None) -> int:
        """Write df as the next version, then make it current. Returns the
        version number. The previous version stays readable. A new schema
        may be given when the replacement has other columns."""
        v = (self.current_version() or 0) + 1
        folder = f"v{v:08d}-{uuid.uuid4().hex[:8]}"
        schema = schema or self.schema
        w = conform(df, schema).write.format(self.fmt).options(**self.options)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.mode("errorifexists").save(f"{self.path}/{folder}")
        fs.write_text(self.spark, f"{self.path}/_commits/{v:08d}",
                      json.dumps({"folder": folder, "schema": schema.json()}))
        return v


class TableSet:
    """Tables whose new versions become current together.

    Every version of a table has a folder of its own. ``_commits/<n>`` is one
    small file that names the folder of each table, so a replacement that stops
    half-way leaves all tables as they were.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _current(self) -> tuple[int, dict[str, dict]]:
        commits = [n for n in fs.list_names(self.spark, self.path + "/_commits") if n.isdigit()]
        if not commits:
            return 0, {}
        return int(commits[-1]), json.loads(fs.read_text(self.spark, f"{self.path}/_commits/{commits[-1]}"))

    def read(self, name: str) -> DataFrame:
        """The current version of a table."""
        meta = self._current()[1][name]
        return self.spark.read.schema(StructType.fromJson(meta["schema"])).parquet(f"{self.path}/{meta['folder']}")

    def replace(self, tables: dict[str, DataFrame]) -> int:
        """Write a new version of each given table, then make them all current
        with one commit. Other tables keep their version. A second writer's
        commit of the same number is an error, and changes nothing."""
        version, current = self._current()
        written = {}
        for name, df in tables.items():
            folder = f"{name}-{version + 1:08d}-{uuid.uuid4().hex[:8]}"
            df.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
            written[name] = {"folder": folder, "schema": df.schema.jsonValue()}
        fs.write_text(self.spark, f"{self.path}/_commits/{version + 1:08d}", json.dumps(current | written))
        return version + 1


def create_table(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Create the table folder with its declared schema when absent. Returns
    True when it was created."""
    marker = f"{path.rstrip('/')}/_schema.json"
    if fs.exists(spark, marker):
        return False
    fs.write_text(spark, marker, schema.json())
    return True


def _committed_loads(spark: SparkSession, path: str) -> dict[str, dict]:
    root = path.rstrip("/") + "/_loads"
    return {n: json.loads(fs.read_text(spark, f"{root}/{n}")) for n in fs.list_names(spark, root)}


def read_loads(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All committed loads of a table made with table_append."""
    loads = _committed_loads(spark, path)
    if not loads:
        return empty(spark, schema)
    folders = [f"{path.rstrip('/')}/{m['folder']}" for m in loads.values()]
    return spark.read.schema(schema).parquet(*folders)


def table_append(spark: SparkSession, df: DataFrame, path: str, schema: StructType,
                 load_id: str | None = None) -> int:
    """Append one load, creating the table when absent; returns its row count.

    Each attempt writes a new folder; a small commit file then records the
    load. A load already committed is not written again, and a folder left by
    a failed attempt is never read, so earlier rows are never altered, a
    retry never duplicates, and nothing is deleted.
    """
    create_table(spark, path, schema)
    load_id = load_id or uuid.uuid4().hex
    done = _committed_loads(spark, path).get(load_id)
    if done is not None:
        return int(done["rows"])
    folder = f"load-{load_id}-{uuid.uuid4().hex[:8]}"
    obs = Observation(f"load_{uuid.uuid4().hex[:8]}")
    (conform(df, schema).observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{folder}"))
    rows = int(obs.get["rows"])
    fs.write_text(spark, f"{path.rstrip('/')}/_loads/{load_id}", json.dumps({"folder": folder, "rows": rows}))
    return rows


def append_with_quarantine(df: DataFrame, reason, path: str) -> dict[str, int]:
    """Write accepted rows (reason null) and rejected rows with their reason
    in one pass, as two partitions of one load: ``outcome=accepted`` is the
    target table, ``outcome=quarantine`` the quarantine table. Returns counts.
    """
    obs = Observation("quarantine_" + uuid.uuid4().hex[:8])
    staged = (df.withColumn("reason", reason)
              .withColumn("outcome", F.when(F.col("reason").isNull(), "accepted")
                          .otherwise("quarantine")))
    (staged.observe(obs, F.count_if(F.col("reason").isNull()).alias("accepted"),
                    F.count_if(F.col("reason").isNotNull()).alias("rejected"))
     .write.mode("errorifexists").partitionBy("outcome").parquet(path))
    return {k: int(v) for k, v in obs.get.items()}


def delete_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows outside the inclusive range [lo, hi]; null values are kept."""
    c = F.col(col)
    return df.filter(c.isNull() | ~c.between(F.lit(lo), F.lit(hi)))
