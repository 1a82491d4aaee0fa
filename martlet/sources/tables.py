"""Reading source tables and publishing result tables as immutable versions.

A published table is a folder of versions.  Each write goes to a new version
folder, and only after Spark has committed it does a small manifest name it as
current.  A job therefore never overwrites the files its own plan is reading,
a failed write leaves the previous version current, and a restarted job reads
the manifest to learn how far it got.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.operators.scd2 import history_as_of

# Replacing up to so many partitions needs no shuffle: a task reads far more than it would write files for.
FEW_PARTITIONS = 4


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_partition_dirs(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """``{value: directory}`` of the ``column=value`` directories directly below ``path``."""
    fs, hpath, _ = _fs(spark, path)
    out = {}
    if not fs.exists(hpath):
        return out
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            out[name[len(column) + 1:]] = status.getPath().toString()
    return out


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file by writing a sibling and renaming it over the old one, which stays until then."""
    fs, hpath, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(tmp, hpath, overwrite)


class TableStore:
    """Named tables published as immutable, numbered versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._readers: dict[str, DataFrame] = {}

    def _reader(self, path: str) -> DataFrame:
        # Versions never change once published, so one reader per version path is reused.
        if path not in self._readers:
            self._readers[path] = self.spark.read.parquet(path)
        return self._readers[path]

    def _manifest_path(self, name: str) -> str:
        return f"{self.root}/{name}/_MANIFEST.json"

    def manifest(self, name: str) -> dict | None:
        text = read_text(self.spark, self._manifest_path(name))
        return json.loads(text) if text else None

    def exists(self, name: str) -> bool:
        return self.manifest(name) is not None

    def read(self, name: str, manifest: dict | None = None) -> DataFrame | None:
        """The current version of ``name``, or the one that an earlier ``manifest`` names."""
        manifest = manifest or self.manifest(name)
        if manifest is None:
            return None
        if "parts" in manifest:
            return self.read_parts(name, None, manifest)
        if "files" in manifest:
            return self.read_files(manifest["files"])
        rows = self._reader(manifest["path"])
        return history_as_of(rows, manifest["as_of"]) if "as_of" in manifest else rows

    def publish(self, name: str, written: dict, meta: dict | None = None) -> None:
        """Publish rows that are stored already as the next version of ``name``.

        ``written`` names them as a manifest does: a ``path``, or ``parts`` with their ``schema``. With ``as_of`` the version
        is the history at ``path`` as it stood at that time, so many states of a history share its files.
        """
        number = (self.manifest(name) or {"number": 0})["number"] + 1
        write_text_atomic(self.spark, self._manifest_path(name), json.dumps({**written, "number": number, "meta": meta or {}}))

    def read_versions(self, manifests: list[dict]) -> DataFrame:
        """The rows of successive versions of a table, reading every file once.

        Version number n holds the rows with ``since <= n < until``.
        """
        held: dict[str, list[int]] = {}
        for n, manifest in enumerate(manifests):
            for path in manifest["parts"].values() if "parts" in manifest else [manifest["path"]]:
                held.setdefault(path, []).append(n)
        spans = [("/".join(path.split("/")[-2:]), min(ns), max(ns) + 1) for path, ns in held.items()]
        reader = self.spark.read
        if "schema" in manifests[-1]:
            reader = reader.schema(T.StructType.fromJson(json.loads(manifests[-1]["schema"])))
        folder = F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+)/[^/]+$", 1).alias("_folder")
        spans = F.broadcast(self.spark.createDataFrame(spans, "_folder string, since int, until int"))
        rows = reader.parquet(*held).select("*", folder).join(spans, "_folder").drop("_folder")
        if "as_of" not in manifests[-1]:
            return rows
        # A version of a key is in the states of the history from the run on that opened it.
        times = F.array(*[F.lit(m.get("as_of")).cast("timestamp_ntz") for m in manifests])
        before = F.size(F.filter(times, lambda t: t < F.col("scd_updated_at")))
        return rows.withColumn("since", F.greatest("since", before)).where("since < until")

    def read_parts(self, name: str, values: list[str] | None, manifest: dict | None = None) -> DataFrame:
        """The rows of a partitioned table, restricted to the partitions ``values`` (all when None)."""
        manifest = manifest or self.manifest(name)
        schema = T.StructType.fromJson(json.loads(manifest["schema"]))
        parts = manifest["parts"]
        dirs = sorted(parts[v] for v in parts if values is None or v in values)
        key = "|".join([name, *dirs])
        if key not in self._readers:
            self._readers[key] = (self.spark.read.schema(schema).parquet(*dirs) if dirs
                                  else self.spark.createDataFrame([], schema))
        return self._readers[key]

    def partitions(self, name: str) -> list[str]:
        manifest = self.manifest(name)
        return sorted(manifest.get("parts", {})) if manifest else []

    def write_partitions(self, name: str, df: DataFrame, part: F.Column, replace: list[str] | None = None,
                         meta: dict | Callable[[], dict] | None = None, observe: tuple | None = None) -> None:
        """Publish a version whose partitions in ``replace`` (every partition when None) hold ``df``.

        ``part`` computes each row's partition value.  Only the partitions in
        ``replace`` are written; the others keep the directories of the
        previous version.  A replaced partition for which ``df`` has no rows
        is left out, so no stale rows survive.  ``observe`` is an Observation
        and its metrics, taken of the rows as they are written; ``meta`` may be
        a function of what they hold, called before the version is published.
        """
        previous = self.manifest(name)
        number = (previous["number"] + 1) if previous else 1
        path = f"{self.root}/{name}/v{number:06d}-{uuid.uuid4().hex[:8]}"
        rows = df.withColumn("_part", part)
        if replace is None or len(replace) > FEW_PARTITIONS:
            # Small partitions are merged and large ones split by measured size, so a partition gets few files.
            rows = rows.hint("rebalance", "_part")
        if observe:
            rows = rows.observe(*observe)
        rows.write.mode("error").partitionBy("_part").parquet(path)
        written = list_partition_dirs(self.spark, path, "_part")
        kept = {} if previous is None or replace is None else {
            k: v for k, v in previous["parts"].items() if k not in set(replace)}
        manifest = {"number": number, "parts": {**kept, **written}, "schema": df.schema.json(),
                    "meta": (meta() if callable(meta) else meta) or {}}
        write_text_atomic(self.spark, self._manifest_path(name), json.dumps(manifest))

    def meta(self, name: str) -> dict:
        manifest = self.manifest(name)
        return dict(manifest.get("meta", {})) if manifest else {}

    def write(self, name: str, df: DataFrame, meta: dict | None = None,
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return a reader of it."""
        previous = self.manifest(name)
        number = (previous["number"] + 1) if previous else 1
        path = f"{self.root}/{name}/v{number:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        write_text_atomic(self.spark, self._manifest_path(name),
                          json.dumps({"number": number, "path": path, "meta": meta or {}}))
        return self._reader(path)

    def read_files(self, files: list[str]) -> DataFrame | None:
        """The rows that the appends ``files`` of a table brought; None without any."""
        key = "|".join(files)
        if files and key not in self._readers:
            self._readers[key] = self.spark.read.parquet(*files)
        return self._readers.get(key)

    def files(self, name: str) -> list[str]:
        """One path per append to ``name``, oldest first."""
        return list((self.manifest(name) or {}).get("files", []))

    def append(self, name: str, df: DataFrame, meta: dict | None = None) -> DataFrame:
        """Publish a version of ``name`` that has the rows of ``df`` too; the earlier files stay as they are."""
        previous = self.manifest(name) or {"number": 0, "files": []}
        number = previous["number"] + 1
        path = f"{self.root}/{name}/a{number:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("error").parquet(path)
        manifest = {"number": number, "files": [*previous["files"], path], "meta": meta or {}}
        write_text_atomic(self.spark, self._manifest_path(name), json.dumps(manifest))
        return self.read_files(manifest["files"])

    def set_meta(self, name: str, meta: dict) -> None:
        """Replace the metadata of the current version without writing data."""
        manifest = self.manifest(name)
        if manifest is None:
            raise KeyError(name)
        manifest["meta"] = meta
        write_text_atomic(self.spark, self._manifest_path(name), json.dumps(manifest))

    def record(self, name: str, meta: dict) -> None:
        """Publish ``meta`` under ``name`` with no data: a durable, atomically replaced progress record."""
        manifest = self.manifest(name) or {"number": 0, "path": None}
        manifest["meta"] = meta
        write_text_atomic(self.spark, self._manifest_path(name), json.dumps(manifest))
