"""Layer tables with safe replacement, schema checks and Parquet exports.

A ``LayerStore`` keeps the tables of a refresh under ``<root>/<layer>/<name>``
in one columnar format (Parquet by default; any format Spark can write by
path works).  A write never touches the rows that readers have: it goes to a
folder of its own, and a small version file then names that folder.  Until
this last step, readers keep getting the version before, so a run stopped at
any moment leaves every table complete.  A table can also be cut into parts
of which a write replaces some.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """An incoming table adds or retypes columns of a stored table."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder matches ``path``, which may be a glob pattern."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished, non-empty data file.

    Hidden files count as absent, and so do files in hidden folders, where
    running jobs keep unfinished parts.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        below = status.getPath().toUri().getPath()[len(fs.makeQualified(hpath).toUri().getPath()):]
        names = below.strip("/").split("/") if below else [status.getPath().getName()]
        if status.getLen() > 0 and not any(name.startswith((".", "_")) for name in names):
            return True
    return False


def schema_differences(incoming: StructType, stored: StructType) -> list[tuple[str, str, str, str]]:
    """(column, stored type, incoming type, status) for every column of either.

    Status is ``same``, ``new`` (only incoming), ``retyped`` or ``missing``
    (only stored; it will be filled with NULL).
    """
    stored_types = {f.name: f.dataType for f in stored.fields}
    incoming_types = {f.name: f.dataType for f in incoming.fields}
    out = []
    for f in stored.fields:
        if f.name not in incoming_types:
            out.append((f.name, f.dataType.simpleString(), None, "missing"))
        elif incoming_types[f.name] != f.dataType:
            out.append((f.name, f.dataType.simpleString(),
                        incoming_types[f.name].simpleString(), "retyped"))
        else:
            out.append((f.name, f.dataType.simpleString(), f.dataType.simpleString(), "same"))
    for f in incoming.fields:
        if f.name not in stored_types:
            out.append((f.name, None, f.dataType.simpleString(), "new"))
    return out


def conform_to(df: DataFrame, stored: StructType) -> DataFrame:
    """Check ``df`` against a stored schema and align it to that schema.

    New or retyped columns raise ``SchemaMismatch`` before anything is
    written; columns the stored table has but ``df`` lacks become NULL.
    """
    diffs = schema_differences(df.schema, stored)
    bad = [(c, s, i, st) for c, s, i, st in diffs if st in ("new", "retyped")]
    if bad:
        detail = ", ".join(f"{c} ({st}: {s} -> {i})" for c, s, i, st in bad)
        raise SchemaMismatch(f"incoming schema is incompatible: {detail}")
    present = set(df.columns)
    return df.select(*[F.col(f.name) if f.name in present
                       else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in stored.fields])


@dataclass
class LayerStore:
    """Tables of one refresh under ``root``.

    Folders of earlier versions stay, for readers still at work and for
    looking back; ``superseded`` lists them for whoever clears the storage.
    Tables are written by one run at a time.  ``compression`` is used for the
    columnar formats; later steps and exports read a table back, so small files
    save more time than they cost.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    compression: str = "zstd"

    def path(self, layer: str, name: str) -> str:
        return os.path.join(self.root, layer, name)

    def _hadoop(self, path: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _names(self, path: str) -> list[str]:
        fs, hpath = self._hadoop(path)
        return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []

    def _version(self, layer: str, name: str) -> tuple[int, dict[str, str]]:
        """Number of the current version and the folder of each part; a table in one piece has one part, ``""``."""
        folder = os.path.join(self.path(layer, name), "_versions")
        numbers = [n for n in self._names(folder) if n.isdigit()]
        if not numbers:
            return 0, {}
        fs, hpath = self._hadoop(os.path.join(folder, numbers[-1]))
        stream = fs.open(hpath)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return int(numbers[-1]), json.loads(text)

    def _publish(self, layer: str, name: str, number: int, parts: dict[str, str]) -> None:
        """Name the folders that readers get from now on; the version file appears whole or not at all."""
        folder = os.path.join(self.path(layer, name), "_versions")
        fs, draft = self._hadoop(os.path.join(folder, f".{uuid.uuid4().hex}"))
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(parts), "utf-8"))
        stream.close()
        if not fs.rename(draft, self._hadoop(os.path.join(folder, f"{number:010d}"))[1]):
            raise RuntimeError(f"version {number} of {layer}/{name} was written by another run")

    def _save(self, df: DataFrame, folder: str, partition_by: tuple[str, ...]) -> None:
        writer = df.write.format(self.fmt)
        if self.fmt in ("parquet", "orc"):
            writer = writer.option("compression", self.compression)
        (writer.partitionBy(*partition_by) if partition_by else writer).save(folder)

    def _replace(self, df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...],
                 parts: Callable[[str, dict[str, str]], dict[str, str]]) -> str:
        """Write a new folder and publish it; an attempt that fails takes its folder away again."""
        folder = os.path.join(self.path(layer, name), f"data-{uuid.uuid4().hex}")
        try:
            self._save(df, folder, partition_by)
            number, current = self._version(layer, name)
            self._publish(layer, name, number + 1, parts(folder, current))
        except BaseException:
            fs, hpath = self._hadoop(folder)
            fs.delete(hpath, True)  # made by this call
            raise
        return folder

    def exists(self, layer: str, name: str) -> bool:
        return self._version(layer, name)[0] > 0

    def read(self, layer: str, name: str) -> DataFrame:
        """The current version of a table; a frame read before a replacement keeps its version."""
        number, parts = self._version(layer, name)
        if not number:
            raise FileNotFoundError(f"no table {layer}/{name} under {self.root}")
        base = self.path(layer, name)
        return self.spark.read.format(self.fmt).load([os.path.join(base, f, p) for p, f in sorted(parts.items())])

    def write(self, df: DataFrame, layer: str, name: str, files: int | None = None,
              partition_by: tuple[str, ...] = ()) -> int:
        """Replace rows and schema; returns the number of rows written."""
        folder = self._replace(df.coalesce(files) if files else df, layer, name, partition_by,
                               lambda folder, current: {"": os.path.basename(folder)})
        return self.spark.read.format(self.fmt).load(folder).count()

    def write_parts(self, df: DataFrame, layer: str, name: str, by: str, parts: Iterable[str]) -> None:
        """Replace the listed parts of a table cut by the text column ``by``; other parts keep their files.

        ``df`` has all rows of these parts, and a listed part without rows is
        emptied.  ``by`` itself is not read back.  Values are plain words or
        numbers, since they become folder names.  Small parts go to few files,
        and a large part is written by several tasks.
        """
        gone = {f"{by}={p}" for p in parts}

        def merged(folder: str, current: dict[str, str]) -> dict[str, str]:
            version = os.path.basename(folder)
            if not current:  # an empty part, so that the table has a schema whatever is taken out of it
                self._save(df.limit(0).drop(by), os.path.join(folder, "none"), ())
                current = {"none": version}
            fresh = {n: version for n in self._names(folder) if n.startswith(f"{by}=")}
            return {p: f for p, f in current.items() if p not in gone} | fresh

        self._replace(df.hint("rebalance", by), layer, name, (by,), merged)

    def write_checked(self, df: DataFrame, layer: str, name: str) -> int:
        """Replace rows but keep the stored schema; incompatible input fails."""
        if self.exists(layer, name):
            df = conform_to(df, self.read(layer, name).schema)
        return self.write(df, layer, name)

    def superseded(self, layer: str, name: str) -> list[str]:
        """Folders of a table that its current version doesn't use."""
        used = set(self._version(layer, name)[1].values())
        base = self.path(layer, name)
        return [os.path.join(base, n) for n in self._names(base) if n.startswith("data-") and n not in used]


def export_table(df: DataFrame, dest: str, files: int | None = 1, fmt: str = "parquet") -> int:
    """Overwrite ``dest`` with ``df`` in ``files`` data files; count read back.

    One file per folder suits warehouse loaders of small marts; large tables
    should pass a higher count (or None to keep the plan's parallelism), since
    one file is written by one task.
    """
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").format(fmt).save(dest)
    return df.sparkSession.read.format(fmt).load(dest).count()
