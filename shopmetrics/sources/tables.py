"""Stored tables that change together, in versions.

A root folder holds Parquet data and one small manifest per version. The
manifest names the data folders that make up each table, by partition value
where a table has partitions. New data goes into new folders, which no reader
knows of until the next manifest appears under its final name, in one rename.
So readers always see one complete version of all tables; a run that stops
before the rename changes nothing; and a later run can tell from the notes in
the manifest what was done. Earlier versions stay readable. Nothing is deleted
here: folders that no manifest in use names can be expired by the storage.

One writer at a time may change a root.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MANIFESTS = "_versions"
# Hashed ids fill much of these tables; this codec halves their text, which the default one leaves as it is.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, path: str) -> list[str]:
    """What a folder holds; nothing if it does not exist."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Make a file appear whole under a name that is not taken yet."""
    fs, p = _fs(spark, path)
    _, draft = _fs(spark, f"{path}.{uuid.uuid4().hex[:12]}.draft")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(p) or not fs.rename(draft, p):
        raise OSError(f"{path} was written by another run")


def publish_folder(spark: SparkSession, root: str, name: str, write) -> str:
    """Let `write` fill a new folder, then name it `<root>/<name>`, and return that path.

    A stop before the end leaves that path as it was. What had the name before
    is not deleted but moved to `<root>/_replaced`.
    """
    root, unique = root.rstrip("/"), uuid.uuid4().hex[:12]
    write(f"{root}/_drafts/{unique}")
    fs, draft = _fs(spark, f"{root}/_drafts/{unique}")
    moves = [(draft, _fs(spark, f"{root}/{name}")[1])]
    if fs.exists(moves[0][1]):
        moves.insert(0, (moves[0][1], _fs(spark, f"{root}/_replaced/{unique}/{name}")[1]))
    for old, new in moves:
        fs.mkdirs(new.getParent())
        if not fs.rename(old, new):
            raise OSError(f"{old} could not be moved to {new}")
    return f"{root}/{name}"


def cluster_for_partitions(df: DataFrame, by: str) -> DataFrame:
    """Range-partition rows on the partition column plus the first other column.

    Each task then writes files for a contiguous run of partition values
    instead of one file per value it happens to hold, and a large partition
    value still spreads over several tasks.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, by, *[c for c in df.columns if c != by][:1])


class Tables:
    """The tables of one version, and changes to them that `commit` publishes together.

    `notes` is a small dictionary that is stored with the version, for
    instance how far an input has been processed.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        known = [int(n.removesuffix(".json")) for n in _names(spark, f"{self.root}/{MANIFESTS}") if n[:-5].isdigit() and n.endswith(".json")]
        self.version = max(known, default=0) if version is None else version
        stored = json.loads(_read_text(spark, self._manifest(self.version))) if self.version else {"tables": {}, "notes": {}}
        self.entries, self.notes = stored["tables"], stored["notes"]

    def _manifest(self, version: int) -> str:
        return f"{self.root}/{MANIFESTS}/{version:08d}.json"

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def put(self, df: DataFrame, name: str, by: str | None = None, touched: Iterable | None = None, clustered: bool = False) -> None:
        """Write `df` as the table `name`, with a partition per value of `by`.

        `clustered` rows lie together by `by` already, from `cluster_for_partitions`
        or from files of one partition each, and are written where they are.

        With `touched`, only the partitions of these values are replaced, or
        removed where `df` has no rows for them; `df` must hold no others. The
        values must be usable as folder names.
        """
        run = f"_run={uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{name}/{run}"
        rows = df if clustered or not by else cluster_for_partitions(df, by)
        writer = rows.write.partitionBy(by) if by else rows.write
        writer.parquet(path, compression=COMPRESSION)
        parts = dict.fromkeys([n for n in _names(self.spark, path) if n.startswith(f"{by}=")] if by else [""], run)
        entry = self.entries.get(name, {"parts": {}, "sizes": {}})
        if touched is not None:
            replaced = {f"{by}={value}" for value in touched}
            if unexpected := parts.keys() - replaced:
                raise ValueError(f"{name} got rows for partitions that are not to be replaced: {sorted(unexpected)[:3]}")
            parts = {part: old for part, old in entry["parts"].items() if part not in replaced} | parts
        sizes = {**entry["sizes"], run: sum(r == run for r in parts.values())}
        self.entries[name] = {"schema": df.schema.jsonValue(), "by": by, "parts": parts,
                              "sizes": {r: n for r, n in sizes.items() if r in set(parts.values())}}

    def folders(self, name: str) -> dict[str, str]:
        """Per partition value of a table the run that wrote it; equal runs mean equal rows. A table without partitions has the value ''."""
        return {part.partition("=")[2]: run for part, run in self.entries[name]["parts"].items()}

    def read(self, name: str, only: Iterable | None = None) -> DataFrame:
        """A table as of this version, with the changes made since; `only` these partitions of it."""
        entry = self.entries[name]
        schema, parts, by = StructType.fromJson(entry["schema"]), entry["parts"], entry["by"]
        if only is not None:
            wanted = {str(value) for value in only}
            parts = {part: run for part, run in parts.items() if part.partition("=")[2] in wanted}
        if not parts:
            return self.spark.createDataFrame([], schema)
        left = list(parts.values())
        whole = {run for run in set(left) if left.count(run) == entry["sizes"][run]}
        folders = sorted({run if run in whole else f"{run}/{part}" for part, run in parts.items()})
        base = f"{self.root}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base)
        return reader.parquet(*(f"{base}/{folder}" for folder in folders)).select(*schema.names)

    def commit(self) -> int:
        """Publish all changes as the next version, and return its number."""
        _publish_text(self.spark, self._manifest(self.version + 1), json.dumps({"tables": self.entries, "notes": self.notes}))
        self.version += 1
        return self.version


def replace_table(df: DataFrame, root: str, name: str, by: str | None = None) -> int:
    """Store `df` as a table of its own version."""
    store = Tables(df.sparkSession, root)
    store.put(df, name, by)
    return store.commit()


def read_table(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    return Tables(spark, root, version).read(name)
