"""Stored tables as versioned Parquet folders.

Spark's Parquet tables cannot be updated in place, and overwriting a path that
the plan is still reading loses data.  A stored table is therefore a folder of
numbered segments; a mutation writes the complete next state to a new segment,
an append writes only the added rows, and readers of an earlier state are
unaffected.  One writer
per table is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


@dataclass
class StoredTable:
    """A named table kept as committed segments below ``root``.

    Segments are folders ``v000001-base``, ``v000002-delta`` ...  A base segment
    holds a complete table state; a delta segment holds rows appended after it.
    The current rows are the newest base plus the deltas committed after it, read
    as one Parquet scan.  A segment counts only once Spark's ``_SUCCESS`` marker
    shows its write committed, so a failed or interrupted write is invisible.
    """

    spark: SparkSession
    root: str

    def _committed(self) -> list[tuple[int, str, str]]:
        out = []
        for name in list_dir(self.spark, self.root):
            num, _, rest = name[1:].partition("-")
            kind = rest.split("-", 1)[0]
            if name.startswith("v") and num.isdigit() and kind in ("base", "delta") and path_exists(
                    self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append((int(num), kind, name))
        return sorted(out)

    def segments(self) -> list[tuple[int, str]]:
        return [(n, kind) for n, kind, _ in self._committed()]

    def current_paths(self) -> list[str]:
        segs = self._committed()
        bases = [i for i, (_, kind, _) in enumerate(segs) if kind == "base"]
        if not bases:
            return []
        return [f"{self.root}/{name}" for _, _, name in segs[bases[-1]:]]

    def has_tag(self, tag: str) -> bool:
        """Whether a segment committed since the table was last emptied carries ``tag``."""
        names = [name for _, _, name in self._committed()]
        emptied = max((i for i, name in enumerate(names) if name.endswith("-base-empty")), default=0)
        return any(name.endswith(f"-delta-{tag}") for name in names[emptied:])

    def replaced_paths(self) -> list[str]:
        """Folders that the current state does not need: earlier states and failed writes.

        Readers that started earlier may still use them, and :meth:`has_tag` forgets batches whose folders are
        gone.  The table never deletes them; its owner may.
        """
        current = self.current_paths()
        return [p for p in (f"{self.root}/{name}" for name in list_dir(self.spark, self.root)) if p not in current] if current else []

    def current_path(self) -> str | None:
        paths = self.current_paths()
        return paths[-1] if paths else None

    def exists(self) -> bool:
        return bool(self.current_paths())

    def read(self, schema: StructType | None = None) -> DataFrame:
        paths = self.current_paths()
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table at {self.root} has no committed version")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*paths)

    def _commit(self, df: DataFrame, kind: str, partition_by: list[str] | None,
                tag: str | None = None) -> str:
        # Folders of failed writes keep their numbers, so that a retry never meets them.
        taken = [int(name[1:7]) for name in list_dir(self.spark, self.root) if name[1:7].isdigit()]
        nxt = f"{self.root}/v{max(taken, default=0) + 1:06d}-{kind}" + (f"-{tag}" if tag else "")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(nxt)
        return nxt

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Commit ``df`` as the complete next state and return its path."""
        return self._commit(df, "base", partition_by)

    def append(self, df: DataFrame, tag: str | None = None) -> str:
        """Commit ``df`` as rows added to the current state; earlier segments are untouched.

        A ``tag`` (letters, digits, ``_``) names the segment so that a job can tell
        whether its batch was already committed.
        """
        if not self.exists():
            self.truncate(df.schema)
        return self._commit(df, "delta", None, tag)

    def truncate(self, schema: StructType) -> str:
        """Commit an empty state that keeps ``schema``."""
        return self._commit(self.spark.createDataFrame([], schema), "base", None, "empty")

    def snapshot_to(self, dest_root: str) -> "StoredTable":
        """Copy the current rows into an independent table at ``dest_root``."""
        copy = StoredTable(self.spark, dest_root)
        copy.write(self.read())
        return copy
