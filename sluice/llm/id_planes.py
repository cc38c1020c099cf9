"""Token-id files in planes: small on disk, readable from any block.

Ids of whole documents, each closed by an end id, are laid end to end in ascending document
order and stored in segments.  Inside a segment the ids are cut into blocks of fixed size.
Every block is transposed, so that byte (or bit) number k of all its ids lies together, and
each of these planes is compressed alone with zstandard: high planes hold almost nothing.
An index gives the end of every plane, so a reader can unpack single blocks.

Segments are rows of a Parquet table, so that Spark's commit protocol guards them when an
executor is lost, and any store that Spark can write to will do.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.word_bpe import encoder

BLOCK_IDS = 65_536
#: A segment closes with the document that brings it to this many ids.
SEGMENT_IDS = 1_048_576
SEGMENT_SCHEMA = ("shard int, first long, n_ids long, kind string, block_ids int, plane_ends array<long>, "
                  "planes binary, doc_ids array<long>, doc_sizes array<long>")


def to_planes(ids: np.ndarray, kind: str) -> np.ndarray:
    """Transpose ids to one row per plane, lowest first: 4 byte planes or 32 bit planes."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if kind == "byte":
        return np.ascontiguousarray(columns.T)
    return np.packbits(np.unpackbits(columns, axis=1, bitorder="little").T, axis=1)


def from_planes(planes: np.ndarray, n: int, kind: str) -> np.ndarray:
    if kind == "byte":
        columns = planes.T
    else:
        columns = np.packbits(np.unpackbits(planes, axis=1, count=n).T, axis=1, bitorder="little")
    return np.ascontiguousarray(columns).view("<u4").ravel()


def pack(ids: np.ndarray, kind: str = "byte", block_ids: int = BLOCK_IDS) -> tuple[bytes, list[int]]:
    """Compressed planes of all blocks, and the end of each plane."""
    compress = zstandard.ZstdCompressor(level=3).compress
    parts = [compress(plane.tobytes()) for at in range(0, len(ids), block_ids)
             for plane in to_planes(ids[at:at + block_ids], kind)]
    return b"".join(parts), np.cumsum([len(p) for p in parts]).tolist()


def unpack(planes: bytes, ends, n_ids: int, kind: str, block_ids: int, block: int | None = None) -> np.ndarray:
    """The ids of a segment, or of one of its blocks."""
    decompress = zstandard.ZstdDecompressor().decompress
    per, starts, out = 4 if kind == "byte" else 32, [0, *ends], []
    for b in range(-(-n_ids // block_ids)) if block is None else [block]:
        n = min(block_ids, n_ids - b * block_ids)
        rows = [np.frombuffer(decompress(planes[starts[k]:starts[k + 1]]), np.uint8) for k in range(b * per, b * per + per)]
        out.append(from_planes(np.stack(rows), n, kind))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def write(docs: DataFrame, id_col: str, text_col: str, path: str, vocabulary: str, end_id: int = 1,
          kind: str = "byte", block_ids: int = BLOCK_IDS, segment_ids: int = SEGMENT_IDS) -> None:
    """Encode every text and store the ids below ``path`` in ascending order of ``id_col``.

    A null or empty text is stored as its end id alone.  Rows without an id come first; rows
    that share one are ordered by their text.
    """

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = encoder(vocabulary)
        encode, end = memory.encode, np.array([end_id], "<u4").tobytes()
        shard, first = TaskContext.get().partitionId(), 0
        held, names, sizes, n = [], [], [], 0

        def close() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), "<u4")
            planes, ends = pack(ids, kind, block_ids)
            return pd.DataFrame([[shard, first, len(ids), kind, block_ids, ends, planes, [*names], [*sizes]]],
                                columns=["shard", "first", "n_ids", "kind", "block_ids", "plane_ends", "planes",
                                         "doc_ids", "doc_sizes"])

        for batch in batches:
            for name, text in zip(batch["id"].tolist(), batch["text"].tolist()):
                ids = encode(text) + end
                held.append(ids)
                names.append(None if pd.isna(name) else int(name))
                sizes.append(len(ids) // 4)
                n += sizes[-1]
                if n >= segment_ids:
                    yield close()
                    held, names, sizes, first, n = [], [], [], first + n, 0
        if held:
            yield close()
        memory.runs.clear()  # Python workers outlive their task

    rows = docs.select(docs[id_col].cast("long").alias("id"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).cast("binary").alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInPandas(segments, SEGMENT_SCHEMA).write.parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per shard; their running sum places each shard's ids in the whole.
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("shard")) - F.col("n")).drop("n")

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples(index=False):
                ids = unpack(s.planes, s.plane_ends, s.n_ids, s.kind, s.block_ids)
                ends = np.cumsum(s.doc_sizes)
                starts = ends - s.doc_sizes
                yield pd.DataFrame({"doc_id": pd.Series(list(s.doc_ids), dtype="Int64"), "start": s.before + s.first + starts,
                                    "n_tokens": s.doc_sizes,
                                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    return stored.join(shards, "shard").mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")
