"""Near-duplicate texts by fast similarity sketches, banding and exact verification.

A text's set of word shingles is reduced to a sketch.  In every round each shingle is thrown
into one coordinate of the sketch by a hash; a coordinate keeps the smallest value of the
first round that reached it.  Rounds go on until every coordinate is filled, so a sketch costs
about as much as a few hashes per shingle, yet no coordinate stays empty and the share of
equal coordinates concentrates around the similarity as in MinHash.

Texts with equal sets form one class.  Classes that agree in a whole band of coordinates meet
in a bucket.  Their shingle sets are built once and brought to where they are compared, in blocks
of bounded size.  A block confirms links on the full sets and joins its members as it goes, so it
emits at most one link fewer than it has members, however many pairs are similar:

1. each text is compared in the group of the first member of one of its first buckets; most copies
   join their component by that;
2. texts whose component differs from that of a bucket's first member are compared in its group;
3. buckets whose members are still apart are compared whole, every block with every other.

Between steps links are joined to components, and buckets that lie within one component drop out.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.session import job_dir

SHINGLE_WORDS = 5
#: 32 bands of 6 coordinates miss a pair of similarity 0.85 once in 4 million.
BANDS, ROWS = 32, 6
#: Bands of the first comparison: of texts with a similarity of 0.95, all but one in 200 meet in them.
FIRST_BANDS = 4
#: Members of a block and shingles in their sets, about.
BLOCK_MEMBERS, BLOCK_SHINGLES = 512, 4_000_000
#: Bits of the filter that tells which texts meet another one; 8 MB, whatever the number of texts.
FILTER_BITS = 1 << 26
#: Shingles that are counted at a time when a block is compared.
_COUNTED = 4_096

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every bit of the result depends on every bit of x."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles.

    Words lie between ASCII white space, and A-Z count as a-z.  A text of fewer words than a
    shingle has is one shingle; a text without words has none.
    """
    own = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own))
    n = min(words, len(own))
    rolled = np.zeros(max(0, len(own) - n + 1) if n else 0, np.uint64)
    for k in range(n):
        rolled = _mixed(rolled + _MIX) + hashes[k:k + len(rolled)]
    return np.unique(_mixed(rolled))


def sketch(items: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The fast similarity sketch of a set of hashes that isn't empty: ``size`` values."""
    values, first = np.full(size, np.iinfo(np.uint64).max), 0
    per_pass = max(1, int(1.5 * size * np.log(size) / len(items)) + 1)
    while True:
        rounds = np.arange(first, min(first + per_pass, size), dtype=np.uint64)
        hashes = _mixed(items[None, :] + _mixed(rounds + _MIX)[:, None])
        at = (hashes >> np.uint64(40)) % np.uint64(size)
        # The round stands above the hash, so an earlier round always wins.
        np.minimum.at(values, at.ravel(), ((rounds[:, None] << np.uint64(40)) | (hashes & np.uint64(2 ** 40 - 1))).ravel())
        empty = np.flatnonzero(values == np.iinfo(np.uint64).max)
        first += per_pass
        if not len(empty):
            return values
        if first >= size:  # then every coordinate that is left takes all shingles
            rest = _mixed(items[None, :] + _mixed(empty.astype(np.uint64) + np.uint64(size) + _MIX)[:, None]).min(axis=1)
            values[empty] = (np.uint64(size) << np.uint64(40)) | (rest >> np.uint64(24))
            return values


def bands(values: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One key for every band of a sketch."""
    parts = values.reshape(-1, rows)
    keys = np.arange(len(parts), dtype=np.uint64)
    for k in range(rows):
        keys = _mixed(keys + _MIX) + parts[:, k]
    return _mixed(keys).view(np.int64)


def _bytes(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def _signature(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        items = shingles(text)
        rows.append((len(items), xxhash.xxh3_128_digest(items.tobytes()), bands(sketch(items)) if len(items) else []))
    return pd.DataFrame(rows, columns=["n", "fingerprint", "bands"])


def _sets(wanted: Broadcast):
    """Shingle sets of the texts that the filter lets pass; a few others come along."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spot = batch.column("spot").to_numpy().view(np.uint64)
            passes = (wanted.value[spot >> np.uint64(6)] >> (spot & np.uint64(63))) & np.uint64(1)
            rows = batch.filter(pa.array(passes.astype(bool)))
            items = [shingles(text.as_py()).view(np.int64) for text in rows.column("text")]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(items, pa.list_(pa.int64()))], ["id", "items"])
    return sets


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times[number] > 1  # a shingle of one set alone is common to none
    owner, number = owner[several], (np.cumsum(times > 1) - 1)[number[several]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, _COUNTED):
        a, b = np.searchsorted(number, [first, first + _COUNTED])
        has = np.zeros((len(sets), _COUNTED), np.float32)
        has[owner[a:b], number[a:b] - first] = 1
        common += has @ has.T
    return common


def _joining_links(per_cent: int):
    def compare(ids: np.ndarray, component: np.ndarray, side: np.ndarray, sets: list[np.ndarray]) -> pd.DataFrame:
        n, common = np.array([len(s) for s in sets]), _common(sets)
        near = 100 * common >= per_cent * (n[:, None] + n[None, :] - common)
        if side.max() > 0:  # two blocks: pairs within one meet elsewhere
            near &= side[:, None] != side[None, :]
        near |= component[:, None] == component[None, :]
        links, left = [], np.ones(len(ids), bool)
        for start in range(len(ids)):
            reached = [start] if left[start] else []
            left[start] = False
            while reached:
                at = reached.pop()
                new = np.flatnonzero(near[at] & left)
                left[new] = False
                reached.extend(new.tolist())
                links.extend((ids[at], ids[k]) for k in new if component[at] != component[k])
        return pd.DataFrame(links, columns=["a", "b"])

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by group; the last group of a batch may go on in the next."""
        columns, held = ["id", "component", "side", "items"], None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            group = batch["group"].to_numpy()
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            for x, y in zip(starts, starts[1:]):
                yield compare(*[batch[c].to_numpy()[x:y] for c in columns])
            held = batch.iloc[starts[-1]:]
        if held is not None and len(held):
            yield compare(*[held[c].to_numpy() for c in columns])

    return links


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, per_cent: int = 80) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``per_cent`` or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id that can
    be reached over links, itself included) and kept (whether it is its component's own).
    Null and empty texts, and rows without an id, are linked with nothing; such a row without
    an id has no component and is kept.  Rows that share an id count as one text.
    """
    if per_cent < 80:
        raise ValueError("the bands are laid out for similarities of 80 per cent and more")
    spark, root = docs.sparkSession, job_dir(docs.sparkSession, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    signature = F.pandas_udf(_signature, "n int, fingerprint binary, bands array<long>")
    texts = docs.select(docs[id_col].cast("long").alias("id"), _bytes(docs[text_col]).alias("text"))
    signed = stored(texts.select("id", signature("text").alias("s")).select("id", "s.*"), "signatures")
    classes = stored(signed.where("n > 0 AND id IS NOT NULL").groupBy("fingerprint")
                     .agg(F.min(F.struct("id", "n", "bands")).alias("c")).select("fingerprint", "c.*"), "classes")

    # Only buckets with several classes matter from here on.
    rows = classes.select("id", "n", F.posexplode("bands").alias("band", "bucket"))
    several = rows.groupBy("bucket").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("members"), F.sum("n").alias("shingles")).where("members > 1")
    meeting = stored(rows.join(several, "bucket"), "meeting")
    spot = F.xxhash64("id").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = (meeting.select(spot.alias("spot")).groupBy(F.shiftright("spot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(spot & 63 AS INT))")).alias("bits")).toArrow())
    wanted = np.zeros(FILTER_BITS >> 6, np.uint64)
    wanted[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    sets = stored(texts.where("id IS NOT NULL").select("id", "text", spot.alias("spot"))
                  .mapInArrow(_sets(spark.sparkContext.broadcast(wanted)), "id long, items array<long>").where(F.size("items") > 0), "sets")

    def compared(groups: DataFrame, name: str) -> DataFrame:
        """Links (a, b) that join the members of each group: group, id, component, side."""
        whole = groups.join(sets, "id").select("group", "id", "component", "side", "items")
        return stored(whole.repartition("group").sortWithinPartitions("group").mapInPandas(_joining_links(per_cent), "a long, b long"), name)

    def around_heads(pairs: DataFrame, name: str) -> DataFrame:
        """Links found by comparing each text ``b`` in a block around its head ``a``."""
        pairs = stored(pairs, f"{name}_pairs")
        sizes = pairs.groupBy("a").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
        dealt = pairs.join(sizes, "a").withColumn("group", F.xxhash64("a", F.pmod(F.xxhash64("b"), "blocks")))
        member = lambda c, component: dealt.select("group", F.col(c).alias("id"), F.col(component).alias("component"), F.lit(0).alias("side"))
        return compared(member("b", "b_component").union(member("a", "a_component").distinct()), name)

    def placed(components: DataFrame) -> DataFrame:
        """Members of the buckets that aren't all in one component, each with its own component."""
        own = meeting.join(components, meeting["id"] == components["node"], "left").withColumn("component", F.coalesce("component", "id")).drop("node")
        mixed = own.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                          F.min(F.struct("id", "component")).alias("first")).where("x <> y")
        return own.join(mixed.select("bucket", F.col("first.component").alias("head_component")), "bucket")

    def joined(components: DataFrame, links: DataFrame) -> DataFrame:
        if links.isEmpty():
            return components
        return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))

    early = meeting.where((F.col("band") < FIRST_BANDS) & (F.col("id") != F.col("head")))
    to_first = early.groupBy(F.col("id").alias("b")).agg(F.min("head").alias("a"), F.max("n").alias("n"))
    first = around_heads(to_first.select("a", "b", "n", F.col("a").alias("a_component"), F.col("b").alias("b_component")), "first")
    components = stored(connected_components(first), "first_components")

    to_head = placed(components).where("component <> head_component").select(
        F.col("head").alias("a"), F.col("id").alias("b"), "n", F.col("head_component").alias("a_component"), F.col("component").alias("b_component"))
    components = stored(joined(components, around_heads(to_head.distinct(), "heads")), "components")

    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_MEMBERS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    apart = placed(components).where("members > 2").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    rest = (apart.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("group", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
            # In a group of two blocks, 1 and 2 tell them apart; a block alone has 0.
            .withColumn("side", F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)))
    components = joined(components, compared(rest, "rest"))

    named = classes.select("fingerprint", F.col("id").alias("class")).join(
        components, F.col("class") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "class").alias("component"))
    component = F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return (signed.select("id", "n", "fingerprint").join(named, "fingerprint", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
