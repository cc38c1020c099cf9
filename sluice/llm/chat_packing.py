"""Format chats for training so that turns which conversations share are written once.

Conversations with the same first turns share the way from the root of a prefix tree.  The tree is
written depth-first as one stream of token ids, every turn once.  A branch is what a conversation
adds to the tree after the turns that ones of smaller id have in common with it.  All tokens of a branch lie
side by side, so what a turn may attend to are a few intervals of the stream, one for each branch
on its way from the root, besides its own branch up to itself.  Position ids count along that way,
as if every conversation stood alone.

Each turn is ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.  The two marks are
ids of their own.  Inside roles and texts, ``<|`` gets a backslash between its characters, and one
more if it has some already, so that formatted text can be taken apart again without doubt.
"""

import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.byte_bpe import load
from sluice.llm.turn_order import ordered_turns

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: The role whose texts the loss covers.
LEARNED = "assistant"
#: Characters of text that are tokenized before ids are handed on.
SLICE_CHARS = 4_000_000


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role also ends at a line break, so it may not hold one."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _marks(token: dict[int, bytes]) -> dict[int, bytes]:
    """Ids of the two marks: the first that the vocabulary leaves free."""
    return {max(token) + 1: OPEN.encode(), max(token) + 2: CLOSE.encode()}


def _tokenized(ranks: str):
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, start, part = load(ranks), 0, TaskContext.get().partitionId()
        opened, closed = _marks(bpe.token)
        line_break, rows, held = bpe.encode("\n").tolist(), [], 0
        for batch in batches:
            for branch, depth, n_convs, role, text in batch.itertuples(index=False):
                head, body = [opened, *bpe.encode(escape_role(role)).tolist(), *line_break], bpe.encode(escape(text)).tolist()
                ids = head + body + [closed, *line_break]
                loss = (len(head), len(head) + len(body)) if role == LEARNED else (0, 0)
                rows.append((branch, depth, n_convs, part, start, len(head), len(head) + len(body), *loss, ids))
                start, held = start + len(ids), held + len(text)
                if held >= SLICE_CHARS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)
        bpe.forget()

    columns = ["branch", "depth", "n_convs", "part", "start", "text_from", "text_to", "loss_from", "loss_to", "ids"]
    return tokens


def write(turns: DataFrame, path: str, ranks: str) -> None:
    """Write the tree of ``turns`` (conv_id, turn, role, text) as three tables below ``path``.

    tokens: the stream in parts, one row per turn of the tree with branch, depth, n_convs (conversations that
    share it), ids and the spans of its text and of the loss in them.  branches: where a branch starts in
    the stream, its position id there, and the intervals before it that it attends to.  conversations:
    the branches that each conversation runs through.  Turns follow each other as in ``ordered_turns``;
    null roles and texts count as empty.
    """
    spark = turns.sparkSession
    steps = ordered_turns(turns, ["role", "text"])
    key, names = ["depth", "key_a", "key_b"], steps.select("conv_id", "depth", "key_a", "key_b")
    nodes = names.groupBy(*key).agg(F.min("conv_id").alias("branch"), F.count(F.lit(1)).alias("n_convs"))
    names.join(nodes, key).select("conv_id", "depth", "branch", "n_convs").write.parquet(f"{path}/places")
    places = spark.read.parquet(f"{path}/places")
    ways = places.groupBy("conv_id", "branch").agg(F.min("depth").alias("first"), F.max("depth").alias("last"))
    way = F.array_sort(F.collect_list(F.struct("first", "branch", "last")))
    ways.groupBy("conv_id").agg(F.max("last").alias("n_turns"), way.alias("way")).write.parquet(f"{path}/conversations")
    conversations = spark.read.parquet(f"{path}/conversations")

    # Depth-first: a branch goes on to its end, then the branches that leave it follow, the deepest first.
    order = F.transform("way", lambda w: F.struct((-w["first"]).alias("up"), w["branch"].alias("branch")))
    own = places.where("conv_id = branch").join(conversations.select("conv_id", order.alias("order")), "conv_id")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (own.join(steps.select("conv_id", "depth", "role", "text"), ["conv_id", "depth"])
     .repartitionByRange(partitions, "order", "depth").sortWithinPartitions("order", "depth").select("branch", "depth", "n_convs", "role", "text")
     .mapInPandas(_tokenized(ranks), "branch long, depth long, n_convs long, part long, start long, text_from int, text_to int, "
                                     "loss_from int, loss_to int, ids array<int>").write.parquet(f"{path}/tokens"))

    tokens = spark.read.parquet(f"{path}/tokens")
    sizes = tokens.groupBy("part").agg(F.max(F.col("start") + F.size("ids")).alias("size")).orderBy("part").collect()  # a row per partition
    starts = list(accumulate((r["size"] for r in sizes), initial=0))
    spark.createDataFrame([(r["part"], s) for r, s in zip(sizes, starts)], "part long, part_start long").coalesce(1).write.parquet(f"{path}/parts")
    ends = (tokens.join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")
            .select("branch", "depth", (F.col("part_start") + F.col("start")).alias("start"), (F.col("part_start") + F.col("start") + F.size("ids")).alias("end")))
    begins = ends.groupBy("branch").agg(F.min("start").alias("from"))
    through = conversations.join(begins.select(F.col("branch").alias("conv_id"), F.col("from").alias("start")), "conv_id").select(
        "conv_id", "start", F.explode("way").alias("w")).select("conv_id", "start", F.col("w.branch").alias("branch"), F.col("w.last").alias("depth"))
    attended = through.where("branch <> conv_id").join(ends.select("branch", "depth", F.col("end").alias("to")), ["branch", "depth"]).join(begins, "branch")
    intervals = attended.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("attends"))
    attends = F.coalesce("attends", F.array().cast("array<struct<from:bigint,to:bigint>>"))
    position = F.aggregate("attends", F.lit(0).cast("long"), lambda n, i: n + i["to"] - i["from"])
    (through.where("branch = conv_id").join(intervals, "conv_id", "left").withColumn("attends", attends)
     .select("branch", "start", position.alias("position"), "attends").write.parquet(f"{path}/branches"))


def sequences(spark: SparkSession, path: str) -> DataFrame:
    """Rows to train on, one per turn of the tree: start in the stream, ids, position (id of the first token), attends, the loss span and n_convs.

    Sorted by start, they are the stream.  ``attends`` holds the intervals of earlier tokens that all tokens of the turn attend to;
    within the turn, each token attends to those before it.
    """
    tokens = spark.read.parquet(f"{path}/tokens").join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")
    branches = spark.read.parquet(f"{path}/branches").withColumnRenamed("start", "branch_start")
    start = F.col("part_start") + F.col("start")
    before = F.array(F.struct(F.col("branch_start").alias("from"), start.alias("to")))
    return tokens.join(branches, "branch").select(
        start.alias("start"), "ids", (F.col("position") + start - F.col("branch_start")).alias("position"),
        F.when(start > F.col("branch_start"), F.concat("attends", before)).otherwise(F.col("attends")).alias("attends"), "loss_from", "loss_to", "n_convs")


def _taken_apart(ranks: str) -> Column:
    def parts(ids: pd.Series, text_from: pd.Series, text_to: pd.Series, loss_from: pd.Series, loss_to: pd.Series) -> pd.DataFrame:
        token = load(ranks).token
        token = token | _marks(token)
        rows = []
        for own, a, b, x, y in zip(ids, text_from, text_to, loss_from, loss_to):
            text = lambda i, j: b"".join(map(token.__getitem__, own[i:j].tolist())).decode()
            rows.append((unescape_role(text(1, a)[:-1]), unescape(text(a, b)), unescape(text(x, y)), len(text(0, len(own)))))
        return pd.DataFrame(rows, columns=["role", "text", "loss_text", "formatted_chars"])

    return F.pandas_udf(parts, "role string, text string, loss_text string, formatted_chars long")("ids", "text_from", "text_to", "loss_from", "loss_to")


def read_turns(spark: SparkSession, path: str, ranks: str) -> DataFrame:
    """All conversations as they were: conv_id, depth (from 1), role, text, loss_text (what the loss covers) and formatted_chars."""
    turns = spark.read.parquet(f"{path}/tokens").select("branch", "depth", _taken_apart(ranks).alias("t")).select("branch", "depth", "t.*")
    places = spark.read.parquet(f"{path}/conversations").select("conv_id", F.explode("way").alias("w")).select(
        "conv_id", F.col("w.branch").alias("branch"), F.explode(F.sequence("w.first", "w.last")).alias("depth"))
    return places.join(turns, ["branch", "depth"]).drop("branch")
