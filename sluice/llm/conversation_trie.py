"""The trie of conversations' beginnings, built from the deepest turns up by truncation peeling.

Every distinct sequence of first turns is a node.  The build descends from the greatest depth:
conversations that end at a depth join the nodes that survive there, equal sequences are grouped
into one node with its totals, the last turn is stripped, and what is left is grouped again one
depth further up.  So a step handles one row per node, never one per conversation.

Nothing can merge within the tail of a conversation that no other one shares.  Tails are cut off
before and their nodes follow from running totals, so there are as many steps as turns that
different conversations have in common, however long the longest of them is.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.digests import EMPTY, sequence_digests
from sluice.llm.turn_order import ordered_turns
from sluice.session import job_dir

KEY = ["depth", "key_a", "key_b"]
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie: conv_id (smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    ``turns`` has conv_id, turn, role and text; turns follow each other as in ``ordered_turns``.
    ``conversations`` (conv_id) may name conversations without turns, which end at the root.
    saved_tokens counts the characters of a node's last text once for every member but one, summed over
    its subtree.  ends_sha256 is the digest of the comma-joined ids of the conversations that end at the
    node.  Without any conversation there is no node, not even a root.
    """
    spark, root = turns.sparkSession, job_dir(turns.sparkSession, "conversation_trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    steps = ordered_turns(turns)
    last = steps.groupBy("conv_id").agg(F.max(F.struct(*KEY, "chars")).alias("last"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        last = ids.join(last, "conv_id", "full")
    zero = F.lit(0).cast("long")
    ended = last.select("conv_id", *[F.coalesce(f"last.{name}", zero).alias(name) for name in (*KEY, "chars")])
    # Conversations of equal turns are one from here on, under their smallest id.
    whole = stored(sequence_digests(ended, [*KEY, "chars"], "conv_id", {"ends_sha256": F.col("conv_id").cast("string")}, ",", {"conv_id": F.col("conv_id")})
                   .select("conv_id", F.col("depth").alias("turns"), F.col("chars").alias("all_chars"), F.col("n_rows").alias("n_convs"), "ends_sha256"), "whole")

    own = stored(steps.join(whole, "conv_id"), "own")
    common = own.groupBy(*KEY).count().where("count > 1").select(*KEY)
    step = F.struct("depth", "key_a", "key_b", "chars")
    paths = own.join(common, KEY, "left_semi").groupBy("conv_id").agg(F.array_sort(F.collect_list(step)).alias("path"))
    path = F.coalesce("path", F.array().cast("array<struct<depth:bigint,key_a:bigint,key_b:bigint,chars:bigint>>"))
    shared_chars = F.coalesce(F.get("path", F.size("path") - 1)["chars"], zero)
    tail = F.col("turns") > F.col("joins_at")
    # Each conversation with the turns that it shares; its own tail is a single branch that has been dealt with.
    joining = stored(whole.join(paths, "conv_id", "left").withColumn("path", path).withColumn("joins_at", F.size("path")).select(
        "joins_at", "path", "conv_id", "turns", "n_convs", F.when(tail, 1).otherwise(0).cast("long").alias("n_children"),
        F.when(tail, 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * (F.col("all_chars") - shared_chars)).alias("saved_tokens"),
        F.when(~tail, F.col("ends_sha256")).alias("ends_sha256")).repartitionByRange("joins_at", "conv_id").sortWithinPartitions("joins_at"), "joining")

    levels, above = [], None
    carried = ["path", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    for depth in range(joining.agg(F.max("joins_at")).first()[0] or 0, -1, -1):
        arriving = joining.where(F.col("joins_at") == depth).select(*carried)
        arriving = arriving if above is None else arriving.union(above)
        here, before = F.get("path", F.lit(depth - 1)), F.get("path", F.lit(depth - 2))
        text = F.coalesce(here["chars"] - F.coalesce(before["chars"], zero), zero) if depth else zero
        name = [F.coalesce(here[k], zero).alias(k) if depth else zero.alias(k) for k in ("key_a", "key_b")]
        nodes = stored(arriving.groupBy(*name).agg(
            F.min_by("path", "conv_id").alias("path"), F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256")).select(
            F.lit(depth).cast("long").alias("depth"), "key_a", "key_b", "path", "conv_id", "n_convs", "n_children",
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("saved_tokens") + (F.col("n_convs") - 1) * text).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(EMPTY)).alias("ends_sha256"),
            *[(F.coalesce(before[k], zero) if depth > 1 else zero).alias(f"parent_{k}") for k in ("key_a", "key_b")]), f"level_{depth}")
        levels.append(f"{root}/level_{depth}")
        # Strip the last turn: a node is one child of what remains, and no conversation ends there by it.
        above = nodes.select(F.slice("path", 1, max(depth - 1, 0)).alias("path"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"),
                             "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256"))

    merged = spark.read.parquet(*levels)
    tails = own.join(joining.select("conv_id", "joins_at", F.get("path", F.size("path") - 1).alias("joint")), "conv_id").where("depth > joins_at")
    tails = tails.select(
        "conv_id", "depth", "n_convs", F.when(F.col("depth") < F.col("turns"), 1).otherwise(0).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * (F.col("all_chars") - F.col("chars") + F.col("n_chars"))).alias("saved_tokens"),
        F.when(F.col("depth") < F.col("turns"), EMPTY).otherwise(F.col("ends_sha256")).alias("ends_sha256"), "joins_at",
        *[F.coalesce(F.col("joint")[k], zero).alias(f"parent_{k}") for k in ("key_a", "key_b")])
    inner = tails.where("depth > joins_at + 1").withColumn("parent_conv_id", F.col("conv_id")).select(*NODE)
    hanging = tails.where("depth = joins_at + 1").drop("joins_at").unionByName(merged.drop("path", "key_a", "key_b"))
    parents = merged.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_key_a"), F.col("key_b").alias("parent_key_b"),
                            F.col("conv_id").alias("parent_conv_id"))
    return hanging.join(parents, ["depth", "parent_key_a", "parent_key_b"], "left").select(*NODE).union(inner)
