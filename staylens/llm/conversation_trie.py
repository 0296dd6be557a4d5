"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations that begin with the same turns share a path from the root.  Their turns stand in
columns, a block of ``WIDTH`` positions at a time, and one ROLLUP over those columns aggregates all
prefixes of a block together.  A later block is keyed by the node that the earlier turns lead to,
so blocks of any depth are rolled up at once.  That node's key is the exclusive-or of one hash per
(position, turn), two times 64 bits, which a prefix sum over blocks gives without walking the trie.

Subtrees need no walk either.  Each node belongs to its smallest conversation, so a conversation
owns the end of its path, from the first turn that no smaller one shares.  What a subtree holds is
then a sum over the conversations that pass through its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.session import written

#: Turn columns in a block.
WIDTH = 8
#: Blocks of one conversation that one task orders at most, as a power of two.
STRETCH = 10
#: Conversation ids in one piece of a node's list, at most, as a power of two.
PIECE = 10
TURNS = [f"t{i}" for i in range(WIDTH)]
#: Hexadecimal digits of a turn's digest; its text's length follows them.
DIGEST = 32


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn_key`` (digest of role and text, then the text's length), ``part``, ``place``.

    Rows ascend by turn (null first), then role, then text; null roles and texts are empty.  A long
    conversation lies in several parts, in order.
    """
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    rows = turns.select(turns["conv_id"].alias("conv_id"), turns["turn"].alias("turn"), role.alias("role"), text.alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    digest = F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))
    place = F.monotonically_increasing_id()
    return written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("conv_id", F.concat(digest, F.length("text")).alias("turn_key"), place.alias("place"))
                   .withColumn("part", F.shiftright("place", 33)))


def spans(ordered: DataFrame) -> DataFrame:
    """One row per conversation and part: where it begins there, turns in earlier parts, turns in all."""
    of_conversation = Window.partitionBy("conv_id")
    earlier = of_conversation.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = ordered.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("held"))
    return held.select("conv_id", "part", "first", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
                       F.sum("held").over(of_conversation).alias("length"))


def placed_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``length``, ``position`` and ``turn_key`` of each turn; one null turn for each conversation."""
    ordered = ordered_turns(turns)
    found = written(spans(ordered))
    rows = ordered.join(found, ["conv_id", "part"]).select(
        "conv_id", "length", (F.col("place") - F.col("first") + F.col("before")).alias("position"), "turn_key")
    return rows.union(_marks(found.where("before = 0").select("conv_id", "length")))


def regrown_turns(turns: DataFrame, family: int = 100, most: int = 6) -> DataFrame:
    """Like ``placed_turns``, after each conversation took over the opening of its family's first one.

    Conversation c gets the first h turns of conversation c - c % ``family`` (all if it has fewer,
    none if it doesn't exist), then its own turns after its first h; h = crc32(c) % ``most``.
    """
    ordered = ordered_turns(turns)
    head = F.col("conv_id") - F.col("conv_id") % family
    found = spans(ordered).withColumns({"head": head, "h": F.crc32(F.col("conv_id").cast("string")) % most})
    heads = (ordered.where(F.col("conv_id") == head)
             .join(spans(ordered.where(F.col("conv_id") == head)), ["conv_id", "part"])
             .withColumn("position", F.col("place") - F.col("first") + F.col("before")).where(F.col("position") < most)
             .groupBy(F.col("conv_id").alias("head"))
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("position", "turn_key"))), lambda t: t["turn_key"])
                  .alias("opening")))
    opening = F.slice(F.coalesce("opening", F.array().cast("array<string>")), F.lit(1), F.col("h").cast("int"))
    found = written(found.join(heads, "head", "left").withColumn("opening", opening)
                    .withColumn("shift", F.size("opening") - F.col("h"))
                    .withColumn("total", F.greatest(F.col("length"), F.col("h")) + F.col("shift")))
    own = (ordered.join(found.drop("opening"), ["conv_id", "part"])
           .withColumn("position", F.col("place") - F.col("first") + F.col("before"))
           .where(F.col("position") >= F.col("h"))
           .select("conv_id", F.col("total").alias("length"), F.col("position") + F.col("shift"), "turn_key"))
    once = found.where("before = 0").withColumn("length", F.col("total"))
    taken = once.select("conv_id", "length", F.posexplode("opening"))
    return own.union(taken).union(_marks(once)).toDF("conv_id", "length", "position", "turn_key")


def _marks(conversations: DataFrame) -> DataFrame:
    return conversations.select("conv_id", "length", F.lit(0).cast("bigint"), F.lit(None).cast("string"))


def _characters(turn: Column) -> Column:
    return F.coalesce(F.substring(turn, DIGEST + 1, 20).cast("bigint"), F.lit(0))


def _steps(lane: str) -> list[Column]:
    """For each turn column, what it adds to a node's key; nothing where it is null."""
    return [F.when(F.col(t).isNull(), F.lit(0)).otherwise(F.xxhash64(F.lit(lane), "block", F.lit(i), t))
            for i, t in enumerate(TURNS)]


def _joined(keys: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseXOR(b), keys)


def blocks(placed: DataFrame) -> DataFrame:
    """One row per conversation and block of positions: its turns, and the key and characters before them."""
    block = F.floor(F.col("position") / WIDTH)
    columns = [F.max(F.when(F.col("position") % WIDTH == i, F.col("turn_key"))).alias(t) for i, t in enumerate(TURNS)]
    rows = placed.groupBy("conv_id", block.alias("block")).agg(F.max("length").alias("length"), *columns)
    rows = rows.withColumns({"stretch": F.shiftright("block", STRETCH), "x": _joined(_steps("x")), "y": _joined(_steps("y")),
                             "characters": sum((_characters(F.col(t)) for t in TURNS), F.lit(0))})
    rows = written(rows)
    totals = {"x": F.bit_xor, "y": F.bit_xor, "characters": F.sum}

    def before(window, suffix: str) -> dict[str, Column]:
        return {f"{c}_{suffix}": F.coalesce(total(c).over(window), F.lit(0)) for c, total in totals.items()}

    def preceding(*keys: str, by: str):
        return Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)

    # Two levels, so that no task orders all blocks of a very long conversation.
    long = rows.where(F.col("length") > WIDTH << STRETCH).groupBy("conv_id", "stretch").agg(
        *(total(c).alias(c) for c, total in totals.items()))
    far = long.withColumns(before(preceding("conv_id", by="stretch"), "far")).drop(*totals)
    near = rows.withColumns(before(preceding("conv_id", "stretch", by="block"), "near"))
    both = near.join(far, ["conv_id", "stretch"], "left")

    def sum_of(column: str, add) -> Column:
        return add(F.col(f"{column}_near"), F.coalesce(f"{column}_far", F.lit(0)))

    node = F.struct("block", sum_of("x", Column.bitwiseXOR).alias("x"), sum_of("y", Column.bitwiseXOR).alias("y"),
                    sum_of("characters", Column.__add__).alias("characters"))
    return written(both.select("conv_id", "length", node.alias("before"), *TURNS))


def prefixes(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """One row per node, with ``aggregates`` over the conversations that pass through it.

    Columns: ``node`` and ``parent`` (keys), ``depth``, ``passed`` (characters before the node's last turn).
    """
    kept = WIDTH - F.log2(F.grouping_id() + 1).cast("int")  # turn columns that aren't rolled up
    rolled = (rows.rollup("before", *TURNS).agg(kept.alias("kept"), *aggregates)
              .where(F.col("before").isNotNull() & (F.col("kept") >= 0)).withColumn("block", F.col("before.block")))
    last = F.col("kept") - 1
    turns = F.array(*TURNS)
    # The node before a later block is the last node of the block before it.
    rolled = rolled.where(F.when(F.col("kept") == 0, F.col("block") == 0).otherwise(F.get(turns, last).isNotNull()))

    def keys(drop_last: bool) -> Column:
        lanes = []
        for lane in "xy":
            key = _joined([F.col(f"before.{lane}"), *_steps(lane)])
            own = F.coalesce(F.get(F.array(*_steps(lane)), last), F.lit(0))
            lanes.append((key.bitwiseXOR(own) if drop_last else key).alias(lane))
        return F.struct(*lanes)

    characters = sum((_characters(F.col(t)) for t in TURNS), F.col("before.characters"))
    return rolled.select(
        keys(False).alias("node"), F.when(F.col("kept") > 0, keys(True)).alias("parent"),
        (F.col("block") * WIDTH + F.col("kept")).alias("depth"),
        (characters - F.coalesce(_characters(F.get(turns, last)), F.lit(0))).alias("passed"),
        *rolled.columns[len(TURNS) + 2:-1])


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which follow one another; only one piece is held at a time."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema=schema)

    schema = pa.schema([("node", pa.struct([("x", pa.int64()), ("y", pa.int64())])), ("ends_sha256", pa.string())])
    for piece in chain.from_iterable(b.to_pylist() for b in batches):
        if piece["node"] == node:
            digest.update(b",")
        else:
            if digest:
                yield row()
            node, digest = piece["node"], hashlib.sha256()
        digest.update(piece["ids"].encode())
    if digest:
        yield row()


def hashed_ends(ends: DataFrame) -> DataFrame:
    """Per ``node``, SHA-256 of the ascending ids of the conversations that end there, joined by commas."""
    pieces = (ends.groupBy("node", F.shiftright("conv_id", PIECE).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    along = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return along.mapInArrow(_hash_lists, "node struct<x:bigint,y:bigint>, ends_sha256 string")


def prefix_trie(placed: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations in ``placed`` (see ``placed_turns``).

    ``conv_id`` is the smallest conversation that begins so and, with ``depth``, names the node.
    ``parent_conv_id`` is null for the root, which has depth 0 and stands for the empty opening.
    ``n_convs`` counts conversations, ``n_children`` next turns, ``n_leaves`` openings below that
    nothing continues.  ``saved_tokens`` is what storing each node of the subtree once saves, in
    characters of text.  ``ends_sha256`` identifies the conversations that end at the node.  Repeated
    turns are turns of their own.  Without conversations there are no rows.
    """
    rows = blocks(placed)
    nodes = written(prefixes(rows, F.min("conv_id").alias("conv_id"), F.max("length").alias("longest")))
    owned = written(nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.min_by("parent", "depth").alias("parent"), F.min("passed").alias("shared"),
        F.count_if(F.col("longest") == F.col("depth")).alias("leaves")))
    branches = owned.join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("joins")), "parent", "left")
    # The last block tells where a conversation ends.
    final = rows.where(F.col("before.block") == F.floor(F.greatest(F.col("length") - 1, F.lit(0)) / WIDTH)) \
        .withColumn("block", F.col("before.block"))
    lanes = [_joined([F.col(f"before.{lane}"), *_steps(lane)]).alias(lane) for lane in "xy"]
    ends = final.select("conv_id", F.struct(*lanes).alias("node"),
                        sum((_characters(F.col(t)) for t in TURNS), F.col("before.characters")).alias("all"))
    # A conversation that owns no node shares all its turns with smaller ones.
    known = written(ends.join(branches.drop("parent"), "conv_id", "left").select(
        "conv_id", "node", "top", "joins", F.coalesce("shared", "all").alias("shared"),
        F.coalesce("leaves", F.lit(0)).alias("leaves")))
    first = F.min_by(F.struct("top", "joins", "shared"), "conv_id")
    whole = prefixes(rows.join(known.drop("node"), "conv_id"), F.min("conv_id").alias("conv_id"),
                     F.count(F.lit(1)).alias("n_convs"), F.sum("shared").alias("shared"),
                     F.sum("leaves").alias("n_leaves"), first.alias("first"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    saved = F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("passed")
    return (whole.join(children, "node", "left").join(hashed_ends(known), "node", "left").select(
        "conv_id", "depth",
        F.when(F.col("depth") > F.col("first.top"), F.col("conv_id")).otherwise(F.col("first.joins")).alias("parent_conv_id"),
        "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations, each grown from the opening of the first one of its hundred."""
    return prefix_trie(regrown_turns(spark.read.parquet(f"{data_dir}/conversations.parquet")))
