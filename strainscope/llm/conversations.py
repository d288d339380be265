"""Conversations as a tree of shared beginnings, to see how much training on each beginning once
would save.

Conversations with the same turns are collapsed first, into one weighted sequence with a list of
the conversations that end there. Only these sequences are cut into prefixes, so a conversation
that is repeated a million times costs as much as a single one. A turn is known by a digest of
its role and text; texts themselves are never shuffled. Leaves are the sequences that an
anti-join with all longer sequences' prefixes leaves over.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strainscope.llm.batches import text_slices
from strainscope.session import reliable_checkpoint, ship_library
from strainscope.sources.tables import read_table

# conversation ids are listed by ranges of this many, so that no list of a group grows without bound
IDS_PER_LIST = 4096
# conversations of one family share up to this many opening turns
FAMILY, LONGEST_OPENING = 100, 5
# parents with more children than this, and than a ten-thousandth of all nodes, are joined apart
MANY_CHILDREN = 1000
ROOT = bytes(16)


def _digest(value: Column) -> Column:
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, the digests and lengths of its turns in order. Turns without a
    number come first; those with the same number are ordered by their digests."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.select(
        "conv_id", (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("family"),
        F.struct("turn", _digest(F.concat_ws(":", F.length(role), role, text).cast("binary")).alias("key"),
                 F.length(text).cast("long").alias("chars")).alias("turn"))
    # dealt out by family, which both the lists and the shared openings need
    return (turns.repartition("family").groupBy("family", "conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["key"], t["chars"]))))


def with_shared_openings(lists: DataFrame) -> DataFrame:
    """Rebuild each conversation on the opening of its family's first: the opening's first ``h``
    turns, then its own turns after as many. ``h`` is 0 to 5, by a hash of the id."""
    opening = F.max(F.when(F.col("conv_id") == F.col("family"), F.slice("turns", 1, LONGEST_OPENING))).over(
        Window.partitionBy("family"))
    h = (F.crc32(F.col("conv_id").cast("string")) % (LONGEST_OPENING + 1)).cast("int")
    own = F.slice("turns", h + 1, F.greatest(F.size("turns"), F.lit(1)))
    return lists.withColumn("opening", opening).select(
        "conv_id", F.concat(F.coalesce(F.slice("opening", F.lit(1), h), F.slice("turns", 1, 0)), own).alias("turns"))


PATH = "array<struct<depth:long,node:binary,parent:binary,chars:long,rest:long,ends_sha256:string>>"


def path(turns: list[dict], ends: str) -> list[dict]:
    """The nodes that a sequence of turns leads through, the root first. ``rest`` counts the
    characters from a node to the end, where ``ends`` is noted."""
    nodes = list(accumulate((t["key"] for t in turns), lambda so_far, key: sha256(so_far + key).digest()[:16], initial=ROOT))
    chars = [0, *(t["chars"] for t in turns)]
    rest = list(accumulate(reversed(chars)))[::-1]
    return [{"depth": d, "node": node, "parent": nodes[d - 1] if d else None, "chars": chars[d], "rest": rest[d],
             "ends_sha256": ends if d == len(turns) else None} for d, node in enumerate(nodes)]


def collapse(lists: DataFrame) -> DataFrame:
    """One row for each distinct sequence of turns: the smallest ``conv_id`` that has it, ``n``, how
    many have it, and its ``path`` through the tree, with a digest of all their ids at its end."""
    ship_library(lists.sparkSession)
    whole = _digest(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), "").cast("binary"))
    parts = (lists.select("conv_id", "turns", whole.alias("whole"), F.floor(F.col("conv_id") / IDS_PER_LIST).alias("part"))
             .groupBy("whole", "part").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"), F.first("turns").alias("turns"))
             .select("whole", "part", "turns", F.col("ids")[0].alias("conv_id"), F.size("ids").alias("n"),
                     F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for part in text_slices(batch, "ids") for row in part.to_pylist())
        # the lists of a sequence follow one another, and only one is held at a time
        for _, same in groupby(rows, itemgetter("whole")):
            first = next(same)
            ends, n = sha256(first["ids"].encode()), first["n"]
            for row in same:
                ends.update(b"," + row["ids"].encode())
                n += row["n"]
            yield {"conv_id": first["conv_id"], "n": n, "path": path(first["turns"], ends.hexdigest())}

    columns = f"conv_id long, n long, path {PATH}"
    shape = to_arrow_schema(T.StructType.fromDDL(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(sequences(batches), 1000):
            yield pa.RecordBatch.from_pylist(list(some), schema=shape)

    return parts.repartition("whole").sortWithinPartitions("whole", "part").mapInArrow(run, columns)


def prefix_tree(lists: DataFrame) -> DataFrame:
    """The tree of all beginnings of the conversations in ``lists`` (``conv_id``, ``turns``).

    A node is a distinct sequence of first turns; the conversations that start with it are its
    members. A node is named by its smallest member and its depth. ``n_leaves`` counts the childless
    nodes of its subtree, ``saved_tokens`` the characters that there all members but one repeat.
    Conversations without turns end at the root; an empty table gives no rows.
    """
    found = reliable_checkpoint(collapse(lists), "sequences")
    nodes = reliable_checkpoint(
        found.select("conv_id", "n", F.inline("path")).groupBy("node")
        .agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
             F.sum("n").alias("n_convs"), F.max("ends_sha256").alias("ends_sha256")), "nodes")
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    leaves = (found.select("conv_id", F.element_at("path", -1)["node"].alias("node"))
              .join(children, F.col("node") == F.col("parent"), "left_anti").select("conv_id", F.lit(1).alias("leaf")))
    # each node's text counts once for the sequence that names it; those nodes are its last ones
    named = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"))
    once = F.when(F.col("top").isNull(), 0).otherwise(F.least("rest", "rest_named"))
    sums = (found.join(named, "conv_id", "left").join(leaves, "conv_id", "left")
            .select("n", "leaf", "top", F.get("path", F.col("top").cast("int"))["rest"].alias("rest_named"), F.inline("path"))
            .groupBy("node").agg(F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
                                 F.sum(F.col("n") * F.col("rest") - once).alias("saved_tokens")))
    tree = nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").join(sums, "node")
    return _with_parents(nodes, children, tree).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))


def _with_parents(nodes: DataFrame, children: DataFrame, tree: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. Parents of very many nodes are at most 10,000 and are broadcast, so
    no key of the other join stands for more than a ten-thousandth of the nodes."""
    limit = max(MANY_CHILDREN, nodes.count() // 10_000)
    parents = children.join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    large = F.broadcast(parents.where(F.col("n_children") > limit).drop("n_children"))
    small = parents.where(F.col("n_children") <= limit).drop("n_children")
    others = tree.join(large.select("parent"), "parent", "left_anti").join(small, "parent", "left")
    return tree.join(large, "parent").unionByName(others)


def shared_beginnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of all conversations, after each family got its shared openings."""
    return prefix_tree(with_shared_openings(turn_lists(read_table(spark, tables_dir, "conversations"))))
