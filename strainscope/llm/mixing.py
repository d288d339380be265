"""Mixing sources to target weights by entropy balancing.

Every source is to give a target number of words. Among all rates at which documents could be
taken so that the targets are met, entropy balancing picks those that depart least from taking
each document once. They are exponentials, ``exp(dual * words)``, with one dual value for each source,
and no document is taken more than twice. Newton iterations on the convex dual find that value;
each step needs the sum over all documents of a source, which is taken over their lengths and how
many documents have each. k different lengths need at least k * k / 2 words, so these lists are short.

Rates are then rounded into whole copies: every document gets the whole part of its rate. One more
copy goes to documents in the order of a hash divided by the rest, until the source has its
words. That order is cut into cells, and only the cell in which a source's words run out is gone
through document by document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainscope.session import reliable_checkpoint
from strainscope.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
# documents of a source that one cell of their order holds on average
CELL_DOCS = 500
NEWTON_STEPS = 60
SEED = 17


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Target words of each source, given ``source`` and ``source_size``.

    Sources in order of their names, null last, weigh ``weights``, over and over, and share
    ``share`` times all words. No target exceeds ``MOST_COPIES`` times its source's size; what
    is beyond goes to the others by weight. The table has a row per source, not per document.
    """
    each = F.array(*map(F.lit, weights))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(by_name) - 1
    most = F.col("source_size") * float(MOST_COPIES)
    # sources reach their bound in the order of bound / weight; the level is the words per
    # weight of those that don't
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (sizes.withColumn("weight", F.element_at(each, (rank % len(weights) + 1).cast("int"))).withColumn("most", most)
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")))
                        .over(Window.partitionBy()))
            .select("source", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target")))


def rate(words: Column, dual: Column) -> Column:
    """How often a document is taken."""
    return F.least(F.lit(float(MOST_COPIES)), F.exp(dual * words))


def balance(lengths: Column, size: Column, target: Column) -> Column:
    """The dual value at which a source gives its target, from its ``lengths`` (words, documents).

    Newton steps that leave the interval in which the value must lie are replaced by halving it.
    """
    def step(at: Column, _: Column) -> Column:
        dual = at["dual"]
        grown = F.aggregate(lengths, F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope")), lambda so_far, length: F.struct(
            (so_far["words"] + length["docs"] * length["size"] * rate(length["size"], dual)).alias("words"),
            (so_far["slope"] + F.when(dual * length["size"] < math.log(MOST_COPIES), length["docs"] * length["size"] * length["size"]
                                      * F.exp(dual * length["size"])).otherwise(0.0)).alias("slope")))
        # computed once a step, since a lambda's arguments are values
        return F.transform(F.array(grown), lambda g: moved(at, g))[0]

    def moved(at: Column, g: Column) -> Column:
        low = F.when(g["words"] < target, at["dual"]).otherwise(at["low"])
        high = F.when(g["words"] < target, at["high"]).otherwise(at["dual"])
        newton = at["dual"] - F.try_divide(g["words"] - target, g["slope"])
        return F.struct(low.alias("low"), high.alias("high"),
                        F.when((newton >= low) & (newton <= high), newton).otherwise((low + high) / 2).alias("dual"))

    # a document has a word at least, so the value can't lie beyond these
    low, high = F.least(F.lit(0.0), F.log(target / size)), F.when(target > size, math.log(MOST_COPIES)).otherwise(0.0)
    start = F.struct(low.alias("low"), high.alias("high"), ((low + high) / 2).alias("dual"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)["dual"]
    return F.when((size > 0) & (target > 0), found).otherwise(0.0)


def document_rates(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``sized`` (``source``, ``size`` and others) with ``source_size``, ``source_docs``, ``target`` and ``rate``."""
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("docs"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"), F.sum("docs").alias("source_docs"),
                                            F.collect_list(F.struct("size", "docs")).alias("lengths"))
    targets = source_targets(sources.drop("lengths"), weights, share)
    duals = reliable_checkpoint(
        sources.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select(F.col("s.source").alias("of"), "source_size", "source_docs", "target",
                balance(F.col("lengths"), F.col("source_size"), F.col("target")).alias("dual")), "duals")
    return sized.join(duals, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", rate(F.col("size"), F.col("dual"))).drop("of", "dual")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``copies``
    (0 to ``MOST_COPIES``) and ``taken`` (words of all copies).

    Documents without words are never taken. Rows that repeat an id are documents of their own
    with the same chance. A null source is a source. Reruns give the same copies.
    """
    sized = reliable_checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    chance = (F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    # what is less than this share of a copy is left to rounding
    whole = F.floor(F.col("rate") + 1e-9)
    rest = F.greatest(F.col("rate") - whole, F.lit(0.0))
    rated = (document_rates(sized, weights, share).withColumn("whole", whole)
             .withColumn("more_words", F.when(rest > 1e-9, F.col("size")).otherwise(0))
             # grows with chance / rest, from 0 to 1
             .withColumn("place", chance / (chance + rest))
             .withColumn("cell", F.floor(F.col("place") * F.greatest(F.lit(1), F.floor(F.col("source_docs") / CELL_DOCS)))))
    before = Window.partitionBy("source").orderBy("cell").rangeBetween(Window.unboundedPreceding, -1)
    missing = F.col("target") - F.sum("whole_words").over(Window.partitionBy("source"))
    cells = reliable_checkpoint(
        rated.groupBy("source", "cell", "target").agg(F.sum("more_words").alias("cell_words"), F.sum(F.col("size") * F.col("whole")).alias("whole_words"))
        .select(F.col("source").alias("of"), F.col("cell").alias("nth_cell"), "cell_words",
                (missing - F.coalesce(F.sum("cell_words").over(before), F.lit(0))).alias("left")), "cells")
    placed = rated.join(cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("nth_cell")))
    inside = (F.col("left") > 0) & (F.col("left") < F.col("cell_words"))
    # where a source's words run out: all documents up to there, then the one that comes
    # nearest to what is still missing
    cell = Window.partitionBy("source", "cell")
    order = cell.orderBy("place", "doc_id", "size")
    fits = F.col("so_far") <= F.col("left")
    gap = F.abs(F.col("missing") - F.col("size"))
    last = (placed.where(inside)
            .withColumn("so_far", F.sum("more_words").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("missing", F.col("left") - F.max(F.when(fits, F.col("so_far")).otherwise(0)).over(cell))
            .withColumn("nth", F.row_number().over(cell.orderBy(F.when(~fits & (F.col("more_words") > 0), gap).asc_nulls_last(), "place", "doc_id")))
            .withColumn("more", fits | ((F.col("nth") == 1) & (gap < F.col("missing")))))
    columns = ["doc_id", "size", "source_size", "target", "whole", "more_words", "more"]
    copies = F.when(F.col("size") > 0, F.col("whole") + (F.col("more") & (F.col("more_words") > 0)).cast("int")).otherwise(0).cast("int")
    return (placed.where(~inside).withColumn("more", F.col("left") > 0).select(columns).unionByName(last.select(columns))
            .select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to the default weights."""
    return mix(read_table(spark, tables_dir, "documents")).drop("copies").select(
        "doc_id", "size", "source_size", "target", "taken")
