"""Fingerprints of documents: Merkle trees over sentences, paragraphs and sections.

The leaves are sentences, long ones in several parts. A paragraph (a line) is hashed from its text, a section from its
paragraphs and the root from its sections, so equal roots mean equal texts, and where two
trees differ one finds the edited section, then the paragraph, then the sentence. A section
ends where a paragraph's hash ends in 0, so an added paragraph moves no later border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainscope.sources.tables import read_table

# documents whose neighbours are looked up together: those with equal id div IDS
IDS = 2048
# sentences of more characters are cut, on average after every CUT_WORDS words
LONG, CUT_WORDS = 64, 4
# where words end: after anything but letters, and after each letter of scripts without spaces (Thai,
# Lao, Burmese, Khmer, Japanese and Chinese) or of endless words
WORD_END = (r"(?<=[[^\p{L}\p{M}]\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"
            r"|(?<=\p{L}{32})")


def cut_sentence(sentence: Column) -> Column:
    """Put line breaks into a long sentence after words chosen by their hash, so that an edit
    moves no border elsewhere."""
    words = F.transform(F.split(sentence, WORD_END), lambda w: F.when(F.xxhash64(w) % CUT_WORDS == 0, F.concat(w, F.lit("\n"))).otherwise(w))
    return F.when(F.length(sentence) > LONG, F.rtrim(F.array_join(words, ""), F.lit("\n"))).otherwise(sentence)


def leaves(text: Column) -> Column:
    """A 32-bit code for each sentence or part of a long one, in order. Null is taken as empty."""
    sentences = F.transform(F.split(F.coalesce(text, F.lit("")), r"(?<=[.!?]) |\n"), cut_sentence)
    return F.transform(F.split(F.array_join(sentences, "\n"), r"\n"), lambda s: F.shiftright(F.xxhash64(s), 32).cast("int"))


def paragraph_hashes(text: Column) -> Column:
    """SHA-256 of each line, in order."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\n"), lambda p: F.sha2(p, 256))


def section_hashes(paragraphs: Column) -> Column:
    """SHA-256 of each section's paragraph hashes, in order."""
    marked = F.array_join(F.transform(paragraphs, lambda h: F.when(h.endswith("0"), F.concat(h, F.lit("|"))).otherwise(h)), "")
    return F.transform(F.split(F.rtrim(marked, F.lit("|")), r"\|"), lambda s: F.sha2(s, 256))


def root(sections: Column) -> Column:
    """SHA-256 of a document's section hashes."""
    return F.sha2(F.array_join(sections, ""), 256)


def merkle_tree(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``root``, ``sections``, ``paragraphs`` and ``sentences`` of every row."""
    return (docs.select("doc_id", "text").withColumn("paragraphs", paragraph_hashes(F.col("text")))
            .withColumn("sections", section_hashes(F.col("paragraphs")))
            .select("doc_id", root(F.col("sections")).alias("root"), "sections", "paragraphs",
                    leaves(F.col("text")).alias("sentences")))


def fingerprint(text: Column, sentences: Column) -> Column:
    """Root and sentence codes as one string, from which ``likeness`` can be told."""
    return F.concat_ws(":", root(section_hashes(paragraph_hashes(text))),
                       F.array_join(F.transform(sentences, lambda c: F.lpad(F.hex(c.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct sentences that two documents have in common, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the document with the next smaller id (for the smallest: of
    that with the largest).

    Documents meet their neighbours in blocks of ``IDS`` ids; the first of a block also goes to
    the block before it, so texts are shuffled once.
    """
    docs = docs.select("doc_id", "text", F.floor(F.col("doc_id") / IDS).alias("block"), F.lit(False).alias("guest"))
    heads = docs.groupBy("block").agg(F.max_by("text", "doc_id").alias("text"), F.max("doc_id").alias("doc_id"))
    blocks = docs.groupBy("block").agg(F.lit(1).alias("one")).select("block")
    wide = Window.orderBy("block")
    host = F.coalesce(F.lead("block").over(wide), F.min("block").over(Window.partitionBy()))
    hosts = blocks.select("block", host.alias("host"))
    guests = heads.join(hosts, "block").select("doc_id", "text", F.col("host").alias("block"), F.lit(True).alias("guest"))
    near = Window.partitionBy("block").orderBy("guest", F.desc("doc_id"), "text")
    return docs.unionByName(guests).withColumn("next_text", F.lead("text").over(near)).where("not guest").drop("block", "guest")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, whose second half comes from the next
    document, and tell how alike the fingerprints are.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` for every row. Null is taken as empty. Rows that repeat an
    id follow one another in order of their texts.
    """
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    half = F.floor(F.length("text") / 2).cast("int")
    return (with_next(docs).select("doc_id", text.alias("text"), following.alias("next_text"))
            .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                                           F.substring("next_text", F.lit(1), half)))
            .withColumns({"own": leaves(F.col("text")), "changed": leaves(F.col("edited")), "other": leaves(F.col("next_text"))})
            .select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    fingerprint(F.col("text"), F.col("own")).alias("fingerprint"),
                    fingerprint(F.col("edited"), F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("own"), F.col("other")).alias("near_next")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edited_fingerprints(read_table(spark, tables_dir, "documents"))
