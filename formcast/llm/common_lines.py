"""Dropping lines that many documents share, with DataFrame functions only.

Line hashes are written once, range-partitioned and sorted by document and
position. The first occurrence of a line in each document is taken from that order
and counted, and what comes back for a document is a compressed bitmap of the lines
to keep. No text is shuffled to find common lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.documents import doc_key
from formcast.llm.staging import stage

BLANK = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines the same: ASCII white space at both ends and the
    case of A-Z don't count."""
    bare = F.btrim(line, F.lit(BLANK))
    # lower() changes other letters too, so it serves pure ASCII lines only.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)) \
        .otherwise(F.translate(bare, _UPPER, _LOWER))


def line_bitmaps(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, doc_key, keep): bitmaps of the lines to keep, for documents that lose any.

    A line goes, in every document, if its key has ``min_chars`` code points
    and is found in ``min_documents`` documents. ``keep`` maps the number of a
    block of 64 lines to its bits; a block that keeps all its lines is left out.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    # Lower-casing and stripping leave line breaks alone, so a text is split once.
    lines = docs.select(F.col(id_col).alias("doc_id"), doc_key(docs[id_col], text).alias("doc_key"),
                        F.posexplode(F.split(text, "\n", -1)).alias("position", "line"))
    keys = lines.select("doc_id", "doc_key", "position", line_key(F.col("line")).alias("key")) \
        .where(F.char_length("key") >= min_chars) \
        .select(F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"), "doc_id", "doc_key", "position")
    keys = stage(keys, "line-hashes")
    # With the document in the range, a line that a third of all have is spread
    # over many partitions; each sends one count of it.
    of_document = ["h1", "h2", "doc_id", "doc_key"]
    ranged = keys.repartitionByRange(*of_document).sortWithinPartitions(*of_document, "position")
    before = F.lag("position").over(Window.partitionBy(*of_document).orderBy("position"))
    first = ranged.withColumn("before", before).where(F.col("before").isNull())
    common = first.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents)
    dropped = keys.join(common.select("h1", "h2"), ["h1", "h2"], "left_semi") \
        .groupBy("doc_id", "doc_key", F.shiftright("position", 6).alias("block")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, position & 63)")).alias("bits"))
    return dropped.groupBy("doc_id", "doc_key").agg(F.map_from_entries(
        F.collect_list(F.struct("block", F.bitwise_not("bits")))).alias("keep"))


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with common lines cut out of the text, and with the columns
    ``n_lines`` (before) and ``n_dropped``. Other lines stay as they are, joined
    by a line break. A null or empty text is one empty line; it becomes empty.
    """
    bitmaps = line_bitmaps(docs, min_documents, min_chars, id_col, text_col)
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    marks = bitmaps.select(F.col("doc_id").alias("_line_id"), F.col("doc_key").alias("_line_key"),
                           F.col("keep").alias("_line_keep"))
    joined = docs.withColumn("_line_own", doc_key(docs[id_col], text)).join(
        marks, F.col(id_col).eqNullSafe(F.col("_line_id")) & (F.col("_line_own") == F.col("_line_key")), "left")
    lines = F.split(text, "\n", -1)

    def kept(_: Column, at: Column) -> Column:
        bits = F.element_at("_line_keep", F.shiftright(at, 6))
        return F.coalesce(F.call_function("shiftright", bits, at.bitwiseAND(63)).bitwiseAND(1) == 1, F.lit(True))

    dropped = F.aggregate(F.map_values("_line_keep"), F.lit(0).cast("long"),
                          lambda total, bits: total + F.bit_count(F.bitwise_not(bits)))
    out = {text_col: F.when(F.col("_line_keep").isNull(), text)
           .otherwise(F.array_join(F.filter(lines, kept), "\n")),
           "n_lines": F.size(lines).cast("long"), "n_dropped": F.coalesce(dropped, F.lit(0).cast("long"))}
    return joined.select(*(docs[c] for c in docs.columns if c not in out),
                         *(value.alias(name) for name, value in out.items()))
