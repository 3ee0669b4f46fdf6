"""Quality rules: counts over each text, and lines that a host puts everywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.anchors import window_hashes
from formcast.llm.common_lines import BLANK
from formcast.llm.documents import doc_key, keyed_texts, public_id, small_batches
from formcast.llm.repeated_words import word_units

SYMBOLS = b"#*$%&|<>"
#: Bytes that are no code point of a word: white space, and all but the first byte of a character.
_NOT_COUNTED = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
COUNTS_SCHEMA = "doc_id long, doc_key long, n_words long, word_chars long, n_symbols long, " \
    "n_dup_lines long, n_repeat_words long"


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                window: int = 8) -> DataFrame:
    """Counts over each whole text, one row per input row.

    ``n_words`` words parted by ASCII white space, ``word_chars`` code points in
    them, ``n_symbols`` characters often left by markup, ``n_dup_lines`` lines
    with a word that equal an earlier one, ``n_repeat_words`` words within runs
    of ``window`` words that the text has twice or more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [t.as_py() for t in batch.column("text")]
            hashes, offsets = word_units(batch)
            lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("doc_key"), pa.array(np.diff(offsets)),
                pa.array([len(t.translate(None, _NOT_COUNTED)) for t in texts], pa.int64()),
                pa.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], pa.int64()),
                pa.array([len(x) - len(set(x)) for x in lines], pa.int64()),
                pa.array(repeated_word_counts(hashes, offsets, window))],
                names=[c.split()[0] for c in COUNTS_SCHEMA.split(", ")])

    return keyed_texts(docs, id_col, text_col).mapInArrow(run, COUNTS_SCHEMA)


def repeated_word_counts(hashes: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Words of each row that lie in a window the row has twice or more."""
    found = window_hashes(hashes, window)
    row = np.searchsorted(offsets, np.arange(len(found)), side="right") - 1
    starts = np.flatnonzero(np.arange(len(found)) + window <= offsets[row + 1]) if len(found) else row
    key, row = found[starts], row[starts]
    order = np.lexsort((key, row))
    same = (key[order][1:] == key[order][:-1]) & (row[order][1:] == row[order][:-1])
    if not same.any():
        return np.zeros(len(offsets) - 1, np.int64)
    repeated = starts[order[np.r_[same, False] | np.r_[False, same]]]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + window, -1)
    covered = np.r_[0, np.cumsum(np.cumsum(edges)[:-1] > 0)]
    return covered[offsets[1:]] - covered[offsets[:-1]]


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(BLANK))))


def host_line_removals(docs: DataFrame, max_documents: int = 20, id_col: str = "doc_id",
                       text_col: str = "text", host_col: str = "source") -> DataFrame:
    """(doc_id, doc_key, removed_chars, host_lines): characters each document loses
    when lines that its host repeats are removed, and the hashes of these lines;
    documents that lose none are left out.

    Lines are compared without case and outer ASCII white space. A line is removed if
    more than ``max_documents`` different documents of the host have it. Documents
    with the same lines count once, so a page that is stored in many copies is
    left to de-duplication. A null host is a host of its own.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    hashes = F.transform(F.split(text, "\n", -1), lambda line: F.struct(
        line_hash(line).alias("line"), F.char_length(F.btrim(line, F.lit(BLANK))).alias("chars")))
    lines = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("doc_id"),
                        doc_key(docs[id_col], text).alias("doc_key"),
                        F.coalesce(F.xxhash64(F.lit(1), host_col), F.lit(0)).alias("host"),
                        F.filter(hashes, lambda line: line["chars"] > 0).alias("lines"))
    each = lines.select("doc_id", "doc_key", "host", F.xxhash64("lines").alias("page"),
                        F.explode("lines").alias("at"))
    own = each.groupBy("host", "at.line", "doc_id", "doc_key").agg(
        F.sum("at.chars").alias("chars"), F.min("page").alias("page"))
    frequent = own.select("host", "line", "page").distinct() \
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") > max_documents)
    return own.join(frequent.select("host", "line"), ["host", "line"], "left_semi") \
        .groupBy("doc_id", "doc_key").agg(F.sum("chars").alias("removed_chars"), F.collect_list("line").alias("host_lines"))


def quality_verdicts(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
                     max_documents: int = 20, max_removed: float = 0.7, id_col: str = "doc_id",
                     text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts and verdict of every document, one row per input row.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated runs. ``kept``: not
    failed, and not depleted, i.e. the lines that its host repeats hold at most
    ``max_removed`` of its characters in words. A null text has no words and fails.
    """
    return _judged(docs, min_words, max_repeat_percent, max_documents, max_removed, id_col, text_col,
                   host_col).drop("host_lines")


def _judged(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, max_documents: int = 20,
            max_removed: float = 0.7, id_col: str = "doc_id", text_col: str = "text",
            host_col: str = "source") -> DataFrame:
    """``quality_verdicts`` with the hashes of the lines to remove."""
    removed = host_line_removals(docs, max_documents, id_col, text_col, host_col)
    counts = text_counts(docs, id_col, text_col).join(removed, ["doc_id", "doc_key"], "left")
    failed = (F.col("n_words") < min_words) | \
        (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    gone = F.coalesce(F.col("removed_chars"), F.lit(0))
    # Characters of removed lines hold the spaces between words as well.
    total = F.col("word_chars") + F.col("n_words")
    return counts.select(public_id(), "doc_key", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", failed.alias("base_failed"),
                         (~failed & (gone <= max_removed * total)).alias("kept"), gone.alias("removed_chars"),
                         "host_lines")


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        **rules) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with the lines that
    their host repeats cut out of the text. Other lines stay as they are."""
    good = _judged(docs, id_col=id_col, text_col=text_col, **rules).where("kept") \
        .select(F.col("doc_id").alias("_good_id"), F.col("doc_key").alias("_good_key"),
                F.col("host_lines").alias("_good_lines")).distinct()
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    joined = docs.join(good, docs[id_col].eqNullSafe(good._good_id) & (doc_key(docs[id_col], text) == good._good_key))
    left = F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(good._good_lines, line_hash(line)))
    cut = F.when(good._good_lines.isNull(), docs[text_col]).otherwise(F.array_join(left, "\n"))
    return joined.select(*(cut.alias(c) if c == text_col else docs[c] for c in docs.columns))
