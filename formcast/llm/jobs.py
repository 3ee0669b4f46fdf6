"""Jobs over the landed tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each applies one operator with production settings to the whole table and sums
up its result: texts as SHA-256, token ids as CRC-32. Tokenizer files are looked
for in ``tokenizers``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.common_lines import drop_common_lines
from formcast.llm.contamination import find_items
from formcast.llm.documents import read_table
from formcast.llm.near_duplicates import near_duplicate_groups
from formcast.llm.nearest_neighbours import nearest_neighbours
from formcast.llm.packing import pack_documents
from formcast.llm.quality_model import score_quality
from formcast.llm.quality_rules import quality_verdicts
from formcast.llm.repeated_bytes import remove_repeated_bytes
from formcast.llm.repeated_words import remove_repeated_words
from formcast.llm.staging import stage_path
from formcast.llm.token_counts import redacted_token_counts
from formcast.llm.token_files import read_token_files, write_token_files

#: Addresses that must not reach a model.
MAIL_ADDRESS = r"[\w.+-]+@[\w-]+\.[\w.-]*\w"


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, two bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, max_distance=2)


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document before and after mail addresses are redacted."""
    return redacted_token_counts(read_table(spark, folder, "documents"),
                                 tokenizer_file("byte_bpe_50k.json", tokenizers), MAIL_ADDRESS, "<mail>")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its place."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")) \
        .select("doc_id", "item_id", "start", "edits")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings seen earlier."""
    return remove_repeated_bytes(read_table(spark, folder, "documents"), length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document. A quarter of the documents is held out:
    its labels are never learnt from, so they can tell how good the scores are."""
    def held_out(doc_id: str) -> F.Column:
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2

    labels = read_table(spark, folder, "labels").where(~held_out("doc_id"))
    return score_quality(read_table(spark, folder, "documents"), labels, threshold=0.7) \
        .select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_verdicts(read_table(spark, folder, "documents")).drop("doc_key")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 35-word passages found elsewhere."""
    return remove_repeated_words(read_table(spark, folder, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines that ten documents have."""
    return drop_common_lines(read_table(spark, folder, "documents"), min_documents=10, min_chars=1).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    packed = pack_documents(read_table(spark, folder, "documents"),
                            tokenizer_file("word_bpe_49k.json", tokenizers), capacity=2048, end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as compressed token files and read every document back."""
    target = stage_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), target,
                      tokenizer_file("byte_bpe_50k.json", tokenizers), end_id=2)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for one in twenty of all."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
