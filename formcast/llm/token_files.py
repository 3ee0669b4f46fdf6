"""Token ids of a corpus as compressed files, in the order of document ids.

A token file is a Parquet file whose rows are frames of ``token_codec``. A frame
holds whole documents, about ``FRAME_IDS`` ids, so it can be read by itself, and
rows of frames in the order of (shard, frame) hold the corpus in order. Spark's
own writer commits the files, which makes them safe against lost executors and
lets them lie in any store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.llm.documents import keyed_texts, public_id, small_batches
from formcast.llm.staging import stage
from formcast.llm.token_codec import decode_frame, encode_frame
from formcast.llm.vocabulary import text_encoder

FRAME_IDS = 6_000_000
FRAME_SCHEMA = "shard int, frame int, n_ids long, doc_ids binary, doc_lengths binary, ids binary"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize whole texts, end each with ``end_id``, and write them to
    ``folder``, which must not exist yet, in ascending order of ids.

    ``tokenizer`` is a file of a byte-level vocabulary with fewer than 65,536
    ids. A null text is empty and has its end id only; repeated rows are
    written each; a null id comes first.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(tokenizer, keeps_space=True), TaskContext.get().partitionId()
        doc_ids, held, size, frame = [], [], 0, 0

        def row() -> pa.RecordBatch:
            lengths = np.fromiter((len(x) // 4 for x in held), "<i8", len(held))
            ids = np.frombuffer(b"".join(held), "<u4")
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([frame], pa.int32()), pa.array([len(ids)], pa.int64()),
                *(pa.array([x], pa.binary()) for x in
                  (np.array(doc_ids, "<i8").tobytes(), lengths.tobytes(), encode_frame(ids)))],
                names=[c.split()[0] for c in FRAME_SCHEMA.split(", ")])

        for batch in small_batches(batches):
            doc_ids += batch.column("doc_id").to_pylist()
            found = [ids + end for ids in encoder.encode(batch.column("text").to_pylist())]
            held += found
            size += sum(map(len, found)) // 4
            if size >= FRAME_IDS:
                yield row()
                doc_ids, held, size, frame = [], [], 0, frame + 1
        if held:
            yield row()

    keyed_texts(docs, id_col, text_col).repartitionByRange("doc_id", "doc_key") \
        .sortWithinPartitions("doc_id", "doc_key").select("doc_id", "text") \
        .mapInArrow(run, FRAME_SCHEMA).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document: ``start`` counts the ids
    of all documents before it, ``ids`` are little-endian unsigned 32-bit
    numbers. Fails if a block's checksum doesn't match."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, frame, doc_ids, lengths, data = (batch.column(c)[i].as_py() for c in
                                                        ("shard", "frame", "doc_ids", "doc_lengths", "ids"))
                doc_ids, lengths = np.frombuffer(doc_ids, "<i8"), np.frombuffer(lengths, "<i8")
                ids, ends = decode_frame(data).astype("<u4", copy=False).tobytes(), np.cumsum(lengths)
                for at in range(0, len(doc_ids), 1000):
                    part = slice(at, at + 1000)
                    starts = ends[part] - lengths[part]
                    n = len(starts)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(n, shard), pa.int32()), pa.array(np.full(n, frame), pa.int32()),
                        pa.array(doc_ids[part]), pa.array(starts), pa.array(lengths[part]),
                        pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends[part].tolist())], pa.binary())],
                        names=["shard", "frame", "doc_id", "place", "n_tokens", "ids"])

    frames = spark.read.schema(FRAME_SCHEMA).parquet(folder)
    # One number for each shard, and then for each frame of a shard.
    shards = frames.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", (
        F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))
    # Stored first, as its size then lets Spark keep the ids where they are.
    starts = stage(frames.select("shard", "frame", (F.sum("n_ids").over(
        Window.partitionBy("shard").orderBy("frame")) - F.col("n_ids")).alias("within")).join(shards, "shard"), "frame-starts")
    read = frames.mapInArrow(run, "shard int, frame int, doc_id long, place long, n_tokens long, ids binary")
    return read.join(starts, ["shard", "frame"]).select(
        public_id(), (F.col("base") + F.col("within") + F.col("place")).alias("start"), "n_tokens", "ids")
