"""Token files: the corpus as wavelet matrices, one file per shard.

Documents are range-partitioned and sorted by id; every task writes its shards one by one.
A file holds, little-endian: the magic number, the number of documents, their ids (with a
bitmap of the NULL ones), where each one's tokens end, and the wavelet matrix of all tokens.
The list of files is written by Spark once all are there. It names the files of the attempts
that succeeded, so the leftovers of a lost executor are never read.

Paths go through Arrow's file systems, so the folder may lie in any store that they support.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts.llm.tokens import tokenizer_path, word_encoder
from shopmarts.llm.wavelet import WaveletMatrix
from shopmarts.session import fresh_dir

END_ID = 2
SHARD_TOKENS = 2_000_000
MAGIC = 0x31544D57


def _store(folder: str) -> tuple[pa.fs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return pa.fs.FileSystem.from_uri(folder)


def write_shard(folder: str, name: str, doc_ids: list[int | None], ids: list[bytes]) -> None:
    """Write documents, given as little-endian 32-bit ids, to one file."""
    ends = np.cumsum([len(x) // 4 for x in ids])
    known = np.array([x is not None for x in doc_ids])
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(np.array([MAGIC, len(ids)], "<u8").tobytes())
        out.write(np.array([x or 0 for x in doc_ids], "<i8").tobytes() + np.packbits(known).tobytes())
        out.write(ends.astype("<u8").tobytes())
        out.write(WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4")).to_bytes())


def read_shard(folder: str, name: str) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """A file's document ids, the ends of their tokens, and its tokens."""
    store, path = _store(folder)
    with store.open_input_file(f"{path}/{name}") as file:
        data = file.read()
    magic, docs = np.frombuffer(data, "<u8", 2).tolist()
    if magic != MAGIC:
        raise ValueError(f"{folder}/{name} is not a token file")
    at = 16 + 8 * docs
    known = np.unpackbits(np.frombuffer(data, np.uint8, -(-docs // 8), at), count=docs)
    doc_ids = [x if k else None for x, k in zip(np.frombuffer(data, "<i8", docs, 16).tolist(), known)]
    at += -(-docs // 8)
    return doc_ids, np.frombuffer(data, "<u8", docs, at).astype(np.int64), WaveletMatrix.from_bytes(data[at + 8 * docs:])


def _write(path: str, folder: str, end_id: int, shard_tokens: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, shard = word_encoder(path).encode, TaskContext.get(), 0

        def written(doc_ids: list, ids: list[bytes], size: int) -> pa.RecordBatch:
            name = f"part-{task.partitionId():06d}-{shard:05d}-{task.taskAttemptId()}.wm"
            write_shard(folder, name, doc_ids, ids)
            return pa.RecordBatch.from_pylist(
                [{"part": task.partitionId(), "shard": shard, "name": name, "tokens": size // 4}],
                pa.schema([("part", pa.int64()), ("shard", pa.int64()), ("name", pa.string()), ("tokens", pa.int64())]))

        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = encode(text.as_py()) + end
                if ids and size + len(own) > 4 * shard_tokens:
                    yield written(doc_ids, ids, size)
                    doc_ids, ids, size, shard = [], [], 0, shard + 1
                doc_ids.append(doc_id)
                ids.append(own)
                size += len(own)
        if ids:
            yield written(doc_ids, ids, size)
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None,
                      end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode whole texts, each with ``end_id`` behind it, into files below ``folder``.

    Returns the stored list of files: (part, shard, name, tokens, start), ``start`` being the
    number of tokens in earlier files. Documents lie in ascending order of doc_id, NULL first;
    rows that repeat an id lie side by side. A NULL or empty text is its end id alone. An empty
    table gives no files and an empty list. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (rows.mapInArrow(_write(tokenizer or tokenizer_path(), f"{folder}/tokens", end_id, shard_tokens),
                     "part long, shard long, name string, tokens long").write.parquet(f"{folder}/written"))
    files = spark.read.parquet(f"{folder}/written")
    # One row per task, then the shards of each task: no window holds all shards.
    parts = (files.groupBy("part").agg(F.sum("tokens").alias("sum"))
             .select("part", (F.sum("sum").over(Window.orderBy("part")) - F.col("sum")).alias("before")))
    inside = Window.partitionBy("part").orderBy("shard")
    (files.join(parts, "part")
     .withColumn("start", F.col("before") + F.sum("tokens").over(inside) - F.col("tokens"))
     .drop("before").write.parquet(f"{folder}/files"))
    return spark.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the listed files: where its
    tokens start in the corpus, their number and their checksum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist()):
                doc_ids, ends, tokens = read_shard(f"{folder}/tokens", name)
                ids, cuts = tokens.decode(), np.append(0, ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array(cuts[:-1] + start, pa.int64()),
                    pa.array(np.diff(cuts), pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])
    rows = files.select("name", "start").repartition(max(1, files.count()), "name")
    return rows.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to token files and read each one's place and checksum back."""
    folder = fresh_dir(spark, "token-files")
    files = write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), folder)
    return read_token_files(files, folder)
