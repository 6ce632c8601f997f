"""Token id files: a corpus as packed ids, in document order.

The files are a Parquet table of blocks. A block holds some consecutive documents in Simple-8b
words, with the word at which each document begins, so that readers decode whole blocks at once
or single documents. Blocks are numbered within their shard, and shards follow each other in
ascending document order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tagpulse.llm import simple8b
from tagpulse.llm.words import library_encoder, pack

BLOCK_IDS = 1 << 20
BLOCK_SCHEMA = """shard int, block int, first_id long, n_ids long, doc_ids array<long>,
    lengths array<long>, word_offsets array<long>, words binary, wide binary"""


def write_id_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``text`` of ``documents`` and write the id files to ``path``, by ``doc_id``.

    ``end_id`` closes every document; a null text is empty. Documents without an id come first,
    and equal ids follow each other in any order. An empty table gives files without blocks.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = library_encoder(tokenizer_file), pack([end_id])
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[int | None, bytes]] = []
        size = 0

        def block() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            lengths = np.array([len(x) // 4 for _, x in held])
            words, wide, offsets = simple8b.encode(ids, np.cumsum(lengths))
            return pd.DataFrame([{
                "shard": shard, "block": number, "first_id": before, "n_ids": len(ids),
                "doc_ids": [d for d, _ in held], "lengths": lengths,
                "word_offsets": np.concatenate([[0], offsets[:-1]]),
                "words": words.astype("<u8").tobytes(), "wide": wide.astype("<u8").tobytes()}])

        for batch in batches:
            for doc_id, missing, ids in zip(batch.doc_id, batch.doc_id.isna(), encoder.encode(batch.text)):
                held.append((None if missing else int(doc_id), ids + end))
                size += len(held[-1][1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    number, before, held, size = number + 1, before + size, [], 0
        if held:
            yield block()

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, and ``ids`` are packed little-endian
    unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # one row per shard, so neither the running sum nor the broadcast grows with the documents
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    starts = sizes.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size"))
                          .alias("shard_start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ids = simple8b.decode(np.frombuffer(b.words, "<u8"), np.frombuffer(b.wide, "<u8"))
                ends = np.cumsum(b.lengths)
                raw = ids.astype("<u4").tobytes()
                yield pd.DataFrame({
                    "doc_id": pd.array(list(b.doc_ids), "Int64"), "n_tokens": b.lengths,
                    "start": b.shard_start + b.first_id + ends - b.lengths,
                    "ids": [raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), b.lengths.tolist())]})

    return (blocks.join(F.broadcast(starts), "shard")
            .mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary"))
