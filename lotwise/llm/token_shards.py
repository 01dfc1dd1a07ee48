"""Token shards: all documents' ids in one order, in searchable files.

Documents are range partitioned by id, so each task writes one Parquet file
with the next stretch of the corpus. A file holds wavelet matrices of a
bounded number of tokens; ``lotwise.llm.wavelet`` answers access, count and
occurrence queries on one without unpacking it. Spark commits the files, so a
task that is lost and repeated leaves no second copy.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotwise.llm.pretokens import TextEncoder
from lotwise.llm.texts import id_and_text, small_batches
from lotwise.llm.wavelet import all_tokens, build_planes
from lotwise.session import new_output_folder
from lotwise.sources.tables import read_table

END_ID = 2
# A matrix is closed once it has so many tokens; building it takes about 30
# bytes of memory for each.
MATRIX_TOKENS = 4_000_000

SHARD_COLUMNS = "matrix long, n_tokens long, doc_ids array<long>, doc_sizes array<long>, planes array<binary>"

_ENCODERS: dict[str, TextEncoder] = {}


def text_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a worker process."""
    if definition not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

        def encode(pieces: list[str]) -> list[list[int]]:
            lots = (pieces[at : at + 10_000] for at in range(0, len(pieces), 10_000))
            return [piece.ids for lot in lots for piece in tokenizer.encode_batch_fast(lot, add_special_tokens=False)]

        _ENCODERS.clear()
        _ENCODERS[definition] = TextEncoder(encode)
    return _ENCODERS[definition]


def write_shards(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of all texts, each followed by ``end_id``, by ascending id.

    ``definition`` is the tokenizer's JSON text. A missing or empty text gives
    the end id alone. Rows without an id come first; rows with one id follow
    each other in the order of their texts.
    """
    levels = max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id).bit_length()
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        number = TaskContext.get().partitionId() << 32  # ranges are numbered in order
        doc_ids: list[int | None] = []
        texts: list[bytes] = []

        def matrix() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            sizes = [len(text) // 4 for text in texts]
            row = [[number], [len(ids)], [doc_ids], [sizes], [build_planes(ids, levels)]]
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            names = ["matrix", "n_tokens", "doc_ids", "doc_sizes", "planes"]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names)

        held = 0
        for batch in small_batches(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.ids(batch.column("text")).to_pylist()):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= MATRIX_TOKENS:
                    yield matrix()
                    number, held, doc_ids, texts = number + 1, 0, [], []
        if texts:
            yield matrix()

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SHARD_COLUMNS).write.option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents in the files at ``path``: id, start among all ids, size, checksum."""
    shards = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, size, doc_ids, sizes, planes = (batch.column(c)[row].as_py() for c in range(5))
                ids = all_tokens(planes, size)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[end - n : end].tobytes()) for end, n in zip(ends, sizes)]
                columns = [[number] * len(sizes), doc_ids, ends - sizes, sizes, sums]
                names = ["matrix", "doc_id", "offset", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    rows = shards.mapInArrow(run, "matrix long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    # one row for some millions of tokens, so a running sum in one task is fine
    before = Window.orderBy("matrix").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shards.select("matrix", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    return rows.join(firsts, "matrix").select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_shards_at(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token shards to the shared folder and read them back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = new_output_folder(spark, "token-shards")
    write_shards(read_table(spark, folder, "documents"), definition, path)
    return read_shards(spark, path)
