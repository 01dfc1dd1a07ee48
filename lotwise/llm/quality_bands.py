"""Quality rules for documents: word statistics and compression bands.

Repetitive text compresses very well and random characters hardly at all, so
the ratio of compressed to original bytes tells both from prose. The ratio
also depends on length, so each length class has a band of its own. Fixed
chunks are tested as well: a long document that is only partly junk has an
ordinary ratio as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from lotwise.llm.texts import id_and_text, record_batch
from lotwise.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Least bytes of a length class, and the lowest and highest accepted ratio.
BANDS = [(100, 0.35, 1.3), (400, 0.30, 0.85), (1600, 0.25, 0.75), (6400, 0.20, 0.70)]
CHUNK_BYTES = 4096
CHUNK_BAND = (0.20, 0.72)
# Share of chunks outside their band from which a document is rejected.
BAD_CHUNK_SHARE = 0.3

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        ("ratio", pa.float64()),
        ("bad_chunk_share", pa.float64()),
    ]
)
COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, ratio double, bad_chunk_share double"
)


def repeated_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``width`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    covered = bytearray(len(words))
    first: dict[tuple, int] = {}
    for at, window in enumerate(windows):
        earlier = first.setdefault(window, at)
        if earlier != at:
            covered[earlier : earlier + width] = b"\1" * width
            covered[at : at + width] = b"\1" * width
    return sum(covered)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def compression(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Whole ratio, share of chunks outside the chunk band, and the verdict."""
    if not data:
        return 0.0, 0.0, True
    ratio = len(compressor.compress(data)) / len(data)
    chunks = [*range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    if chunks and len(data) % CHUNK_BYTES:
        chunks.append(len(data) - CHUNK_BYTES)  # the rest, filled up from before
    low, high = CHUNK_BAND
    bad = sum(
        not low <= len(compressor.compress(data[at : at + CHUNK_BYTES])) / CHUNK_BYTES <= high for at in chunks
    )
    share = bad / max(len(chunks), 1)
    band = next(((low, high) for least, low, high in reversed(BANDS) if len(data) >= least), None)
    fits = band is None or band[0] <= ratio <= band[1]
    return ratio, share, fits and share <= BAD_CHUNK_SHARE


def measure(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    data = text.encode()
    words = data.split()  # bytes split at exactly the six ASCII spaces
    n_repeat = repeated_words(words)
    failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    ratio, share, fits = compression(data, compressor)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        n_repeat,
        failed,
        fits and not failed,
        ratio,
        share,
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    One row per input row, repeated rows and rows without an id included. A
    missing text counts as empty; an empty text has too few words and fails.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = [measure(text.as_py(), compressor) for text in batch.column("text")]
            yield record_batch(SCHEMA, [batch.column("doc_id"), *(zip(*rows) if rows else [[]] * 9)])

    return id_and_text(docs).mapInArrow(run, COLUMNS)


def judge_quality_at(spark: SparkSession, folder: str) -> DataFrame:
    return judge_quality(read_table(spark, folder, "documents"))
