"""Repeated passages removed from documents, found by content-defined line chunks.

Texts are cut into lines, at sentence ends too so that long paragraphs have
several. A rolling hash over the hashes of two neighbouring lines chooses
boundaries: the least value in every stretch of three lines, or of over 50
words. A passage thus has the same boundaries wherever it stands. A chunk is the
lines around a boundary, as far as a passage may reach that has no other one.

Chunks that are alike are repeats. Different chunks at like boundaries are
compared line by line in both directions, so a passage goes up to its first and
last line. What comes first, by document id and place, stays.

Hashes only find the repeats. What is cut was compared byte by byte, line by
line, with the text that stays; only white space at the ends of lines is ignored.
Every repeated passage with over 50 words goes, and every one of three lines
with ``CHUNK_WORDS`` words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.texts import growing, id_and_text, saved, small_batches
from lotwise.sources.tables import read_table

LINE_ENDS = ("\n", ". ", "! ", "? ")
LINE_END = re.compile(r"(?<=\n)|(?<=[.!?] )")
MARK = "\ufdd0"  # a code point that is no character
LONG_WORDS = 51
CHUNK_LINES, CHUNK_WORDS = 3, 12
# Neighbouring lines with fewer words make a boundary only where no others can.
PAIR_WORDS = 6
FACTOR = 0x9E3779B97F4A7C15
BITS = (1 << 62) - 1
HASH_BYTES = 8
# Rows may share an id; together with the digest of their text it names them.
ROW = ["doc_id", "version"]
SOURCE = ["source_id", "source_version"]
TEXT = ["text_id", "version"]


def split_lines(text: str) -> list[str]:
    """Lines and sentences with their ends; together they are the text."""
    if MARK in text:
        return LINE_END.split(text)
    for end in LINE_ENDS:  # several times faster than the expression
        text = text.replace(end, end + MARK)
    return text.split(MARK)


def filled_lines(lines: list[str]) -> list[int]:
    """Places of the lines that are not blank."""
    return [at for at, line in enumerate(lines) if line and not line.isspace()]


def stretch_ends(sizes: list[int]) -> list[int]:
    """End of the shortest stretch from each line that has a boundary, while there is one."""
    ends, words, end = [], 0, 0
    for start, size in enumerate(sizes):
        while end - start < 2 or words < (CHUNK_WORDS if end - start >= CHUNK_LINES else LONG_WORDS):
            if end == len(sizes):
                return ends
            words += sizes[end]
            end += 1
        ends.append(end)
        words -= size
    return ends


def chunks(text: str) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Line of the boundary, its rolling hash, and the hashes of the lines before and after it.

    The lines before it are in reverse order, so that both sides begin at the boundary.
    """
    lines = [line for line in split_lines(text) if line and not line.isspace()]
    digests = [xxhash.xxh3_64_digest(line.rstrip()) for line in lines]
    hashes = [int.from_bytes(digest, "big") for digest in digests]
    sizes = [len(line.split()) for line in lines]
    rolling = [0]
    for at in range(1, len(lines)):
        value = (hashes[at - 1] * FACTOR + hashes[at]) & BITS
        rolling.append(value if sizes[at - 1] + sizes[at] >= PAIR_WORDS else value | BITS + 1)
    ends = stretch_ends(sizes)
    chosen: dict[int, list[int]] = {}  # first and last stretch that chose a boundary
    for start, end in enumerate(ends):
        at = rolling.index(min(rolling[start + 1 : end]), start + 1)
        chosen.setdefault(at, [start, start])[1] = start
    for at, (first, last) in chosen.items():
        stop = max(ends[last], ends[last + 1] - 1) if last + 1 < len(ends) else len(lines)
        yield at, rolling[at], b"".join(digests[first:at][::-1]), b"".join(digests[at:stop])
    for at, size in enumerate(sizes):
        if size >= LONG_WORDS:  # a chunk of its own
            yield at, xxhash.xxh3_64_intdigest(lines[at].rstrip(), 1) & BITS, b"", digests[at]


def bare_lines(text: str) -> list[str]:
    """Lines that are not blank, without the white space at their ends."""
    return [bare for line in split_lines(text) if (bare := line.rstrip())]


def cut(text: str, earlier: list[dict]) -> tuple[str, int]:
    """The text without the lines that are in ``earlier``, and the number of passages cut out.

    Each of these has the ``start`` of a passage and the ``lines`` found earlier.
    Only lines that are the same go, and blank lines with the line before them.
    """
    lines = split_lines(text)
    filled = filled_lines(lines)
    starts = [0, *filled[1:], len(lines)]
    gone = bytearray(len(lines))
    for passage in earlier:
        for at, line in enumerate(passage["lines"].split("\n"), passage["start"]):
            if lines[filled[at]].rstrip() == line:
                gone[starts[at] : starts[at + 1]] = b"\1" * (starts[at + 1] - starts[at])
    removed = sum(1 for again, _ in groupby(gone) if again)
    return "".join(line for line, again in zip(lines, gone) if not again), removed


def list_chunks(rows: DataFrame) -> DataFrame:
    kinds = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()
    names = [*ROW, "at", "edge", "before", "after"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [
                (doc_id, version, *chunk)
                for doc_id, version, text in zip(*(batch.column(c).to_pylist() for c in (*ROW, "text")))
                for chunk in chunks(text)
            ]
            columns = [pa.array([r[i] for r in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, "doc_id long, version long, at long, edge long, before binary, after binary")


def read_passages(asked: DataFrame) -> DataFrame:
    """The lines of each text that ``passages`` asks for, as start and number of lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for doc_id, version, text, passages in zip(*(batch.column(c).to_pylist() for c in (*TEXT, "text", "passages"))):
                lines = bare_lines(text)
                for start, size in map(dict.values, passages):
                    found.append((doc_id, version, start, size, "\n".join(lines[start : start + size])))
            kinds = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string()
            columns = [pa.array([r[i] for r in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, [*SOURCE, "source_start", "size", "lines"])

    return asked.mapInArrow(run, "source_id long, source_version long, source_start int, size int, lines string")


def cut_lines(marked: DataFrame) -> DataFrame:
    """The texts without the lines that are in ``earlier`` too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [
                cut(text.as_py(), earlier.as_py()) if earlier.is_valid else (text.as_py(), 0)
                for text, earlier in zip(batch.column("text"), batch.column("earlier"))
            ]
            columns = [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())]
            ids = [batch.column(name) for name in ROW]
            yield pa.RecordBatch.from_arrays([*ids, *columns], [*ROW, "text", "n_removed"])

    return marked.mapInArrow(run, "doc_id long, version long, text string, n_removed long")


def line_count(hashes: str) -> Column:
    return F.floor(F.octet_length(hashes) / HASH_BYTES).cast("int")


def later_part(start: Column, end: Column, source: Column, source_end: Column) -> list[Column]:
    """The row, the lines from ``start`` to ``end`` that are not in their own source, and where that is."""
    same = (source["doc_id"] == F.col("doc_id")) & (source["version"] == F.col("version"))
    begin = F.when(same, F.greatest(start, source_end)).otherwise(start)
    places = [source[name].alias(to) for name, to in zip(ROW, SOURCE)]
    return [*map(F.col, ROW), begin.alias("start"), end.alias("end"), *places, (source["at"] - F.col("at")).alias("shift")]


def shared_edges(firsts: DataFrame) -> DataFrame:
    """Lines on either side of a boundary that an earlier, different chunk has there too."""
    several = saved(firsts.groupBy("edge").count().where("count > 1").select("edge"), "varied-boundaries")
    sides = [F.struct(F.lit(name == "before").alias("back"), F.col(name).alias("lines")) for name in ("before", "after")]
    sides = firsts.select("edge", "first.*").join(growing(several), "edge").select(*ROW, "at", "edge", F.inline(F.array(*sides)))
    sides = sides.where(line_count("lines") > 0)
    # a chunk has few lines, so hashing every part of it that starts at the boundary is cheap
    grown = sides.withColumn("n", F.explode(F.sequence(F.lit(1), line_count("lines"))))
    part = F.xxhash64(F.substring("lines", F.lit(1), F.col("n") * HASH_BYTES)).alias("part")
    grown = saved(grown.select(*ROW, "at", "edge", "back", "n", part), "grown-parts")
    part = ["edge", "back", "part"]
    source = F.min(F.struct(*ROW, "at")).alias("source")
    earliest = saved(grown.groupBy(part).agg(source, F.count("*").alias("times")).where("times > 1"), "first-parts")
    again = grown.join(growing(earliest), part).where(F.struct(*ROW, "at") != F.col("source"))
    longest = again.groupBy(*ROW, "at", "back").agg(F.max(F.struct("n", "source")).alias("most"))
    back, at, n, source = F.col("back"), F.col("at"), F.col("most.n"), F.col("most.source")
    start, end = F.when(back, at - n).otherwise(at), F.when(back, at).otherwise(at + n)
    return longest.select(later_part(start, end, source, source["at"] + F.when(back, 0).otherwise(n)))


def repeated_spans(rows: DataFrame) -> DataFrame:
    """Stretches of lines whose hashes occur earlier as well, and where.

    No line is in two stretches of its row.
    """
    whole = F.xxhash64("before", "after").alias("whole")
    listed = saved(list_chunks(rows).select("*", whole), "chunks")
    # Most boundaries occur once, and their chunks need no further look. Joins read
    # both sides from tables, so that they can split a very common boundary over many tasks.
    several = saved(listed.groupBy("edge").count().where("count > 1").select("edge"), "shared-boundaries")
    listed = saved(listed.join(growing(several), "edge"), "shared-chunks")
    place = F.struct(*ROW, "at", "before", "after")
    firsts = listed.groupBy("edge", "whole").agg(F.min(place).alias("first"), F.count("*").alias("times"))
    firsts = saved(firsts, "first-chunks")
    sources = firsts.where("times > 1").select("edge", "whole", F.struct("first.doc_id", "first.version", "first.at").alias("source"))
    copies = listed.join(growing(sources), ["edge", "whole"]).where(F.struct(*ROW, "at") != F.col("source"))
    at, source, after = F.col("at"), F.col("source"), line_count("after")
    copies = copies.select(later_part(at - line_count("before"), at + after, source, source["at"] + after))
    before = Window.partitionBy(ROW).orderBy("start", "end", *SOURCE, "shift").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest("start", F.max("end").over(before)).cast("int")
    spans = copies.union(shared_edges(firsts)).where("start < end").withColumn("start", start).where("start < end")
    source_start, size = F.col("start") + F.col("shift"), F.col("end") - F.col("start")
    return spans.select(*ROW, "start", *SOURCE, source_start.cast("int").alias("source_start"), size.cast("int").alias("size"))


def earlier_lines(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """The text of every stretch's source, by the row that repeats it."""
    passages = F.collect_set(F.struct("source_start", "size")).alias("passages")
    asked = spans.groupBy(F.col("source_id").alias("text_id"), F.col("source_version").alias("version")).agg(passages)
    found = read_passages(texts.join(growing(asked), TEXT).select(*TEXT, "text", "passages"))
    sources = spans.join(growing(found), [*SOURCE, "source_start", "size"])
    return sources.groupBy(F.col("doc_id").alias("text_id"), "version").agg(F.collect_set(F.struct("start", "lines")).alias("earlier"))


def text_version(text: str | Column) -> Column:
    """Digest that tells texts under the same id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """As ``remove_repeats``, with the ``version`` of the text before the cut."""
    rows = id_and_text(docs).withColumn("version", text_version("text"))
    known = rows.where("doc_id is not null")
    spans = saved(repeated_spans(known), "repeated-lines")
    # With a name of its own for the id, both joins read the texts alike, so Spark shuffles them once.
    texts = known.select(F.col("doc_id").alias("text_id"), "version", "text")
    marked = texts.join(growing(earlier_lines(texts, spans)), TEXT, "left")
    marked = marked.select(F.col("text_id").alias("doc_id"), "version", "text", "earlier")
    others = rows.where("doc_id is null").select(*ROW, "text", F.lit(None).alias("earlier"))
    return cut_lines(marked.union(others))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, and how many went.

    One row per input row. A missing text becomes an empty one. A row without
    an id keeps its text; rows with the same id and text keep theirs alike.
    """
    return cut_repeats(docs).drop("version")


def remove_repeats_at(spark: SparkSession, folder: str) -> DataFrame:
    return remove_repeats(read_table(spark, folder, "documents"))
