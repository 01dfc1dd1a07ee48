"""Token counts under a unigram vocabulary, one trie walk for shared prefixes.

The best segmentation of a word up to any point depends only on the letters
before it, so words that begin alike share those scores. Sorted, the distinct
words of a batch are the leaves of their trie in depth-first order: the path
from the root to the current word keeps the forward scores, each trie node is
scored once, and the count at a word's last node is the word's token count.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from lotwise.llm.texts import id_and_text, record_batch, slices
from lotwise.sources.tables import read_table

WORD_START = "▁"
KNOWN_WORDS = 300_000

SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_tokens", pa.int64())])


def read_scores(path: str) -> dict[str, float]:
    """Log probability of every ordinary piece of a vocabulary file.

    The file lists pieces by falling frequency but has no probabilities;
    Zipf's law gives them from the position.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    total = sum(1 / (rank + 2) for rank in range(len(pieces)))
    return {piece: -math.log((rank + 2) * total) for rank, piece in enumerate(pieces)}


def trie_counts(words: Iterable[str], scores: dict[str, float]) -> Iterator[int]:
    """Tokens in the best segmentation of each word; ``words`` are sorted.

    Letters outside the vocabulary count as one token for each byte, at a
    score below that of any piece.
    """
    longest = max(map(len, scores))
    byte_score = min(scores.values()) - 10
    path, counts, last = [0.0], [0], ""
    for word in words:
        shared = 0
        for a, b in zip(last, word):
            if a != b:
                break
            shared += 1
        del path[shared + 1 :], counts[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            best, count = path[end - 1] + size * byte_score, counts[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and path[start] + score > best:
                    best, count = path[start] + score, counts[start] + 1
            path.append(best)
            counts.append(count)
        last = word
        yield counts[-1]


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Words and tokens of every text; one row per input row.

    A missing or empty text has none. Each task keeps the counts of a bounded
    number of short words between its batches, so nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)  # one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            sizes, totals = [], []
            for part in slices(batch.column("text").to_pylist()):
                texts = [text.split() for text in part]
                new = sorted({word for words in texts for word in words}.difference(known))
                counts = known | dict(zip(new, trie_counts((WORD_START + word for word in new), shared.value)))
                sizes += map(len, texts)
                totals += [sum(map(counts.__getitem__, words)) for words in texts]
                if len(counts) <= KNOWN_WORDS:
                    known = counts
            yield record_batch(SCHEMA, [batch.column("doc_id"), sizes, totals])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def count_tokens_at(spark: SparkSession, folder: str) -> DataFrame:
    scores = read_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read_table(spark, folder, "documents"), scores)
