"""Packed documents: every id once, no gaps, and hardly any room left."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lotwise.llm import sequence_packing
from lotwise.llm.pretokens import TextEncoder
from lotwise.llm.sequence_packing import END_ID, pack_documents, plan_patterns, sequences

with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
    DEFINITION = file.read()
TOKENIZER = Tokenizer.from_str(DEFINITION)
TOKENIZER.encode_special_tokens = True


def ids_of(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, END_ID]


@pytest.mark.parametrize("capacity", [16, 4096])
def test_sequences_hold_all_documents(spark, odd_docs, capacity):
    choose = random.Random(1)
    pieces = ["Blue", "car ", "Ä̈", "́x", "İI", "ΑΣ", "it's", "12", "...", "\n", "\t", "\x1c", "　", "<|endoftext|>", " "]
    texts = ["".join(choose.choices(pieces, k=choose.randint(0, 40))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    packed = pack_documents(docs.repartition(5), DEFINITION, capacity)
    rows = packed.orderBy("sequence_id", "offset").collect()
    want = Counter()
    for doc_id, text in docs.collect():
        ids = ids_of(text)
        want.update((doc_id, at // capacity, at, tuple(ids[at : at + capacity])) for at in range(0, len(ids), capacity))
    assert Counter((r["doc_id"], r["piece"], r["start"], tuple(np.frombuffer(r["ids"], "<u4"))) for r in rows) == want
    whole = {r["sequence_id"]: r["ids"] for r in sequences(packed).collect()}
    filled = Counter()
    for row in rows:  # no gap and no overlap
        assert row["ids_crc32"] == zlib.crc32(row["ids"])
        assert row["offset"] == filled[row["sequence_id"]]
        assert whole[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        filled[row["sequence_id"]] += row["length"]
    assert {key: len(ids) // 4 for key, ids in whole.items()} == filled
    assert max(filled.values()) <= capacity and sorted(filled) == list(range(len(filled)))


def test_words_have_the_ids_that_they_have_in_their_text(spark):
    words = [f"{a}{b}{c}" for a in "abcdef" for b in "aeiouéß" for c in ("nder", "T̈", "H̱e", "İ", "क़", "ΑΣ", "한")]
    texts = [" ".join(words), "İ̸ T̈", "plain Words", ""]
    packed = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), DEFINITION)
    found = {row["doc_id"]: np.frombuffer(row["ids"], "<u4").tolist() for row in packed.collect()}
    assert found == {number: ids_of(text) for number, text in enumerate(texts)}


def test_a_word_is_encoded_once_whatever_its_case_and_punctuation():
    encoder = TextEncoder(sequence_packing.text_encoder(DEFINITION).encode)
    sequence_packing.text_ids(pa.array(["A blue car, (a BLUE car)\nBlue car."]), encoder)
    assert {piece.strip() for piece in encoder.pieces.to_pylist()} == {"a", "blue", "car", ",", "(", ")", "."}


def fewest(lengths, capacity):
    """Fewest sequences, by trying every way to place each piece."""
    best = len(lengths)

    def place(rest, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if not rest:
            best = len(bins)
            return
        for at in {room: at for at, room in enumerate(bins) if room >= rest[0]}.values():
            place(rest[1:], [*bins[:at], bins[at] - rest[0], *bins[at + 1 :]])
        place(rest[1:], [*bins, capacity - rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_plan_is_near_the_fewest_sequences():
    excess = 0
    for seed in range(200):
        choose = random.Random(seed)
        lengths = [choose.randint(1, 20) for _ in range(choose.randint(1, 11))]
        plan = list(plan_patterns(Counter(lengths), 20))
        used = Counter()
        for times, pattern in plan:
            assert sum(length * often for length, often in pattern.items()) <= 20
            used.update({length: times * often for length, often in pattern.items()})
        assert used == Counter(lengths)
        excess += sum(times for times, _ in plan) - fewest(lengths, 20)
    assert excess <= 4


def test_many_documents_leave_no_room():
    choose = random.Random(2)
    counts = Counter(min(4096, int(choose.lognormvariate(6, 1.2)) + 1) for _ in range(20_000))
    counts[300] += 10_000  # a third of all have one length
    total = sum(length * often for length, often in counts.items())
    assert sum(times for times, _ in plan_patterns(counts, 4096)) == -(-total // 4096)


def test_no_documents(spark, no_docs):
    assert sequence_packing.pack_documents(no_docs, DEFINITION).collect() == []
