"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from lotwise.llm import hard_negatives
from lotwise.llm.hilbert import hilbert_places

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, k=5):
    vectors = {i: [math.floor(256 * x) for x in v] for i, v, _, _ in rows}
    labels = {i: label for i, _, label, _ in rows}
    found = set()
    for anchor in (i for i in vectors if i % 100 == 0):
        scores = {i: sum(a * b for a, b in zip(vectors[anchor], v)) for i, v in vectors.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:k]:
            top = scores[positive]
            hard = [i for i in order if labels[i] != labels[anchor] and 80 * top <= 100 * scores[i] <= 100 * top]
            found |= {(anchor, positive, rank, i, top, scores[i]) for rank, i in enumerate(hard[:k], 1)}
    return found


def test_every_window_gets_its_best_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "CHUNK_ANCHORS", 3)
    choose = random.Random(4)
    centres = [[choose.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(900):
        vector = [float(np.float32(x + choose.gauss(0, 0.3))) for x in choose.choice(centres)]
        # a third of the rows share one vector, so many scores tie
        rows.append((i, [0.5] * 6 if i % 3 == 0 else vector, choose.randrange(4), "x"))
    odd = [
        (None, [1.0] * 6, 1, None),
        (1000, None, 1, None),
        (1100, [1.0] * 6, None, None),
        (1200, [1.0, None], 1, None),
        (1300, [math.nan] * 6, 1, None),
        (1400, [math.inf] * 6, 1, None),
        rows[0],
    ]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_force(rows)


def test_zone_maps_leave_out_far_blocks(spark):
    # two tight groups that point away from each other
    rows = [(i, [1.0 + i % 7 / 100, -1.0] if i < 2000 else [-1.0, 1.0], 1, None) for i in range(4000)]
    vectors = hard_negatives.usable_rows(spark.createDataFrame(rows, SCHEMA), "vec_id % 100 = 0")
    placed = hard_negatives.along_curve(vectors, hard_negatives.component_spread(vectors))
    blocks = hard_negatives.saved(hard_negatives.pack_blocks(placed, 2, 256), "blocks")
    chunks = hard_negatives.pack_anchors(hard_negatives.list_anchors(blocks, 5))
    chosen = hard_negatives.blocks_to_read(chunks, blocks, True).agg(F.sum(F.length("wanted") / 4)).first()[0]
    assert 0 < chosen <= 0.6 * 40 * blocks.count()


def test_large_components_and_short_vectors(spark):
    # a missing component counts as 0; scores end at the range of a long
    rows = [(0, [3e30, 1.0], 1, None), (1, [3e30], 1, None), (2, [2e30], 2, None), (3, [-1.0], 2, None)]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 2**63 - 1, 2**63 - 1)]


def test_no_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []


def test_curve_goes_from_neighbour_to_neighbour():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    along = cells[np.argsort(hilbert_places(cells, 3))]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()
