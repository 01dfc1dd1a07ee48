"""Document quality by co-training a text view and a metadata view.

Each view is a logistic model over features of its own: what the text looks
like, or where the document comes from and how long it is. In every round
each model scores all unlabelled documents, and the ones it is surest of teach
the other model. Both are then calibrated on labelled documents kept apart, and
their log odds are added up to score the whole table.

The models are fitted on at most ``LABELLED_ROWS`` labelled documents, chosen by
a hash of the id, and ``LENT_ROWS`` more per view and round. Only the features
of these leave the tasks, never their texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.texts import growing, saved
from lotwise.sources.tables import read_table

LABELLED_ROWS = 6_000
ROUNDS = 3
# Documents that a view labels for the other one in a round, and how sure it must be.
LENT_ROWS, SURE = 400, 0.9
TELLING_WORDS = 256
TEXT_FEATURES = 259  # besides the telling words
META_BUCKETS = 64
VIEWS = ("text", "meta")
KEPT_FROM = 0.5

LETTERS = re.compile(r"[^\W\d_]+")


def telling_words(labelled: DataFrame) -> list[str]:
    """Words whose share of documents differs most between good and bad ones."""
    totals = {r["good"]: r["count"] for r in labelled.groupBy("good").count().collect()}
    bad, good = (max(totals.get(side, 0), 1) for side in (0, 1))
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))))
    counts = labelled.select("good", words.alias("word")).groupBy("word")
    sides = counts.agg(F.sum(1 - F.col("good")).alias("bad"), F.sum("good").alias("good")).where("bad + good >= 5")
    both = (F.col("bad") + F.col("good")) / (bad + good)
    spread = F.sqrt(both * (1 - both) * (1 / bad + 1 / good) + 1e-9)
    gap = F.abs(F.col("bad") / bad - F.col("good") / good) / spread
    return [r["word"] for r in sides.orderBy(gap.desc(), "word").limit(TELLING_WORDS).collect()]


def text_features(texts: list[str], words: list[str]) -> np.ndarray:
    """Byte shares, variety of words, length, and which telling words occur."""
    known = {word: TEXT_FEATURES + i for i, word in enumerate(words)}
    rows = np.zeros((len(texts), TEXT_FEATURES + len(words)), np.float32)
    for row, text in zip(rows, texts):
        data = text.encode()
        parts = text.split()
        row[:256] = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(len(data), 1))
        row[256] = len(set(parts)) / max(len(parts), 1) ** 0.9
        row[257] = np.log1p(len(parts)) / 10
        row[258] = len(data) / max(len(parts), 1) / 20
        for word in set(LETTERS.findall(text.lower())):
            if word in known:
                row[known[word]] = 1
    return rows


def meta_features(rows: pd.DataFrame) -> np.ndarray:
    """Source, language and length class, each as one of some hash buckets."""
    found = np.zeros((len(rows), META_BUCKETS), np.float32)
    size = np.log2(rows["n_chars"].fillna(0).clip(lower=0) + 1).astype(int).astype(str)
    for name, values in (("source", rows["source"]), ("lang", rows["lang"]), ("size", size)):
        buckets = [xxhash.xxh32_intdigest(f"{name}={value}") % META_BUCKETS for value in values]
        found[np.arange(len(rows)), buckets] = 1
    return found


@dataclass
class View:
    """A logistic model with calibrated log odds."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))
    scale: float = 1.0
    shift: float = 0.0

    def fit(self, features: np.ndarray, good: np.ndarray, steps: int = 150) -> View:
        """Full-batch gradient steps with Adam and a light penalty."""
        x = np.c_[features, np.ones(len(features), np.float32)]
        w, first, second = (np.zeros(x.shape[1], np.float32) for _ in range(3))
        for step in range(1, steps + 1):
            slope = x.T @ (_share(x @ w) - good) / len(x) + 1e-4 * w
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        self.weights = w
        return self

    def odds(self, features: np.ndarray) -> np.ndarray:
        return self.scale * (features @ self.weights[:-1] + self.weights[-1]) + self.shift

    def calibrate(self, features: np.ndarray, good: np.ndarray) -> None:
        """Platt scaling: a logistic model over the raw log odds."""
        self.scale, self.shift = 1.0, 0.0
        raw = self.odds(features)
        fitted = View().fit(raw[:, None] / 10, good, 400)
        self.scale, self.shift = float(fitted.weights[0]) / 10, float(fitted.weights[1])


def _share(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass
class QualityModel:
    words: list[str]
    text: View
    meta: View
    prior: float

    def scores(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by text, by metadata, and by both."""
        text = self.text.odds(text_features(rows["text"].tolist(), self.words))
        meta = self.meta.odds(meta_features(rows))
        return _share(text), _share(meta), _share(text + meta - self.prior)


def _rows(docs: DataFrame) -> DataFrame:
    kinds = {"doc_id": "long", "text": "string", "source": "string", "lang": "string", "n_chars": "double"}
    rows = docs.select(*(F.col(name).cast(kind) for name, kind in kinds.items()))
    return rows.fillna("", ["text", "source", "lang"])


def _features(rows: pd.DataFrame, words: list[str]) -> dict[str, list[bytes]]:
    views = text_features(rows["text"].tolist(), words), meta_features(rows)
    return {name: [row.tobytes() for row in view] for name, view in zip(VIEWS, views)}


def _matrix(rows: pd.DataFrame, view: str) -> np.ndarray:
    return np.stack([np.frombuffer(row, np.float32) for row in rows[view]])


def labelled_features(labelled: DataFrame, words: list[str]) -> pd.DataFrame:
    """Features of both views and the label of each row, in a fixed order."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            yield rows[["doc_id", "good"]].assign(**_features(rows, words))

    found = labelled.mapInPandas(run, "doc_id long, good int, text binary, meta binary").toPandas()
    return found.sort_values(["doc_id", "text"], ignore_index=True)


def surest(docs: DataFrame, model: QualityModel, lent: list[set[int]], labelled: DataFrame | None = None) -> list[pd.DataFrame]:
    """For each view, the documents of ``docs`` whose label it is surest of.

    Copies of a text count once. Texts that the view lent before are left out,
    and so are documents whose id is in ``labelled``. Texts stay where they are
    read: joins and groups get a few numbers for each document.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model, lent))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, lent = shared.value
        for frame in frames:
            for at in range(0, len(frame), 2000):
                rows = frame[at : at + 2000]
                views = text_features(rows["text"].tolist(), model.words), meta_features(rows)
                meta = [row.tobytes() for row in np.packbits(views[1] > 0, axis=1)]
                for number, view in enumerate((model.text, model.meta)):
                    share = _share(view.odds(views[number]))
                    sure = np.maximum(share, 1 - share)
                    scored = rows[["doc_id", "version"]].assign(view=number, sure=sure, good=(share > 0.5).astype(int), meta=meta)
                    yield scored[(sure >= SURE) & ~rows["version"].isin(lent[number])]

    versions = docs.withColumn("version", F.xxhash64("text"))
    # as text, since pandas would round large ids next to a missing one
    rows = versions.withColumn("doc_id", F.col("doc_id").cast("string"))
    found = rows.mapInPandas(run, "doc_id string, version long, view int, sure double, good int, meta binary")
    found = found.withColumn("doc_id", F.col("doc_id").cast("long"))
    if labelled is not None:
        found = found.join(growing(labelled), "doc_id", "left_anti")
    order = ["sure", "version", "doc_id"]
    once = saved(found.groupBy("view", "version").agg(F.max(F.struct(*order, "good", "meta")).alias("best")), "surest")
    picked = [
        once.where(F.col("view") == number).select("best.*").orderBy(*(F.desc(c) for c in order)).limit(LENT_ROWS).toPandas()
        for number in range(2)
    ]
    wanted = spark.createDataFrame([(v,) for v in set().union(*(rows["version"].tolist() for rows in picked))], "version long")
    texts = versions.select("version", "text").join(F.broadcast(wanted), "version").dropDuplicates(["version"])
    features = lesson_texts(texts, model.words)
    for rows in picked:
        rows["text"] = rows["version"].map(features)
        rows["meta"] = [np.unpackbits(np.frombuffer(row, np.uint8)).astype(np.float32).tobytes() for row in rows["meta"]]
    return picked


def lesson_texts(texts: DataFrame, words: list[str]) -> dict[int, bytes]:
    """Features of some texts by their ``version``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            yield rows[["version"]].assign(text=[row.tobytes() for row in text_features(rows["text"].tolist(), words)])

    return {r["version"]: bytes(r["text"]) for r in texts.mapInPandas(run, "version long, text binary").collect()}


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit both views; ``labels`` has doc_id and good (0 or 1, or null).

    A document with several labels counts as good only if all of them say so.
    Without any labelled document the model scores every one 0.5.
    """
    known = labels.where("doc_id is not null and good is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = saved(known.agg(F.min("good").cast("int").alias("good")), "labels")
    # the ids are drawn first, so only the sample's texts are moved
    drawn = known.join(growing(docs.select(F.col("doc_id").cast("long"))), "doc_id", "left_semi")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    apart = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 3  # for calibration
    sample = saved(_rows(docs).join(F.broadcast(drawn), "doc_id").withColumn("apart", apart), "labelled")
    words = telling_words(sample.where("not apart"))
    taught, held = (labelled_features(sample.where(side), words) for side in ("not apart", "apart"))
    if taught.empty:
        taught, held = held, taught
    if taught.empty:
        blank = View(np.zeros(TEXT_FEATURES + 1, np.float32)), View(np.zeros(META_BUCKETS + 1, np.float32))
        return QualityModel([], *blank, 0.0)
    good = np.r_[taught["good"], held["good"]].mean().clip(0.001, 0.999)
    model = QualityModel(words, View(), View(), float(np.log(good / (1 - good))))
    lessons = [taught, taught]  # what the text view and the metadata view learn from
    lent: list[set[int]] = [set(), set()]
    for turn in range(ROUNDS + 1):
        for name, view, rows in zip(VIEWS, (model.text, model.meta), lessons):
            view.fit(_matrix(rows, name), rows["good"].to_numpy(np.float32))
        if turn == ROUNDS:
            break
        found = surest(_rows(docs), model, lent, known.select("doc_id"))
        lent = [before | set(rows["version"].tolist()) for before, rows in zip(lent, found)]
        lessons = [pd.concat([own, rows]) if len(rows) else own for own, rows in zip(lessons, reversed(found))]
    if len(held):
        for name, view in zip(VIEWS, (model.text, model.meta)):
            view.calibrate(_matrix(held, name), held["good"].to_numpy(np.float32))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Scores of every row, from 0 to 1, and whether it is kept.

    A missing text counts as empty, and missing metadata as a value of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            for at in range(0, len(rows), 2000):
                part = rows[at : at + 2000]
                text, meta, both = shared.value.scores(part)
                columns = {"text_score": text, "meta_score": meta, "score": both, "kept": both >= KEPT_FROM}
                yield part[["doc_id"]].assign(**columns)

    kinds = "doc_id long, text_score double, meta_score double, score double, kept boolean"
    return _rows(docs).mapInPandas(run, kinds)


def score_quality_at(spark: SparkSession, folder: str) -> DataFrame:
    """Good documents are labelled as of quality and not toxic."""
    docs = read_table(spark, folder, "documents")
    good = F.least("quality", 1 - F.col("toxic")).alias("good")
    return score_quality(docs, fit_quality(docs, read_table(spark, folder, "labels").select("doc_id", good)))
