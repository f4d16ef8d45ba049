"""Text quality scores learned from labelled documents.

Each text is described by a few statistics of its characters, words and lines.
Random Fourier features of these approximate a Gaussian kernel, a ridge
regression on them is fitted from normal equations summed per partition, and
isotonic regression turns its output into the share of good texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsentry.llm.bpe import slices
from gridsentry.llm.storage import read_table, stored

FEATURES = 256  # random Fourier features
RIDGE = 1.0
SEED = 7
# The fit uses at most about this many labelled rows, chosen by a hash of their id.
SAMPLE_ROWS = 200_000
# Partial sums are matrices of FEATURES squared, so few partitions make them.
FIT_PARTITIONS = 24
KEEP_SCORE = 0.3

# Bytes by kind; each kind's share of a text is one statistic.
KINDS = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:",
    b"!?",
    b"'\"()-_/@",
    b"#*$%&|<>",
    bytes(range(128, 256)),
]
KIND_OF = np.array([[b in kind for kind in KINDS] for b in range(256)], float)
N_STATISTICS = len(KINDS) + 8


def statistics(text: bytes) -> np.ndarray:
    """The statistics of one text; all zero without a word."""
    words = text.split()
    if not words:
        return np.zeros(N_STATISTICS)
    n, seen = len(words), np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = seen[seen > 0] / len(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    sizes = np.fromiter(map(len, words), float, n)
    return np.concatenate([
        seen @ KIND_OF / len(text),
        [
            np.log1p(n),
            sizes.mean(),
            sizes.std(),
            (sizes <= 3).mean(),
            len(set(words)) / n**0.9,
            sum(map(bytes.__eq__, words, words[1:])) / n,
            len(set(lines)) / len(lines),
            -(share * np.log(share)).sum(),
        ],
    ])


def with_statistics(docs: DataFrame, record: Column, text_col: str) -> DataFrame:
    """``record`` and ``statistics`` (array of double) per row, in one pass without a shuffle."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values = np.array([statistics(t or b"") for t in part.column(1).to_pylist()]).reshape(-1)
                ends = pa.array(np.arange(0, len(values) + 1, N_STATISTICS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, pa.array(values))], ["record", "statistics"]
                )

    frame = docs.select(record.alias("record"), F.col(text_col).cast("string").cast("binary").alias("text"))
    schema = T.StructType([frame.schema["record"], T.StructField("statistics", T.ArrayType(T.DoubleType()))])
    return frame.mapInArrow(describe, schema)


@dataclass
class Model:
    """Scaling, random projection, ridge weights and calibration steps."""

    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        scaled = np.clip((values - self.centre) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(values), 1))])

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; a small share of the raw output orders texts on one calibration step."""
        raw = self.raw(values)
        return 0.99 * np.interp(raw, self.steps, self.levels) + 0.01 * np.clip((raw + 1) / 3, 0, 1)


def isotonic(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean raw value and mean label of each step of the best non-decreasing fit."""
    order = np.argsort(raw, kind="stable")
    blocks: list[list[float]] = []  # sum of raw, sum of labels, count
    for x, y in zip(raw[order], label[order]):
        blocks.append([x, y, 1.0])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all partitions of ``part(statistics, labels)``."""

    def add(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [part(np.stack(f["statistics"]), f["label"].to_numpy(float)) for f in frames if len(f)]
        if parts:
            yield pd.DataFrame({"sums": [np.sum(parts, axis=0).ravel()]})

    found = [np.array(r[0]) for r in rows.mapInPandas(add, "sums array<double>").toLocalIterator()]
    return np.sum(found, axis=0)


def fit(labelled: DataFrame, calibrate: Column) -> Model | None:
    """A model from rows of ``statistics`` and ``label`` (0 or 1).

    Rows where ``calibrate`` holds only set the calibration. Without rows of
    both kinds there is no model.
    """
    share = SAMPLE_ROWS / max(SAMPLE_ROWS, labelled.count())
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = stored(
        chosen.select("statistics", "label", calibrate.alias("calibrate")).coalesce(FIT_PARTITIONS), "labelled-statistics"
    )
    training = rows.where("not calibrate")
    held = rows.where("calibrate").select("statistics", "label").toPandas()
    if not training.limit(1).count() or not len(held):
        return None
    moments = summed(training, lambda x, y: np.vstack([x.sum(0), (x**2).sum(0), np.full(x.shape[1], len(x))]))
    total, squares, n = moments.reshape(3, -1)
    centre = total / n
    scale = np.sqrt(np.maximum(squares / n - centre**2, 1e-12)) + 1e-6
    draw = np.random.default_rng(SEED)
    model = Model(
        centre, scale, draw.normal(0, 1 / np.sqrt(N_STATISTICS), (N_STATISTICS, FEATURES)),
        draw.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1),
    )

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        f = model.features(x)
        return f.T @ np.column_stack([f, y])

    sums = summed(training, equations).reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(FEATURES + 1), sums[:, -1])
    model.steps, model.levels = isotonic(model.raw(np.stack(held["statistics"])), held["label"].to_numpy(float))
    return model


def scored(described: DataFrame, model: Model | None) -> DataFrame:
    """``described`` with ``score``; 0.5 for every row if there is no model."""
    if model is None:
        return described.withColumn("score", F.lit(0.5))
    shared = described.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.stack(values))) if len(values) else pd.Series([], dtype=float)

    return described.withColumn("score", score("statistics"))


def fold(id_col: str) -> Column:
    """0 to 4 by the id's CRC-32; fold 0 is never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5


def learn(described: DataFrame, labels: DataFrame) -> Model | None:
    """Fit on described documents (``record.doc_id``) that have a quality label, outside fold 0.

    Null labels and null ids are left out.
    """
    known = labels.select("doc_id", F.col("quality").alias("label")).where("label is not null")
    rows = described.select("record.doc_id", "statistics").where(fold("doc_id") != 0)
    return fit(rows.join(known, "doc_id"), fold("doc_id") == 1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labelled ones."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` per row.

    Rows are scored by their text alone: null and empty texts share one score,
    repeated rows and null ids keep a row each. An empty table gives no rows.
    """
    described = stored(with_statistics(docs, F.struct("doc_id"), "text"), "text-statistics")
    found = scored(described, learn(described, labels))
    held = F.coalesce(fold("record.doc_id") == 0, F.lit(False))
    return found.select("record.doc_id", held.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``KEEP_SCORE``, unchanged; all of them without a model."""
    model = learn(stored(with_statistics(docs, F.struct("doc_id"), "text"), "text-statistics"), labels)
    if model is None:
        return docs
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values = np.array([statistics((t or "").encode()) for t in part.column(at).to_pylist()])
                yield part.filter(pa.array(shared.value.score(values.reshape(-1, N_STATISTICS)) >= KEEP_SCORE))

    return docs.mapInArrow(keep, docs.schema)
