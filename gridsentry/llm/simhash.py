"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Words are runs of characters other than ASCII white space, in lower case
(A-Z only). Each document gets a 64-bit fingerprint of its word shingles. A
tree of vantage points divides the distinct fingerprints by their Hamming
distance to each point; fingerprints near a dividing radius go to both sides,
so every pair within the wanted distance meets in some leaf.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsentry.llm.bpe import slices
from gridsentry.llm.components import components
from gridsentry.llm.storage import read_table, stored

SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_BLOCK = 1 << 16

# Fingerprints a leaf should hold, and the sample that places the vantage points.
LEAF_SIZE = 2048
TREE_SAMPLE = 50_000
# Blocks of this many fingerprints are compared directly.
DIRECT = 256


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the shingles' hashes."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASH_BLOCK):
        runs = zip(*(words[at + k : at + k + HASH_BLOCK] for k in range(shingle))) if len(words) >= shingle else [words]
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(run), SEED) for run in runs])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id_col`` and ``fingerprint`` (64 bits as a long) per row; a text without words has 0."""

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                marks = [fingerprint(t, shingle) if t else 0 for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(marks, pa.int64())], ["id", "fingerprint"])

    frame = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    schema = T.StructType([T.StructField("id", frame.schema["id"].dataType), T.StructField("fingerprint", T.LongType())])
    return frame.mapInArrow(mark, schema).withColumnRenamed("id", id_col)


def distance(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point)


@dataclass
class Split:
    """A vantage point; fingerprints up to ``radius`` from it lie inside."""

    point: np.uint64
    radius: int


def best_split(points: np.ndarray, bits: int) -> Split | None:
    """The vantage point and radius that leave the fewest comparisons, or None if none saves a fifth.

    A few points spread over the input are tried. Fingerprints that lie up to
    ``bits`` outside the radius count on both sides.
    """
    n, best, least = len(points), None, 0.8 * float(len(points)) ** 2
    for point in points[:: max(1, n // 8)][:8]:
        upto = np.cumsum(np.bincount(distance(points, point), minlength=65 + bits)).astype(float)
        cost = upto[bits:] ** 2 + (n - upto[: len(upto) - bits]) ** 2
        radius = int(cost.argmin())
        if cost[radius] < least:
            best, least = Split(point, radius), cost[radius]
    return best


def divide(points: np.ndarray, split: Split, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions inside (with those that may have a neighbour there) and outside.

    By the triangle inequality two fingerprints within ``bits`` of each other
    differ by at most that in their distance to the vantage point.
    """
    far = distance(points, split.point)
    return np.flatnonzero(far <= split.radius + bits), np.flatnonzero(far > split.radius)


class Tree:
    """The upper tree, built from a sample; its leaves are the units of work."""

    def __init__(self, sample: np.ndarray, total: int, bits: int):
        self.bits, self.leaves = bits, []
        self.root = self._grow(sample, total / max(1, len(sample)))

    def _grow(self, points: np.ndarray, weight: float):
        split = best_split(points, self.bits) if len(points) * weight > LEAF_SIZE and len(points) > 32 else None
        if split is None:
            # A dense leaf is cut into blocks, and each pair of blocks is compared.
            self.leaves.append(max(1, round(len(points) * weight / LEAF_SIZE)))
            return len(self.leaves) - 1
        inside, outside = divide(points, split, self.bits)
        return split, self._grow(points[inside], weight), self._grow(points[outside], weight)

    def places(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Positions of the points that belong to each leaf."""
        todo = [(np.arange(len(points)), self.root)]
        while todo:
            at, node = todo.pop()
            if isinstance(node, int):
                yield at, node
            elif len(at):
                split, near, far = node
                inside, outside = divide(points[at], split, self.bits)
                todo += [(at[inside], near), (at[outside], far)]


def linked(points: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all distinct points within ``bits``: each to the first of its group."""
    todo = [points]
    while todo:
        points = todo.pop()
        split = best_split(points, bits) if len(points) > DIRECT else None
        if split:
            todo += [points[part] for part in divide(points, split, bits)]
            continue
        first, before = np.arange(len(points)), None
        while before is None or (first != before).any():
            before = first.copy()
            for at in range(0, len(points), DIRECT):
                near = np.bitwise_count(points[at : at + DIRECT, None] ^ points) <= bits
                first[at : at + DIRECT] = np.where(near, first, len(points)).min(1)
            first = first[first]
        own = first != np.arange(len(points))
        yield points[own], points[first[own]]


def near_links(distinct: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every pair of fingerprints at most ``bits`` apart.

    ``distinct`` holds each fingerprint once, in a stored column
    ``fingerprint``. The sample that places the vantage points only shapes the
    work; all fingerprints are searched.
    """
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(TREE_SAMPLE).collect()
    tree = Tree(np.array([r[0] for r in sample], np.int64).view(np.uint64), total, bits)
    shared = distinct.sparkSession.sparkContext.broadcast(tree)

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            marks = frame["fingerprint"].to_numpy()
            for at, leaf in shared.value.places(marks.view(np.uint64)):
                blocks = shared.value.leaves[leaf]
                own = (marks[at].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(blocks)
                own = own.astype(np.int64)
                for other in range(blocks):
                    task = (leaf << 32) + (np.minimum(own, other) << 16) + np.maximum(own, other)
                    yield pd.DataFrame({"task": task, "fingerprint": marks[at]})

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        found = list(linked(frame["fingerprint"].to_numpy().view(np.uint64), bits))
        ends = [reduce(lambda x, y: np.concatenate([x, y]), side, np.array([], np.uint64)) for side in zip(*found)] or [[], []]
        return pd.DataFrame({"a": np.array(ends[0], np.uint64).view(np.int64), "b": np.array(ends[1], np.uint64).view(np.int64)})

    placed = distinct.select("fingerprint").mapInPandas(place, "task long, fingerprint long")
    return placed.groupBy("task").applyInPandas(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component`` (the smallest id reachable) per row.

    Rows with equal fingerprints, texts without words among them, form one
    group. A null id is grouped like any other but names a component only when
    no row of it has an id. Repeated rows give a row each; other columns are
    not read. An empty table gives no rows.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    smallest = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "distinct-fingerprints")
    groups = components(near_links(smallest, bits)).withColumnRenamed("node", "fingerprint")
    member = smallest.join(groups, "fingerprint")
    named = member.groupBy("root").agg(F.min("least").alias("component"))
    component = stored(member.join(named, "root").select("fingerprint", "component"), "components")
    owner = smallest.join(component, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "least").alias("component")
    )
    return marked.join(owner, "fingerprint").select(id_col, "fingerprint", "component")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """One row of ``docs`` per group of near copies, unchanged: the one with the smallest ``doc_id``.

    Rows that repeat an id are one document. Rows without an id can't be told
    apart and stay.
    """
    groups = near_duplicate_groups(docs, "doc_id", "text", shingle, bits)
    first = stored(groups.where("doc_id = component").select("doc_id").distinct(), "first-copies")
    # The list grows with the documents, so both are always shuffled, once for the join and the repeated ids.
    kept = docs.join(first.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    found = near_duplicate_groups(docs, "doc_id", "text", shingle=3, bits=2)
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
