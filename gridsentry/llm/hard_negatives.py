"""Hard negatives for contrastive training: rows of another label that score nearly as well as the positives.

Vectors become whole numbers, so that every inner product is exact. Blocks of
rows are multiplied with tiles of anchors by Strassen's recursion. Each block
keeps a short list per anchor, and Spark merges the lists of all blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.llm.files import located
from gridsentry.llm.storage import kept, stored

SCALE = 256
LARGEST = 1 << 20  # components are held within this size, so that scores fit 64 bits
BLOCK_BYTES = 64 << 20  # vectors that a task holds at a time
ANCHORS, ROWS = 256, 8192  # size of a tile
LEAF = 32  # matrices with a side up to this are multiplied directly
LOWEST = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices with seven half-size products instead of eight; odd sides get a row of zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2))) if m % 2 or k % 2 else a
    b = np.pad(b, ((0, k % 2), (0, n % 2))) if k % 2 or n % 2 else b
    i, j, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :c], b[:j, c:], b[j:, :c], b[j:, c:]
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows of whole numbers, ``floor(256 x)``; shorter ones are filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max([width, *lengths])), np.int32)
    whole = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.clip(whole, -LARGEST, LARGEST)
    return out


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in blocks of bounded size, each sorted by id."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield pa.Table.from_batches(held).sort_by("id").combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).sort_by("id").combine_chunks()


def best(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``n`` highest allowed scores; of equal ones the first."""
    held = np.where(allowed, scores, LOWEST)
    least = np.partition(held, -n, axis=1)[:, -n, None] if held.shape[1] > n else LOWEST
    above, equal = held > least, allowed & (held == least)
    return np.nonzero(above | equal & (equal.cumsum(1) <= n - above.sum(1, keepdims=True)))


def shortened(lists: np.ndarray, ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Positions of the first ``n`` entries of each list: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, lists))
    starts = np.flatnonzero(np.diff(lists[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < n]


def scored_tiles(block: pa.Table, anchors: str) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Each tile of anchors with the scores of all rows of the block, a tile of rows at a time."""
    system, folder = located(anchors)
    rows = matrix(block["vector"].chunk(0))
    for tile in ds.dataset(folder, filesystem=system, format="parquet").to_batches(batch_size=ANCHORS):
        if tile.num_rows:
            left = matrix(tile["vector"], rows.shape[1]).astype(np.int64)

            def scores(left=left):
                for at in range(0, len(rows), ROWS):
                    right = rows[at : at + ROWS].astype(np.int64)
                    right = np.pad(right, ((0, 0), (0, left.shape[1] - right.shape[1])))
                    yield at, product(left, right.T)

            yield tile, scores()


def highest(rows: DataFrame, anchors: str, n: int, window: tuple[int, int] | None = None) -> DataFrame:
    """``anchor``, ``place``, ``id``, ``score`` and ``rank`` of the ``n`` best rows of each list.

    Without a ``window`` an anchor has one list, of other rows with its label.
    With one it has a list for each score in its column ``positives``, of rows
    with other labels that score between these percentages of it.
    """

    def limits(scores: list[list[int]], deepest: int) -> np.ndarray:
        """Lowest and highest score for each list; one that an anchor lacks takes nothing."""
        spans = [[(-(-window[0] * s // 100), window[1] * s // 100) for s in own] for own in scores]
        return np.array([own + [(1, 0)] * (deepest - len(own)) for own in spans], np.int64)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids, labels = (block[c].to_numpy() for c in ("id", "label"))
            for tile, tiles in scored_tiles(block, anchors):
                own, label = (tile[c].to_numpy(zero_copy_only=False)[:, None] for c in ("id", "label"))
                scores_of = tile["positives"].to_pylist() if window else []
                deepest = max(map(len, scores_of)) if window else 1
                spans = limits(scores_of, deepest) if window else None
                found = []
                for at, score in tiles:
                    part = slice(at, at + score.shape[1])
                    same = label == labels[part]
                    for place in range(deepest):
                        allowed = same & (own != ids[part])
                        if window:
                            allowed = ~same & (score >= spans[:, place, :1]) & (score <= spans[:, place, 1:])
                        row, column = best(score, allowed, n)
                        found.append((row * deepest + place, ids[part][column], score[row, column]))
                lists, near, score = map(np.concatenate, zip(*found))
                first = shortened(lists, near, score, n)
                anchor, place = np.divmod(lists[first], deepest)
                columns = [own[anchor, 0], place.astype(np.int32), near[first], score[first]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "place", "id", "score"])

    lists = rows.mapInArrow(search, "anchor long, place int, id long, score long")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame,
    anchors: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """The best negatives for each anchor and positive, ranked from 1.

    ``anchors`` is a condition on the rows of ``vectors``. An anchor's
    positives are the other rows of its label with the highest scores. A
    negative has another label, and its score lies between the two percentages
    of the positive's score in ``window``. Equal scores go by the smaller id.

    Rows with a null id, label, vector or component, or a component that isn't
    finite, take no part; components beyond 4096 count as 4096. Of anchors with
    one id the smallest row is used; other repeated rows each count. Shorter
    vectors are filled up with zeros. An empty table gives no rows, and other
    columns are not read.
    """
    odd = "x IS NULL OR isnan(x) OR abs(x) = double('infinity')"
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).alias("vector"),
        F.expr(anchors).alias("is_anchor"),
    ).where(f"id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> {odd})")
    chosen = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    folder = kept(chosen.select("id", "row.*"), "anchors")
    chosen = vectors.sparkSession.read.parquet(folder)
    rows = rows.drop("is_anchor")
    near = stored(highest(rows, folder, positives), "positives")
    scores = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"])
    known = near.groupBy(F.col("anchor").alias("id")).agg(scores.alias("positives"))
    found = highest(rows, kept(chosen.join(known, "id"), "anchors-with-positives"), negatives, window)
    named = near.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
