"""Documents scored by cross-entropy difference between two word-pair models.

The target model counts the texts one wants more of, the background model all
texts. Both count every word and word pair by a 64-bit hash and smooth over the
same vocabulary, so their losses can be compared word by word. A low score
marks a text that is more likely under the target.

Counts are added up and looked up in ranges of hashes, one at a time, so no
worker ever holds a whole model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsentry.llm.bpe import slices
from gridsentry.llm.storage import read_table

SMOOTHING = 0.01
RANGE_WORDS = 1 << 21  # running words whose counts fall into one range of hashes
PIECE_BYTES = 16 << 20  # text that is counted at once before it is shuffled
PIECE_ROWS = 1 << 16  # rows of a piece are numbered with 16 bits
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def word_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words (runs of characters other than ASCII white space), after a start mark."""
    return np.array([0, *map(xxhash.xxh64_intdigest, (text or b"").translate(LOWER).split())], np.uint64)


def keys_of(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Even keys for the preceding words, then odd keys for the pairs."""
    pairs = before * np.uint64(0x9E3779B97F4A7C15) + after
    return np.concatenate([before & ~np.uint64(1), pairs | np.uint64(1)])


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, PIECE_BYTES):
            for at in range(0, part.num_rows, PIECE_ROWS):
                yield part.slice(at, PIECE_ROWS)


def joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *arrays])


def packed(numbers: np.ndarray) -> bytes:
    """Differences of neighbours, compressed byte by byte; sorted hashes and row numbers shrink by a third or more."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0))
    data = steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
    steps = np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind)


def vocabulary(texts: DataFrame) -> tuple[int, int]:
    """Numbers of distinct and of running words in the column ``text``."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            words = joined([word_hashes(t)[1:] for t in part["text"].to_pylist()], np.uint64)
            found, n = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    words = texts.select("text").mapInArrow(add, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    distinct, running = words.agg(F.count("*"), F.sum("n")).first()
    return distinct, running or 0


def counted(texts: DataFrame, ranges: int, scored: bool) -> DataFrame:
    """Each piece's keys, how often each occurs and, if ``scored``, in which rows: a row per piece and range.

    One more row per scored piece has its ids and their numbers of words.
    """
    many = T.ArrayType(texts.schema["id"].dataType)
    schema = T.StructType([T.StructField("range", T.LongType()), T.StructField("piece", T.LongType())])
    for name in ("keys", "times", "rows"):
        schema = schema.add(name, T.BinaryType())
    schema = schema.add("ids", many).add("n_words", T.ArrayType(T.LongType()))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, part in enumerate(pieces(batches)):
            piece = (task << 32) + number
            words = [word_hashes(t) for t in part["text"].to_pylist()]
            n = np.array([len(w) - 1 for w in words], np.int64)
            keys = keys_of(joined([w[:-1] for w in words], np.uint64), joined([w[1:] for w in words], np.uint64))
            order = np.argsort(keys, kind="stable")
            distinct, start = np.unique(keys[order], return_index=True)
            start = np.append(start, len(keys))
            rows = np.tile(np.repeat(np.arange(len(n), dtype=np.uint16), n), 2)[order]
            times = np.diff(start).astype(np.int32)
            place = ((distinct >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            cuts = [*np.flatnonzero(np.diff(place, prepend=-1)), len(place)]
            spans = list(zip(cuts[:-1], cuts[1:]))
            columns = [
                pa.array(place[cuts[:-1]]),
                pa.array([piece] * len(spans), pa.int64()),
                pa.array([packed(distinct[a:b]) for a, b in spans], pa.binary()),
                pa.array([packed(times[a:b]) for a, b in spans], pa.binary()),
                pa.array([packed(rows[start[a] : start[b]]) if scored else None for a, b in spans], pa.binary()),
                pa.nulls(len(spans), pa.list_(part["id"].type)),
                pa.nulls(len(spans), pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)
            if scored:
                whole = pa.array([0, len(n)], pa.int32())
                own = [pa.array([(task + number) % ranges]), pa.array([piece]), *[pa.nulls(1, pa.binary())] * 3]
                own += [pa.ListArray.from_arrays(whole, part["id"]), pa.ListArray.from_arrays(whole, pa.array(n))]
                yield pa.RecordBatch.from_arrays(own, schema.names)

    return texts.mapInArrow(count, schema)


def loss_difference(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``target_loss``, ``background_loss`` (per word) and ``score``, their difference.

    ``docs`` is the background and is scored whole; ``target`` has the texts to
    resemble. Both are smoothed over the words of ``docs``. Null and empty texts
    have zero losses. Repeated rows and null ids get a row each; other columns
    are not read. A task that is repeated must find the rows of ``docs`` in the
    same order, as in a stored table.
    """
    narrow = lambda df: df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    docs, target = narrow(docs), narrow(target)
    words, running = vocabulary(docs)
    ranges = max(1, -(-running // RANGE_WORDS))
    counts = counted(docs, ranges, True).unionByName(counted(target, ranges, False))

    def add_up(table: pa.Table) -> pa.Table:
        """Parts of the loss by row: ``-log p = log(preceding word) - log(pair)``, both smoothed."""
        named, table = table.filter(pc.is_valid(table["ids"])), table.filter(pc.is_valid(table["keys"]))
        keys = [unpacked(k, np.uint64) for k in table["keys"].to_pylist()]
        times = [unpacked(n, np.int32) for n in table["times"].to_pylist()]
        rows = [None if r is None else unpacked(r, np.uint16) for r in table["rows"].to_pylist()]
        distinct, at = np.unique(joined(keys, np.uint64), return_inverse=True)
        ends = np.cumsum([0, *map(len, keys)])
        seen = np.zeros((2, len(distinct)))
        for k, n in enumerate(times):
            seen[0 if rows[k] is None else 1, at[ends[k] : ends[k + 1]]] += n  # a piece has each key once
        loss = np.where(distinct & np.uint64(1), -np.log(seen + SMOOTHING), np.log(seen + SMOOTHING * words))
        found = []
        for k, piece in enumerate(table["piece"].to_pylist()):
            if rows[k] is not None:
                used = np.flatnonzero(np.bincount(rows[k]))
                each = np.repeat(at[ends[k] : ends[k + 1]], times[k])
                sums = [np.bincount(rows[k], weights=model[each])[used].tobytes() for model in loss]
                found.append((piece, table["range"][k].as_py(), used.astype(np.uint16).tobytes(), *sums))
        columns = [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, [pa.int64()] * 2 + [pa.binary()] * 3)]
        none = [pa.nulls(len(found), named[name].type) for name in ("ids", "n_words")]
        sums = pa.Table.from_arrays([*columns, *none], partial.names)
        blank = [pa.nulls(len(named), pa.binary())] * 3
        ids = pa.Table.from_arrays([named["piece"], named["range"], *blank, named["ids"], named["n_words"]], partial.names)
        return pa.concat_tables([sums, ids])

    def finish(table: pa.Table) -> pa.Table:
        named = table.filter(pc.is_valid(table["ids"])).combine_chunks()
        table = table.filter(pc.is_valid(table["rows"])).sort_by("range")  # sums are always added in one order
        ids, n = (named[name].chunk(0).flatten() for name in ("ids", "n_words"))
        total = np.zeros((2, len(n)))
        for rows, *sums in zip(*(table[name].to_pylist() for name in ("rows", "target", "background"))):
            total[:, np.frombuffer(rows, np.uint16)] += [np.frombuffer(s) for s in sums]
        wanted, usual = total / np.maximum(1, n.to_numpy())
        return pa.Table.from_arrays([ids, n, *map(pa.array, (wanted, usual, wanted - usual))], schema.names)

    partial = T.StructType([T.StructField("piece", T.LongType()), T.StructField("range", T.LongType())])
    for name in ("rows", "target", "background"):
        partial = partial.add(name, T.BinaryType())
    partial = partial.add(counts.schema["ids"]).add(counts.schema["n_words"])
    schema = T.StructType([T.StructField("id", docs.schema["id"].dataType), T.StructField("n_words", T.LongType())])
    for name in ("target_loss", "background_loss", "score"):
        schema = schema.add(name, T.DoubleType())
    sums = counts.groupBy("range").applyInArrow(add_up, partial)
    return sums.groupBy("piece").applyInArrow(finish, schema).withColumnRenamed("id", id_col)


def likeness_to_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's loss under a model of the texts labelled good, against a model of all texts."""
    docs = read_table(spark, data_dir, "documents")
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    # Labels grow with the documents, so both are always shuffled.
    return loss_difference(docs, docs.join(good.hint("merge"), "doc_id", "left_semi"))
