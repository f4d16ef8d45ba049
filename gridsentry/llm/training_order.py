"""Token sequences written in training order, for sequential reads that can resume anywhere.

Texts become one stream of token ids per input partition, cut into sequences of
equal length. A keyed permutation of all sequence numbers gives each its place
in the training order; every range of places is one shard with a fixed stride,
so the reader finds any sequence by arithmetic. Numbers are set aside by the
bytes of the texts, an upper bound of their tokens, so texts are encoded once;
places without a sequence are skipped, and the slots that remain have no gaps.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsentry.llm.bpe import WORD_PATTERN, slices
from gridsentry.llm.files import NewFile, committed, located
from gridsentry.llm.storage import read_table
from gridsentry.session import scratch_folder

LENGTH = 1024  # tokens of a sequence
# Places of a shard. A token has about four bytes, so about a quarter of them hold a sequence.
SHARD_PLACES = 65_536
ROUNDS = 6
ID_TYPE = np.dtype("<u2")


def rank_text(path: str | None = None) -> str:
    """A tokenizer's rank file; by default the 50k byte-level one of TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        return f.read()


class Encoding:
    """The tokenizer of a rank file.

    Control strings in texts are ordinary text; the next free id ends a text.
    """

    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines())
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=table, special_tokens={})
        self.end = len(table)

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), ID_TYPE).tobytes()


@lru_cache(maxsize=2)
def encoding_of(ranks: str) -> Encoding:
    return Encoding(ranks)


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed one-to-one mapping of 0 to ``total`` - 1 onto itself.

    A Feistel network permutes the next even power of two; numbers that land
    beyond ``total`` go through it again until they land inside.
    """
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(1, 2**63, ROUNDS, dtype=np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        return left << half | right

    out = once(numbers.astype(np.uint64))
    while (beyond := out >= total).any():
        out[beyond] = once(out[beyond])
    return out.astype(np.int64)


def sequences(batches: Iterable[pa.RecordBatch], ranks: str, length: int) -> Iterator[np.ndarray]:
    """Blocks of full sequences from the texts of a partition; the last one is padded.

    Every text, an empty or null one too, is followed by the end-of-text id,
    which also pads.
    """
    encoding = encoding_of(ranks)
    end = np.array([encoding.end], ID_TYPE).tobytes()
    stride, left = length * ID_TYPE.itemsize, b""
    for batch in batches:
        for part in slices(batch, 8 << 20):
            coded = [left]
            for text in part.column(0).to_pylist():
                coded += [encoding.encode(text or ""), end]
            stream = b"".join(coded)
            full = len(stream) // stride * stride
            left = stream[full:]
            yield np.frombuffer(stream[:full], ID_TYPE).reshape(-1, length)
    if left:
        yield np.frombuffer((left + end * length)[:stride], ID_TYPE).reshape(1, length)


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Cuts files into the same partitions in every job inside, also when executors join or leave."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)


def write_in_order(
    texts: DataFrame, text_col: str, folder: str, key: int, length: int = LENGTH, shard_places: int = SHARD_PLACES
) -> DataFrame:
    """Write all texts as shards in training order; returns their manifest.

    ``texts`` is a stored table: its partitions are read twice, first to sum
    their bytes and then to encode and place them. Rows count each, repeated or
    not; other columns are not read. An empty table gives an empty manifest.
    """
    with steady_splits(texts.sparkSession):
        return write_shards(texts, text_col, folder, key, length, shard_places)


def write_shards(texts: DataFrame, text_col: str, folder: str, key: int, length: int, shard_places: int) -> DataFrame:
    """The two jobs of ``write_in_order``; the second finds each partition's start by its number."""
    spec = texts.sparkSession.sparkContext.broadcast(rank_text())
    column = texts.select(F.col(text_col).cast("string").alias("text"))

    def most(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every token has a byte or more, and every text one token for its end.
        size = sum((pc.sum(pc.binary_length(b.column(0))).as_py() or 0) + b.num_rows for b in batches)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "n": [-(-size // length)]})

    room = dict(column.mapInArrow(most, "part long, n long").collect())  # a row per partition
    total = sum(room.values())
    starts = dict(zip(sorted(room), np.cumsum([0, *(room[p] for p in sorted(room))]).tolist()))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = starts[TaskContext.get().partitionId()]
        for block in sequences(batches, spec.value, length):
            if len(block):
                places = permuted(np.arange(at, at + len(block)), total, key)
                at += len(block)
                ids = pa.array([row.tobytes() for row in block], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(places // shard_places), pa.array(places), ids], ["shard", "place", "ids"])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, done = None, []
        for batch in batches:
            for shard, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                name = f"tokens-{shard:07d}.bin"
                if file is None or file.name != name:
                    if file is not None:
                        file.stream.close()
                    file = NewFile(folder, name)
                    done.append({"temporary": file.temporary, "name": name, "shard": shard, "sequences": 0})
                file.write(ids)
                done[-1]["sequences"] += 1
        if file is not None:
            file.stream.close()
            yield pa.RecordBatch.from_pylist(done)

    shards = max(1, -(-total // shard_places))
    placed = column.mapInArrow(place, "shard long, place long, ids binary")
    ordered = placed.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("place")
    manifest = committed(ordered.mapInArrow(write, "temporary string, name string, shard long, sequences long"), folder)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # over a row per file
    return manifest.withColumn("first_slot", F.coalesce(F.sum("sequences").over(before), F.lit(0)))


def read_from(path: str, first: int, most: int, length: int = LENGTH) -> np.ndarray:
    """Up to ``most`` sequences of a shard, from its sequence ``first`` on."""
    stride = length * ID_TYPE.itemsize
    system, place = located(path)
    with system.open_input_file(place) as file:
        file.seek(first * stride)
        return np.frombuffer(file.read(most * stride), ID_TYPE).reshape(-1, length)


def read_shards(manifest: DataFrame, folder: str, length: int = LENGTH) -> DataFrame:
    """``slot``, ``shard``, ``byte_offset``, ``texts_ended`` and ``ids_crc32`` of every stored sequence."""
    end = encoding_of(rank_text()).end

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                for first in range(0, row.sequences, 4096):
                    block = read_from(f"{folder}/{row.name}", first, 4096, length)
                    at = np.arange(first, first + len(block))
                    yield pd.DataFrame({
                        "slot": row.first_slot + at,
                        "shard": row.shard,
                        "byte_offset": at * length * ID_TYPE.itemsize,
                        "texts_ended": (block == end).sum(1),
                        "ids_crc32": [zlib.crc32(ids.tobytes()) for ids in block],
                    })

    files = manifest.repartition(max(1, manifest.count()), "name")
    return files.mapInPandas(read, "slot long, shard long, byte_offset long, texts_ended long, ids_crc32 long")


def documents_in_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in training order and read every sequence back."""
    folder = scratch_folder(spark, "training-order")
    return read_shards(write_in_order(read_table(spark, data_dir, "documents"), "text", folder, key=20250102), folder)
