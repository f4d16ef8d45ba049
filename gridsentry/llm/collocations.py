"""Phrases whose words occur together far more often than apart, per language.

Frequent words are numbered, and every run of two to four of them is packed
into one number of fixed width. An invertible permutation spreads these numbers
evenly, so that a sorted list of them, cut by its leading bits (the quotient)
and keeping all others (the remainder), is a compact and lossless counter. Each
task counts its texts in such filters; equal ranges of them are merged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsentry.llm.bpe import slices
from gridsentry.llm.files import located
from gridsentry.llm.language_model import joined, packed, unpacked
from gridsentry.llm.storage import kept, read_table, stored

LONGEST = 4
PIECE_BYTES = 8 << 20  # text that is counted at once
PART_WORDS = 1 << 19  # numbered words that a worker holds at a time
RANGE_WORDS = 1 << 20  # running words whose phrases fall into one range
SPREAD_BITS = 12  # a filter is cut into at most two to this power ranges at once

BREAK = b"\xff"  # never part of a UTF-8 text
SEEN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * BREAK)
FILTER = "lang string, cell long, chunk long, quotients binary, remainders binary, times binary"


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Languages with the words of some of their texts, in lower case and with a mark wherever phrases end."""
    for batch in batches:
        for part in slices(batch, PIECE_BYTES):
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, some in texts.items():
                yield lang, BREAK.join(some).translate(SEEN).replace(BREAK, b" " + BREAK + b" ").split()


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word`` (binary) and its number of occurrences ``n``."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in pieces(batches):
            found = Counter(words)
            del found[BREAK]
            columns = [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    return texts.mapInArrow(add, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


@lru_cache(1)
def parts(folder: str) -> list[tuple[int, tuple[str, ...]]]:
    """A stored vocabulary in parts of bounded size: number of the first word, and files."""
    system, path = located(folder)
    found, first, held, files = [], 1, 0, []
    for fragment in sorted(ds.dataset(path, filesystem=system, format="parquet").get_fragments(), key=lambda f: f.path):
        files.append(fragment.path)
        held += fragment.count_rows()
        if held >= PART_WORDS:
            found.append((first, tuple(files)))
            first, held, files = first + held, 0, []
    return found + [(first, tuple(files))] if held else found


@lru_cache(1)
def numbered(folder: str, first: int, files: tuple[str, ...]) -> dict[bytes, int]:
    """The words of one part with their numbers. A worker keeps the last part it read."""
    system = located(folder)[0]
    words = [w for f in files for w in pq.read_table(f, columns=["word"], filesystem=system)["word"].to_pylist()]
    return dict(zip(words, count(first)))


def numbers_of(words: list[bytes], folder: str) -> np.ndarray:
    """Each word's number in the stored vocabulary, or 0."""
    found = np.zeros(len(words), np.uint64)
    for part in parts(folder):
        found += np.fromiter(map(numbered(folder, *part).get, words, repeat(0)), np.uint64, len(words))
    return found


def words_of(numbers: np.ndarray, folder: str) -> np.ndarray:
    """The words with these numbers; an empty one for 0."""
    found = np.full(numbers.shape, b"", object)
    for first, files in parts(folder):
        words = np.array([*numbered(folder, first, files)], object)
        at = numbers.astype(np.int64) - first
        own = (at >= 0) & (at < len(words))
        found[own] = words[at[own]]
    return found


def mixed(half: np.ndarray, bits: int, step: int) -> np.ndarray:
    spread = (half + np.uint64(step + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return (spread ^ spread >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - bits)


def permuted(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spread pairs of ``bits``-wide halves evenly over all such pairs, reversibly."""
    for step in range(4):
        left, right = right, left ^ mixed(right, bits, step)
    return left, right


def restored(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    for step in reversed(range(4)):
        left, right = right ^ mixed(left, bits, step), left
    return left, right


def runs(numbers: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of two to four numbered words, packed into two halves of two numbers each."""
    lefts, rights = [], []
    ends = np.concatenate([numbers, np.zeros(LONGEST, np.uint64)])
    shifted = [ends[k : k + len(numbers)] for k in range(LONGEST)]
    whole = shifted[0] > 0
    left = shifted[0] << np.uint64(width) | shifted[1]
    right = np.zeros(len(numbers), np.uint64)
    for size in range(2, LONGEST + 1):
        whole = whole & (shifted[size - 1] > 0)
        if size > 2:
            right = right | shifted[size - 1] << np.uint64(width * (LONGEST - size))
        lefts.append(left[whole])
        rights.append(right[whole])
    return np.concatenate(lefts), np.concatenate(rights)


def added_up(left: np.ndarray, right: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of halves once, in order, with the sum of its counts."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    new = np.flatnonzero((np.diff(left, prepend=~left[:1]) != 0) | (np.diff(right, prepend=right[:1]) != 0))
    return left[new], right[new], np.add.reduceat(times[order], new) if len(new) else times


def cut(lang: str, counts: tuple, bits: int, cells: int, chunk: int) -> pa.RecordBatch:
    """A filter as one row per range; ``cells`` leading bits of the quotient name the range."""
    left, right, times = counts
    cell = (left >> np.uint64(bits - cells)).astype(np.int64)
    ends = [*np.flatnonzero(np.diff(cell, prepend=-1)), len(cell)]
    spans = list(zip(ends[:-1], ends[1:]))
    names = [pa.array([lang] * len(spans), pa.string()), pa.array(cell[ends[:-1]]), pa.array([chunk] * len(spans), pa.int64())]
    data = [pa.array([packed(column[a:b]) for a, b in spans], pa.binary()) for column in counts]
    return pa.RecordBatch.from_arrays(names + data, ["lang", "cell", "chunk", "quotients", "remainders", "times"])


def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kinds = {"quotients": np.uint64, "remainders": np.uint64, "times": np.int64}
    return added_up(*(joined([unpacked(d, kind) for d in table[c].to_pylist()], kind) for c, kind in kinds.items()))


def phrase_counts(texts: DataFrame, vocabulary: str, n_words: int, running: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, its number of words ``size`` and of occurrences ``n``, if that is at least ``least``.

    ``vocabulary`` is the folder of the words that phrases may consist of. A
    filter is cut into ranges in rounds, so that neither the rows nor the size
    of a group grow faster than the texts.
    """
    width = max(1, int(n_words).bit_length())
    bits = 2 * width
    ranges = min(bits, max(0, -(-running // RANGE_WORDS) - 1).bit_length())
    spread = SPREAD_BITS

    def first_cut(cells: int) -> Callable:
        def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task = TaskContext.get().partitionId()
            for number, (lang, words) in enumerate(pieces(batches)):
                halves = permuted(*runs(numbers_of(words, vocabulary), width), bits)
                if len(halves[0]):
                    counts = added_up(*halves, np.ones(len(halves[0]), np.int64))
                    yield cut(lang, counts, bits, cells, (task + number) % (1 << ranges - cells))

        return tally

    def finer_cut(cells: int) -> Callable:
        def merge(table: pa.Table) -> pa.Table:
            chunk = table["chunk"][0].as_py() % (1 << ranges - cells)
            return pa.Table.from_batches([cut(table["lang"][0].as_py(), merged(table), bits, cells, chunk)])

        return merge

    def frequent(table: pa.Table) -> pa.Table:
        left, right, times = merged(table)
        often = times >= least
        mask = np.uint64((1 << width) - 1)
        halves = restored(left[often], right[often], bits)
        numbers = np.stack([part for half in halves for part in (half >> np.uint64(width), half & mask)], axis=1)
        phrases = [b" ".join(words).rstrip(b" ") for words in words_of(numbers, vocabulary)]
        langs = pa.array([table["lang"][0].as_py()] * len(phrases), pa.string())
        sizes = pa.array((numbers > 0).sum(1).astype(np.int32))
        return pa.table([langs, pa.array(phrases, pa.binary()), sizes, pa.array(times[often])], ["lang", "phrase", "size", "n"])

    cells = min(ranges, spread)
    filters = texts.mapInArrow(first_cut(cells), FILTER)
    while cells < ranges:
        cells = min(ranges, cells + spread)
        filters = filters.groupBy("lang", "cell", "chunk").applyInArrow(finer_cut(cells), FILTER)
    found = filters.groupBy("lang", "cell").applyInArrow(frequent, "lang string, phrase binary, size int, n long")
    return found.withColumn("phrase", F.col("phrase").cast("string"))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, top: int = 2000, share: int = 80
) -> DataFrame:
    """Each language's ``top`` phrases of two to four words, by how firmly their words belong together.

    Words are runs of characters other than spaces and tabs, in lower case
    (A-Z); a phrase never spans a line end or one of ``.,;:!?``. A phrase that
    occurs ``a`` times is cut where its parts, with ``l`` and ``r`` occurrences,
    hold together least: ``score`` is the lowest ``2000000 a / (l + r)``,
    rounded down. Phrases that occur less than ``least`` times are left out, as
    are those of which at least ``share`` percent lie within one longer phrase.
    ``n`` is the language's number of words.

    Texts without a language count as ``und``. Null and empty texts have no
    words, repeated rows count each, and an empty table gives no rows. Equal
    scores go by ``a``, then by the phrase. Other columns are not read.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    words = stored(word_counts(texts), "word-counts")
    often = words.where(F.col("n") >= least)
    vocabulary = kept(often.select("word").distinct(), "vocabulary", PART_WORDS)
    n_words = docs.sparkSession.read.parquet(vocabulary).count()
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    running = totals.agg(F.sum("total")).first()[0] or 0
    phrases = stored(phrase_counts(texts, vocabulary, n_words, running, least), "phrases")

    part = phrases.select("lang", "phrase", "n").unionByName(often.select("lang", F.col("word").cast("string").alias("phrase"), "n"))
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang",
        "phrase",
        F.col("n").alias("a"),
        "k",
        F.expr("substring_index(phrase, ' ', k)").alias("before"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("after"),
    )
    before = part.select("lang", F.col("phrase").alias("before"), F.col("n").alias("l"))
    after = part.select("lang", F.col("phrase").alias("after"), F.col("n").alias("r"))
    score = F.expr("2000000BD * a div (cast(l AS decimal(20, 0)) + r)").alias("score")
    weakest = (
        cuts.join(before, ["lang", "before"])
        .join(after, ["lang", "after"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    )

    inner = phrases.where("size > 2").select("lang", "n", F.split("phrase", " ").alias("words"), "size")
    inner = inner.select("*", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
    inner = inner.select("*", F.explode(F.expr("sequence(1, size - length + 1)")).alias("start"))
    inner = inner.groupBy("lang", F.expr("array_join(slice(words, start, length), ' ')").alias("phrase")).agg(F.max("n").alias("wider"))
    own = weakest.join(inner, ["lang", "phrase"], "left").where(f"wider IS NULL OR 100 * wider < {share} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
