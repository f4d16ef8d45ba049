"""Byte-level BPE encoding and decoding with bounded lookahead.

The tokenizer file is the JSON of a byte-level BPE tokenizer. A text is cut
into pieces no merge can cross, and each piece goes through a transducer that
emits a token as soon as no later byte can change it. Decoding turns ids into
bytes and bytes into text one block at a time.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsentry.llm.storage import read_table

# The split pattern of byte-level BPE: contractions, words, numbers, other signs, white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A single space between two visible characters always starts a new word.
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")

# Encoded pieces each worker remembers before it starts afresh.
REMEMBERED_PIECES = 250_000

DECODE_BLOCK = 1 << 16


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the tokenizer's vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairModel:
    """Vocabulary and merge list of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.id_bytes: dict[int, bytes] = {
            i: bytes(letters[c] for c in word) for word, i in vocab.items() if word not in self.specials
        }
        self.id_bytes |= {i: word.encode() for word, i in self.specials.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        self.ranks = {(vocab[left], vocab[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [vocab[left + right] for left, right in pairs]  # per rank
        self.bytes_id = {self.id_bytes[new]: new for new in self.merged}
        self.bytes_id |= {bytes([b]): i for b, i in enumerate(self.byte_ids)}
        # A later token reaches back over fewer bytes than the longest one has,
        # so only that many encodings of a prefix can still be continued.
        self.lookahead = max(map(len, self.bytes_id))
        self._fits: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """The ids of a whole piece: apply the best-ranked merge until none is left."""
        ids, rank_of, never = [self.byte_ids[b] for b in data], self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < never:
            k = ranks.index(best)
            ids[k : k + 2] = [self.merged[best]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank_of((ids[k - 1], ids[k]), never)
            if k < len(ranks):
                ranks[k] = rank_of((ids[k], ids[k + 1]), never)
        return ids

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when one follows the other."""
        pair = (left, right)
        if pair not in self._fits:
            if len(self._fits) >= REMEMBERED_PIECES:
                self._fits.clear()
            self._fits[pair] = self.merge(self.id_bytes[left] + self.id_bytes[right]) == [left, right]
        return self._fits[pair]


class Transducer:
    """Encodes one piece of any length, fed in blocks, in memory set by the lookahead.

    For every prefix exactly one token can end its encoding: the one that fits
    the encoding of what stands before it. Tokens shared by all prefixes that
    can still be continued are final and leave the window.
    """

    def __init__(self, model: BytePairModel):
        self.model = model
        self.window = b""
        self.last: list[tuple[int, int]] = [(-1, -1)]  # per end in the window: start and token
        self.before = -1  # the last token that has left

    def _extend(self) -> None:
        model, data, end = self.model, self.window, len(self.last)
        for start in range(max(0, end - model.lookahead), end):
            token = model.bytes_id.get(data[start:end])
            if token is not None:
                left = self.last[start][1] if start else self.before
                if left < 0 or model.fits(left, token):
                    self.last.append((start, token))
                    return
        raise AssertionError("a single byte is always a token")

    def _tokens(self, end: int) -> list[int]:
        out = []
        while end > 0:
            end, token = self.last[end]
            out.append(token)
        return out[::-1]

    def feed(self, block: bytes) -> list[int]:
        """Take more bytes and return the tokens that became final."""
        out: list[int] = []
        for at in range(0, len(block), self.model.lookahead):
            self.window += block[at : at + self.model.lookahead]
            while len(self.last) <= len(self.window):
                self._extend()
            out += self._settle()
        return out

    def _settle(self) -> list[int]:
        open_ends = set(range(max(0, len(self.window) - self.model.lookahead + 1), len(self.window) + 1))
        while len(open_ends) > 1:
            end = max(open_ends)
            open_ends.remove(end)
            open_ends.add(self.last[end][0])
        common = open_ends.pop()
        if common <= 0:
            return []
        out = self._tokens(common)
        self.before = out[-1]
        self.window = self.window[common:]
        self.last = [(-1, -1)] + [(start - common, token) for start, token in self.last[common + 1 :]]
        return out

    def finish(self) -> list[int]:
        """The tokens of what is left once the piece has ended."""
        return self._tokens(len(self.window))


class Encoder:
    """Encodes texts, remembering the pieces it has met."""

    def __init__(self, model: BytePairModel):
        self.model = model
        self.words = regex.compile(WORD_PATTERN)
        self.specials = re.compile("(" + "|".join(map(re.escape, model.specials)) + ")") if model.specials else None
        self.known: dict[str, bytes] = {}
        # Bytes take less memory than lists, and the garbage collector skips them.
        self.short_word = lru_cache(REMEMBERED_PIECES)(lambda word: array("I", model.merge(word.encode())).tobytes())

    def word_ids(self, text: str) -> bytes:
        """A word within the lookahead is only final at its end, so its merges are applied at once."""
        if 4 * len(text) <= self.model.lookahead:
            return self.short_word(text)
        transducer = Transducer(self.model)
        return array("I", transducer.feed(text.encode()) + transducer.finish()).tobytes()

    def piece(self, text: str) -> bytes:
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            out = self.word_ids(text)
        else:
            out = b"".join([self.word_ids(word) for word in self.words.findall(text)])
        if len(text) <= self.model.lookahead:
            if len(self.known) >= REMEMBERED_PIECES:
                self.known.clear()
            self.known[text] = out
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        known, out = self.known, []
        parts = self.specials.split(text) if self.specials else [text]
        for k, part in enumerate(parts):
            if k % 2:
                out.append(np.uint32(self.model.specials[part]).tobytes())
            elif part:
                out += [known.get(p) or self.piece(p) for p in SAFE_CUT.split(part)]
        return b"".join(out)


class Decoder:
    """Turns ids into text block by block; an unfinished character waits for its next bytes."""

    def __init__(self, model: BytePairModel):
        self.table = [model.id_bytes.get(i, b"") for i in range(max(model.id_bytes) + 1)]

    def blocks(self, ids: list[int]) -> Iterator[str]:
        state, table = codecs.getincrementaldecoder("utf-8")("replace"), self.table
        for at in range(0, len(ids), DECODE_BLOCK):
            yield state.decode(b"".join([table[i] for i in ids[at : at + DECODE_BLOCK]]))
        yield state.decode(b"", True)

    def decode(self, ids: list[int]) -> str:
        return "".join(self.blocks(ids))


@lru_cache(maxsize=2)
def encoder_of(tokenizer_json: str) -> Encoder:
    return Encoder(BytePairModel(tokenizer_json))


@lru_cache(maxsize=2)
def decoder_of(tokenizer_json: str) -> Decoder:
    return Decoder(encoder_of(tokenizer_json).model)


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file's JSON; by default the 50k byte-level file of TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, id_col: str, text_col: str, tokenizer_json: str) -> DataFrame:
    """``id_col`` and ``ids`` (array of int) per row, in one pass without a shuffle.

    A null or empty text has no ids. Repeated rows and null ids give a row
    each; other columns are not read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # as large as the vocabulary

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(spec.value)
        for batch in batches:
            for part in slices(batch):
                coded = [encoder.encode(t) if t else b"" for t in part.column(1).to_pylist()]
                ends = np.cumsum([0] + [len(c) // 4 for c in coded], dtype=np.int32)
                ids = pa.array(np.frombuffer(b"".join(coded), np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), ids)], ["id", "ids"])

    frame = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", frame.schema["id"].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return frame.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def slices(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch of about ``most_bytes``, so that long texts don't pile up."""
    rows = max(1, int(batch.num_rows * most_bytes / max(most_bytes, batch.nbytes)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def decode_ids(coded: DataFrame, tokenizer_json: str, ids_col: str = "ids") -> DataFrame:
    """The rows of ``coded`` with the decoded text in a new last column ``decoded``.

    Null or empty ids give an empty text; bytes that are no character become
    U+FFFD. A column that is already named ``decoded`` is replaced.
    """
    spec = coded.sparkSession.sparkContext.broadcast(tokenizer_json)
    coded = coded.drop("decoded")
    at = coded.columns.index(ids_col)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = decoder_of(spec.value)
        for batch in batches:
            for part in slices(batch):
                texts = [decoder.decode(ids.as_py() or []) for ids in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return coded.mapInArrow(decode, T.StructType([*coded.schema.fields, T.StructField("decoded", T.StringType())]))


def ids_text(ids: str) -> Column:
    """The ids in decimal, joined by commas."""
    return F.array_join(F.col(ids).cast("array<string>"), ",")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give the digests of both."""
    return round_trip_digests(read_table(spark, data_dir, "documents"))


def round_trip_digests(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` per document.

    ``more`` may add the ``ids`` themselves and the ``decoded`` text.
    """
    spec = tokenizer_text()
    back = decode_ids(encode_texts(docs, "doc_id", "text", spec), spec)
    return back.select(
        "doc_id",
        *more,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
