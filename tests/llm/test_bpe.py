"""Encoding and decoding equal the tokenizers library, for odd texts too."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridsentry.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts():
    draw = random.Random(1)
    signs = "abe the'sl \n\t.,-=éü\U0001f6420123\x1c\xa0 ß東<|>"
    return (
        ["", " ", "<|endoftext|>a <|endoftext|>", "it's we'll  \n\n x  y\t z ", "a" * 3000, "=-" * 400 + " " * 300 + "x"]
        + ["".join(draw.choices(signs, k=draw.randint(1, 300))) for _ in range(300)]
        + ["".join(draw.choices("theingaoeis", k=draw.randint(130, 900))) for _ in range(40)]
    )


def test_ids_and_text_equal_the_library(library):
    encoder, decoder = bpe.encoder_of(bpe.tokenizer_text()), bpe.decoder_of(bpe.tokenizer_text())
    for text in odd_texts():
        ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert decoder.decode(ids) == text


def test_broken_characters_decode_like_the_library(library):
    draw, decoder = random.Random(2), bpe.decoder_of(bpe.tokenizer_text())
    for _ in range(200):
        ids = draw.choices(range(50257), k=12)
        assert decoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_transducer_emits_in_bounded_memory():
    model = bpe.encoder_of(bpe.tokenizer_text()).model
    data = "".join(random.Random(3).choices("theingaoeis", k=6000)).encode()
    transducer, out, widest = bpe.Transducer(model), [], 0
    for at in range(0, len(data), 50):
        out += transducer.feed(data[at : at + 50])
        widest = max(widest, len(transducer.window))
    assert out + transducer.finish() == model.merge(data)
    assert widest <= 4 * model.lookahead


def test_null_empty_and_repeated_rows(docs):
    table = docs([None, "", "same", "same"])
    rows = bpe.round_trip_digests(table.unionByName(table), "ids").collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 1), (2, 1), (3, 1), (3, 1)]
    assert bpe.round_trip_digests(table.limit(0)).count() == 0
