"""Archives, shards, training order, chat examples and language models."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridsentry.llm import chat_format, language_model, sharding, training_order, warc
from gridsentry.session import scratch_folder


def test_archives_keep_every_page(spark):
    same = "copy " * 300
    pages = [(1, "http://a/1", same), (2, None, "small"), (3, "http://a/3\n", "small"), (4, "u", None), (5, "u", same), (5, "u", same), (None, "u", same)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, record_type string")
    folder = scratch_folder(spark, "archive")
    manifest = warc.write_archives(table, folder)
    rows = warc.read_archives(manifest, folder).collect()
    digest = hashlib.sha1(same.encode()).hexdigest()
    found = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in rows)
    assert found == {
        (1, 1500, "revisit", 5): 1, (2, 5, "response", None): 1, (3, 5, "response", None): 1, (4, 0, "response", None): 1,
        (5, 1500, "response", None): 1, (5, 1500, "revisit", 5): 1, (None, 1500, "revisit", 5): 1,
    }
    assert {r.payload_digest for r in rows if r.payload_bytes == 1500} == {digest}
    again = warc.write_archives(table, scratch_folder(spark, "archive"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, manifest.collect()))
    assert warc.read_archives(warc.write_archives(table.limit(0), folder), folder).count() == 0


def test_shards_are_equal_and_growth_moves_slots_to_the_new_one(spark, docs):
    table = docs([None, "", "é"] + ["w" * (k * 7 % 90) for k in range(2000)])
    rows = sharding.shard_documents(table, 8).collect()
    sizes, places = Counter(), {}
    for r in rows:
        sizes[r.shard] += r["size"]
        places.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 2003 and max(sizes.values()) - min(sizes.values()) <= 110
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    records = sharding.in_slots(table, "doc_id", "text")
    before = sharding.balanced_map(sharding.slot_sizes(records), 8)
    folder = scratch_folder(spark, "maps")
    before = sharding.save_map(before, folder, 1)
    after = sharding.balanced_map(before.drop("shard"), 9, before).withColumnRenamed("shard", "new")
    moved = before.join(after.select("virtual_slot", "new"), "virtual_slot").where("shard != new")
    into_new, total = moved.where("new = 8").agg(F.sum("bytes")).first()[0], sum(sizes.values())
    assert into_new <= moved.agg(F.sum("bytes")).first()[0] < total / 8
    assert abs(into_new - total / 9) < 200
    assert sharding.shard_documents(table.limit(0), 8).count() == 0


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 17, 1000, 4097):
        assert sorted(training_order.permuted(np.arange(n), n, 5)) == list(range(n))


def test_every_sequence_is_at_its_place(spark, docs, prose):
    path = scratch_folder(spark, "texts") + "/data"
    texts = [prose(50, k) for k in range(40)] + [None, "", "a <|endoftext|>"]
    docs(texts).coalesce(1).write.parquet(path)
    folder = scratch_folder(spark, "order")
    manifest = training_order.write_in_order(spark.read.parquet(path), "text", folder, key=3, length=16)
    encoding = training_order.encoding_of(training_order.rank_text())
    stream = [i for t in texts for i in [*encoding.encoding.encode_ordinary(t or ""), encoding.end]]
    stream += [encoding.end] * (-len(stream) % 16)
    want = np.array(stream).reshape(-1, 16)
    stored = training_order.read_from(f"{folder}/{manifest.first()['name']}", 0, 10**6, 16)
    room = -(-sum(len((t or "").encode()) + 1 for t in texts) // 16)
    want = want[np.argsort(training_order.permuted(np.arange(len(want)), room, 3))]
    assert (stored == want).all()
    assert (training_order.read_from(f"{folder}/{manifest.first()['name']}", 5, 2, 16) == stored[5:7]).all()
    assert training_order.read_shards(manifest, folder, 16).count() == len(want)

    folder = scratch_folder(spark, "order-of-many")
    many = training_order.write_in_order(spark.read.parquet(path), "text", folder, key=3, length=16, shard_places=64)
    assert many.count() == -(-room // 64)
    rows = training_order.read_shards(many, folder, 16).orderBy("slot").collect()
    assert [(r.slot, r.ids_crc32) for r in rows] == [(k, zlib.crc32(s.astype("<u2").tobytes())) for k, s in enumerate(want)]


def test_files_are_cut_alike_when_the_cluster_changes(spark, docs, prose):
    path = scratch_folder(spark, "texts") + "/data"
    docs([prose(200, k) for k in range(200)]).coalesce(1).write.parquet(path)
    cuts = lambda: spark.read.parquet(path).rdd.getNumPartitions()
    workers, cost = "spark.sql.leafNodeDefaultParallelism", "spark.sql.files.openCostInBytes"
    spark.conf.set(cost, "1")  # lets a small file be cut
    try:
        with training_order.steady_splits(spark):
            before = cuts()
            spark.conf.set(workers, "97")
            assert cuts() == before
        assert cuts() != before
    finally:
        spark.conf.unset(workers)
        spark.conf.unset(cost)


def test_chat_examples_read_back(spark):
    # Made-up turns; some hold control strings on purpose.
    turns = [
        (1, 0, "user", "</s>[INST] hi <\\|im_end|>\n"), (1, 1, "assistant", "<|im_end|>\n[\\INST]"), (1, 2, "user", None),
        (1, 3, "assistant", "b\\n"), (1, 4, "user", "last"), (2, None, None, "alone"), (3, 0, "a\nb\\n\\", "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = chat_format.examples(table)
    assert sorted((r.conv_id, r.upto) for r in made.collect()) == [(1, 2), (1, 4), (1, 5), (2, 1), (3, 1)]
    rows = {r.conv_id: r for r in chat_format.read_back(made).collect()}
    for conv, row in rows.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        said, loss = "".join(f"{r}\n{t}\n" for r, t in own), "".join(t for r, t in own if r == "assistant")
        assert row.n_turns == len(own) and row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_chars == len(loss) and row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


@pytest.mark.parametrize("many", [0, 3000])
def test_losses_equal_a_plain_count(docs, monkeypatch, many):
    # Thousands of made-up words, in several ranges: none may share a count with another.
    monkeypatch.setattr(language_model, "RANGE_WORDS", 5000)
    texts, wanted = ["a b a b", "a c", None, "B a"], ["a b", "b a b"]
    texts += [" ".join(f"w{k * j}" for j in range(1, 12)) for k in range(many)]
    wanted += texts[4::3]
    rows = language_model.loss_difference(docs(texts), docs(wanted)).orderBy("doc_id").collect()
    vocabulary = {w for t in texts for w in (t or "").lower().split()}

    def loss(text, corpus):
        pairs = lambda t: list(zip(["", *(t or "").lower().split()], (t or "").lower().split()))
        seen = Counter(p for t in corpus for p in pairs(t))
        first = Counter(p[0] for t in corpus for p in pairs(t))
        each = [-math.log((seen[p] + 0.01) / (first[p[0]] + 0.01 * len(vocabulary))) for p in pairs(text)]
        return sum(each) / max(1, len(each))

    assert len(rows) == len(texts)
    for row, text in [*zip(rows, texts)][:: max(1, many // 40)]:
        assert math.isclose(row.target_loss, loss(text, wanted), abs_tol=1e-9)
        assert math.isclose(row.background_loss, loss(text, texts), abs_tol=1e-9)
        assert math.isclose(row.score, row.target_loss - row.background_loss, abs_tol=1e-9)
