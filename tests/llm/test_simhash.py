"""Fingerprints and groups against brute force."""

import numpy as np
import xxhash

from gridsentry.llm import simhash
from gridsentry.llm.components import components


def brute_groups(marks, bits):
    group = list(range(len(marks)))
    for i, a in enumerate(marks):
        for j in range(i):
            if bin(a ^ marks[j]).count("1") <= bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprint_counts_every_shingle():
    words = ["a", "b", "c", "a", "b", "c", "d"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(5)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.fingerprint(b"A b\tc\n a B c\x0b d", 3) % 2**64 == want
    assert simhash.fingerprint(b" \n", 3) == 0


def test_links_connect_dense_and_sparse_points():
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 2**63, 300, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (300, 6), dtype=np.uint64)
    points = np.unique(np.concatenate([centres, *(centres ^ f for f in flips.T), centres[:1] ^ flips[:, 0] ^ flips[:, 1]]))
    group = {int(p): int(p) for p in points}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in simhash.linked(points, 2):
        for x, y in zip(a.tolist(), b.tolist()):
            assert bin(x ^ y).count("1") <= 64
            group[top(x)] = top(y)
    found = [top(int(p)) for p in points]
    want = brute_groups([int(p) for p in points], 2)
    assert len(set(zip(found, want))) == len(set(found)) == len(set(want))


def test_groups_equal_brute_force(docs, prose):
    base = prose(300, 1)
    texts = [base, base + " end", base.upper(), prose(200, 2), None, "", " ", "one two"] + [prose(80, k) for k in range(3, 30)]
    rows = simhash.near_duplicate_groups(docs(texts), "doc_id", "text").orderBy("doc_id").collect()
    assert [r.component for r in rows] == brute_groups([r.fingerprint % 2**64 for r in rows], 2)
    assert rows[2].component == 0 and rows[6].component == 4


def test_one_row_of_each_group_stays(docs, prose):
    table = docs([prose(90, 1), prose(90, 1), prose(90, 2)])
    kept = simhash.keep_one_of_each(table.unionByName(table))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert simhash.keep_one_of_each(table.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    chain = spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    assert {(r.node, r.root) for r in components(chain).collect()} == {(k, 0) for k in range(41)}
