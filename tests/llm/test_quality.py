"""Quality rules against brute force, and the classifier on held-out documents."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridsentry.llm import quality_classifier, quality_rules

WORD = re.compile("[^\x20\x09-\x0d]+")


def measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_brute_force(docs, prose):
    texts = [None, "", "a b c d a b c d a b c d", "x\n\n x\nx\nx \n", "# $ & | <>*", "é\xa0é \x0b b", prose(400, 1), prose(60, 2) * 3]
    rows = quality_rules.judge(docs(texts), F.struct("doc_id")).orderBy("record.doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows] == [measures(t) for t in texts]
    assert [r.base_failed for r in rows] == [True, True, True, True, True, True, False, True]


def test_text_unlike_its_language_goes(docs, prose):
    # Deliberately spoilt text: every word of the last document gets a sign.
    table = docs([prose(300, k) for k in range(30)] + [prose(300, 99).replace(" ", "$$$ ")])
    kept = quality_rules.keep_good(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    assert quality_rules.keep_good(table.limit(0)).count() == 0


def test_classifier_tells_unseen_bad_texts(spark, docs, prose):
    # Deliberately spoilt text: every third document repeats one word.
    bad = lambda k: k % 3 == 0
    table = docs([("spam " * 60 if bad(k) else prose(80, k)) for k in range(300)] + [None, ""])
    labels = spark.createDataFrame([(k, 0 if bad(k) else 1, None) for k in range(300)] + [(7777, None, 1)], "doc_id long, quality int, toxic int")
    rows = quality_classifier.score_documents(table, labels).collect()
    assert len(rows) == 302 and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 300]
    assert len(unseen) > 30 and all(r.predicted == (0 if bad(r.doc_id) else 1) for r in unseen)
    assert {r.doc_id for r in quality_classifier.keep_good(table, labels).collect()} >= {k for k in range(300) if not bad(k)}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_without_labels_every_text_scores_the_same(spark, docs, rows):
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    assert [r.score for r in quality_classifier.score_documents(docs(["a", "b"]), labels).collect()] == [0.5, 0.5]
