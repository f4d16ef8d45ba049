"""Benchmark items are found verbatim and with other values in their slots."""

import random
import re

from gridsentry.llm import decontamination

ITEM = "If little Anna drives over there in 2 hours then how fast does Anna drive the 120 km home from the lake"


def leaks(spark, docs, texts, items):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs(texts), benchmark).collect()}


def test_verbatim_and_renamed_items(spark, docs, prose):
    texts = [
        prose(50, 1) + " " + ITEM + " " + prose(50, 2),
        ITEM.upper(),
        ITEM.replace("Anna", "Berta").replace("120", "90").replace("km", "miles"),
        ITEM.replace("Anna", "Berta", 1),  # verbatim but for one name
        prose(80, 3),
        None,
        "",
        "if then",
        ITEM.lower(),
    ]
    assert leaks(spark, docs, texts, [ITEM, None, "short"]) == {(0, 0), (1, 0), (2, 0), (3, 0), (8, 0)}


def test_repeated_rows_and_items_count_once(spark, docs, prose):
    item = prose(30, 1)
    table = docs([item + " " + item, prose(30, 2)])
    benchmark = spark.createDataFrame([(1, item), (1, item)], "item_id long, text string")
    found = decontamination.contaminated(table.unionByName(table), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.share) for r in found] == [(0, 1, 1.0)]
    kept = decontamination.without_benchmark(table, benchmark)
    assert [r.doc_id for r in kept.collect()] == [1] and set(kept.columns) == set(table.columns)
    assert decontamination.contaminated(table, benchmark.limit(0)).count() == 0


def test_single_contradictions_leave_the_rest_of_the_item(spark, docs):
    item = "on the table lie 3 apples and 5 pears that were picked in the old garden behind the house"
    texts = [
        item.replace("3", "4").replace("5", "4"),  # two values become one
        ITEM.replace("Anna", "Berta", 1).replace("120", "90"),  # one name of two, and another number
        "on the table lie 3 apples",
    ]
    assert leaks(spark, docs, texts, [item, ITEM]) == {(0, 0), (1, 1)}


def test_short_items_and_items_of_numbers_are_found_verbatim(spark, docs):
    items = ["What is 12 + 30?", "7 12 19 31 50 81 131", "Who Wrote The Old Song Of The Lake?"]
    texts = ["They asked: what is 12 + 30? Nobody knew.", "Go on: 7 12 19 31 50 81 131 and so on", "WHAT IS 12 + 30", "what is 12 + 31?", items[2], "7 12 19 31"]
    assert leaks(spark, docs, texts, items) == {(0, 0), (1, 1), (2, 0), (4, 2)}


def test_items_of_many_numbers_are_compared_by_all_their_windows(spark, docs):
    item = "What is the sum of 12, 15, 18, 21, 24, 27, 30 and 33?"
    other = "what is the sum of 2, 5, 8, 1, 4, 7, 3 and 6?"
    table = " ".join(str(n) for n in range(300))
    assert leaks(spark, docs, ["what is the sum of 4, 5?", item, other, table], [item]) == {(1, 0), (2, 0)}


def test_rows_without_ids_are_searched(spark, docs, prose):
    item = prose(30, 1)
    table = docs([item, prose(30, 2), None]).selectExpr("if(doc_id = 1, 1, null) as doc_id", "text", "lang", "source", "n_chars", "score")
    benchmark = spark.createDataFrame([(None, item)], "item_id long, text string")
    assert [tuple(r)[:3] for r in decontamination.contaminated(table, benchmark).collect()] == [(None, None, 1.0)]
    assert {r.text for r in decontamination.without_benchmark(table, benchmark).collect()} == {prose(30, 2), None}


def expected(texts, items):
    """Every text compared with every item, window by window; for texts without names and units."""

    def windows(text):
        words = ["#" if w[0].isdigit() else w for w in re.findall(r"[a-z0-9]+", text)]
        return [tuple(words[k : k + 5]) for k in range(len(words) - 4)]

    found = set()
    for i, item in enumerate(items):
        whole = windows(item)
        plain = [w for w in whole if w.count("#") <= 2]
        for d, text in enumerate(texts):
            held = set(windows(text))
            if all(sum(w in held for w in part) >= 0.8 * len(part) for part in (whole, plain)):
                found.add((d, i))
    return found


def test_agrees_with_comparing_every_text_with_every_item(spark, docs):
    draw = random.Random(5)
    words = ["".join(draw.choices(["ta", "re", "mi", "os"], k=3)) + "x" for _ in range(60)]
    word = lambda: str(draw.randrange(10, 99)) if draw.random() < 0.2 else draw.choice(words)
    items = [" ".join(word() for _ in range(draw.randrange(12, 60))) for _ in range(30)]
    texts = []
    for k in range(200):
        copy = items[k % 30].split()
        for _ in range(draw.randrange(5)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts.append(" ".join([*(word() for _ in range(20)), *copy, *(word() for _ in range(20))]))
    want = expected(texts, items)
    assert 50 < len(want) < 190
    assert leaks(spark, docs, texts, items) == want


def test_matches_leave_the_tokens_behind(spark, docs):
    """A document's tokens stand in the row of each of its windows, so moving them would cost the square of its length."""
    texts = docs([ITEM]).select("text", "doc_id")
    items = decontamination.item_windows(texts.withColumnRenamed("doc_id", "item"))
    matches = decontamination.matching_windows(texts.withColumnRenamed("doc_id", "doc"), items)
    assert not {"tokens", "codes"} & set(matches.columns)
    assert matches.where("at = item_at").select("at").distinct().count() == len(ITEM.split()) - 4


def test_only_texts_that_may_leak_are_shuffled(spark, docs):
    """The list of possible leaks grows with the documents, so it is joined by a shuffle, but without the other texts."""
    texts = docs([ITEM]).select(decontamination.F.col("doc_id").alias("doc"), "text")
    found = decontamination.found_items(texts, texts.withColumnRenamed("doc", "item"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [doc" in plan and "LeftSemi, BuildRight" in plan
