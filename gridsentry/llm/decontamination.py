"""Documents that contain benchmark items, also with other numbers, names or units.

Texts become lower-case tokens in which numbers, units after a number and
capitalised words inside a sentence are typed placeholders. Windows of these
template tokens are joined with the benchmark's. Where an item and a document
agree, every placeholder's value in the item should stand for one value in the
document; windows that contradict most others don't count. So a
re-parameterised question counts like a verbatim one. Names are also compared
as plain words, so that a copy in other case is found. Items without a window
of mostly plain words are looked for word by word.

Documents are first searched for each item's rarest windows only, as many as a
document that contains the item can't all lack. Only the documents found are
then compared window by window.

All work is done by Spark's built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsentry.llm.storage import read_table, stored

WINDOW = 5
# Windows with fewer plain words say too little on their own.
PLAIN_WORDS = 3
# Share of an item's windows, and of those with enough plain words, that a document must hold.
LEAST_SHARE = 0.8
ITEMS_PER_FILE = 10_000  # whose windows are stored together
KEY_PARTS = 1 << 22  # into which documents fall by their key

UNITS = [
    "mm", "cm", "m", "km", "inch", "inches", "feet", "miles", "g", "kg", "mg", "tons", "pounds", "l", "ml", "litres",
    "gallons", "s", "ms", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent", "dollars",
    "euros", "cents", "w", "kw", "mw", "kwh", "mwh", "v", "kv", "hz", "degrees",
]

# Forms in which windows are compared: with placeholders for names, with names as words, or without any placeholder.
NAMED, FOLDED, LITERAL = 0, 1, 2

NAME = "@"  # stands before a capitalised word that doesn't begin a sentence
# The two lowest bits of a token's code say whether it is a name, and a number or unit.
IS_NAME, IS_AMOUNT, HASH_BITS = 1, 2, ~3


def tokens(text_col: str) -> Column:
    """Lower-case runs of letters and digits; names carry a mark."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    marked = F.regexp_replace(F.replace(text, F.lit(NAME), F.lit(" ")), r"(?<=[\p{L}\p{N},;] )(?=\p{Lu})", NAME)
    return F.array_remove(F.split(F.lower(marked), rf"[^\p{{L}}\p{{N}}{NAME}]+"), "")


def code(token: Column, at: Column) -> Column:
    """A number for a token of the column ``tokens``: the hash of its word or placeholder, and its kind."""
    number = lambda word: F.substring(word, 1, 1).between("0", "9")
    name = F.startswith(token, F.lit(NAME))
    word = F.when(name, F.substring(token, 2, 1 << 30)).otherwise(token)
    unit = F.coalesce(number(F.get("tokens", at - 1)), F.lit(False)) & word.isin(UNITS)
    amount = lambda kind: F.xxhash64(F.lit(kind)).bitwiseAND(F.lit(HASH_BITS)).bitwiseOR(F.lit(IS_AMOUNT))
    folded = F.when(number(token), amount("#")).when(unit, amount("~")).otherwise(F.xxhash64(word).bitwiseAND(F.lit(HASH_BITS)))
    return F.when(name, folded.bitwiseOR(F.lit(IS_NAME))).otherwise(folded)


def coded_windows(texts: DataFrame) -> DataFrame:
    """``tokens`` of ``text``, their ``codes`` and ``at``, a row per window, with the other columns of ``texts``."""
    others = [c for c in texts.columns if c != "text"]
    rows = texts.select(*others, tokens("text").alias("tokens")).where(F.size("tokens") >= WINDOW)
    rows = rows.select(*others, "tokens", F.transform("tokens", code).alias("codes"))
    return rows.select(*others, "tokens", "codes", F.explode(F.sequence(F.lit(0), F.size("tokens") - WINDOW)).alias("at"))


def code_at(k: int) -> Column:
    return F.get("codes", F.col("at") + k)


def has(k: int, kinds: int) -> Column:
    return code_at(k).bitwiseAND(F.lit(kinds)) != 0


def template(form: int) -> Column:
    """A window's hash."""
    word = lambda k: code_at(k).bitwiseAND(F.lit(HASH_BITS))
    return F.xxhash64(*[F.when(has(k, IS_NAME), F.lit(0)).otherwise(word(k)) if form == NAMED else word(k) for k in range(WINDOW)])


def slots(form: int) -> Column:
    """The values of a window's placeholders, and nulls for its plain words."""
    kinds = IS_NAME | IS_AMOUNT if form == NAMED else IS_AMOUNT
    return F.array(*[F.when(has(k, kinds), F.ltrim(F.get("tokens", F.col("at") + k), F.lit(NAME))) for k in range(WINDOW)])


def item_windows(items: DataFrame) -> DataFrame:
    """``item``, ``form``, ``item_at``, ``window``, ``item_slots`` and ``plain`` (has enough plain words) of every window.

    Forms in which an item has no plain window are left out.
    """
    forms = [F.struct(F.lit(f).alias("form"), template(f).alias("window"), slots(f).alias("item_slots")) for f in (NAMED, FOLDED)]
    windows = coded_windows(items).select("item", F.col("at").alias("item_at"), F.explode(F.array(*forms)).alias("w"))
    plain = F.size(F.array_compact("item_slots")) <= WINDOW - PLAIN_WORDS
    windows = windows.select("item", "item_at", "w.*").withColumn("plain", plain)
    return windows.withColumn("any", F.max("plain").over(Window.partitionBy("item", "form"))).where("any").drop("any")


def rarest_windows(items: DataFrame) -> DataFrame:
    """``item`` and ``window`` of plain windows of which a document with the item has at least one."""
    form = Window.partitionBy("item", "form")
    counted = items.where("plain").withColumn("items", F.count("*").over(Window.partitionBy("window")))
    ranked = counted.withColumns({"n": F.count("*").over(form), "rank": F.row_number().over(form.orderBy("items", "window", "item_at"))})
    return ranked.where(F.col("rank") <= F.col("n") - F.ceil(LEAST_SHARE * F.col("n")) + 1).select("item", "window").distinct()


def matching_windows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Windows of ``docs``, with their values in both forms, joined with the ``keys`` that have the same hash."""
    # Without names both forms are the same.
    any_name = reduce(Column.__or__, [has(k, IS_NAME) for k in range(WINDOW)])
    hashes = F.when(any_name, F.array(template(NAMED), template(FOLDED))).otherwise(F.array(template(FOLDED)))
    # The planner sends the benchmark's windows to every task if they are small, and shuffles both sides if not.
    values = {"named_slots": slots(NAMED), "folded_slots": slots(FOLDED), "window": F.explode(hashes)}
    return coded_windows(docs).withColumns(values).drop("tokens", "codes").join(keys, "window")


def literal_windows(texts: DataFrame, id_col: str, length: int) -> DataFrame:
    """``id_col``, ``at`` and ``window`` of every ``length`` tokens as they stand, in lower case."""
    rows = texts.select(id_col, tokens("text").alias("tokens")).where(F.size("tokens") >= length)
    rows = rows.select(id_col, "tokens", F.explode(F.sequence(F.lit(0), F.size("tokens") - length)).alias("at"))
    words = [F.ltrim(F.get("tokens", F.col("at") + k), F.lit(NAME)) for k in range(length)]
    return rows.select(id_col, "at", F.xxhash64(F.lit(length), *words).alias("window"))


def agreeing(windows: str) -> Column:
    """``item_at`` and ``plain`` of the windows that are verbatim or agree with most others on what each value of the item became."""
    pairs = lambda w: F.filter(F.arrays_zip(w["item_slots"], w["slots"]), lambda p: p["item_slots"].isNotNull())
    changed = F.exists(windows, lambda w: w["item_slots"] != w["slots"])
    every = F.flatten(F.transform(windows, pairs))
    times = F.transform(F.array_distinct(every), lambda p: F.struct(F.size(F.filter(every, lambda q: q == p)).alias("n"), p.alias("pair")))
    rival = lambda t, u: (u["pair"]["item_slots"] == t["pair"]["item_slots"]) & (u > t)
    usual = F.transform(F.filter(times, lambda t: ~F.exists(times, lambda u: rival(t, u))), lambda t: t["pair"])
    fits = lambda w: (w["item_slots"] == w["slots"]) | (F.size(F.array_except(pairs(w), usual)) == 0)
    kept = F.when(changed, F.filter(windows, fits)).otherwise(F.col(windows))
    return F.transform(kept, lambda w: F.struct(w["item_at"], w["plain"]))


def row_key(id_col: str, text_col: str) -> Column:
    """A key that rows share if they are equal in id and text; either may be null."""
    return F.xxhash64(F.col(id_col).isNull(), F.col(id_col), F.col(text_col))


def found_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc``, ``item``, ``share`` and ``at`` for ``docs`` (``doc``, ``text``) that contain ``items`` (``item``, ``text``)."""
    # In few files, so that the planner sees how small the windows are.
    windows = stored(item_windows(items).repartition(items.count() // ITEMS_PER_FILE + 1), "benchmark-windows")
    pairs = stored(matching_windows(docs, rarest_windows(windows)).select("doc", "item").distinct(), "possible-leaks")
    # Each document takes its possible items along. Common windows match far more items, and those matches are never shuffled.
    # The possible leaks grow with the documents, so both are shuffled. Before that, the parts that leaks fall into,
    # of which there are never more than KEY_PARTS, leave out almost all other texts.
    part = F.pmod(F.xxhash64("doc"), F.lit(KEY_PARTS))
    parts = F.broadcast(pairs.select(part.alias("part")).distinct())
    likely = docs.join(parts, part == F.col("part"), "left_semi")
    searched = likely.join(pairs.groupBy("doc").agg(F.collect_set("item").alias("possible")).hint("merge"), "doc")
    matches = matching_windows(searched, windows).where(F.array_contains("possible", F.col("item"))).drop("possible")
    matches = matches.withColumn("slots", F.when(F.col("form") == NAMED, F.col("named_slots")).otherwise(F.col("folded_slots"))).drop("named_slots", "folded_slots")

    no_slots = F.array().cast("array<string>")
    bare = items.join(windows.select("item").distinct(), "item", "left_anti").withColumn("length", F.least(F.size(tokens("text")), F.lit(WINDOW)))
    for (length,) in bare.where("length > 0").select("length").distinct().collect():  # WINDOW values at most
        exact = literal_windows(bare.where(F.col("length") == length), "item", length).withColumnRenamed("at", "item_at")
        exact = stored(exact.withColumns({"form": F.lit(LITERAL), "item_slots": no_slots, "plain": F.lit(True)}), "literal-windows")
        same = literal_windows(docs, "doc", length).join(exact, "window").withColumn("slots", no_slots)
        windows, matches = windows.unionByName(exact), matches.unionByName(same)
    sizes = windows.groupBy("item", "form").agg(F.count("*").alias("size"), F.count_if("plain").alias("plain_size"))

    # A place where a document follows an item has one shift, so it holds each of the item's windows once at most.
    place = matches.groupBy("doc", "item", "form", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.struct("item_at", "item_slots", "slots", "plain")).alias("windows"), F.min("at").alias("at")
    )
    consistent = place.select("doc", "item", "form", "at", agreeing("windows").alias("found"))
    held = consistent.groupBy("doc", "item", "form").agg(
        F.array_distinct(F.flatten(F.collect_set("found"))).alias("found"), F.min("at").alias("at")
    )
    n, plain = F.size("found"), F.size(F.filter("found", lambda w: w["plain"]))
    enough = (n >= LEAST_SHARE * F.col("size")) & (plain >= LEAST_SHARE * F.col("plain_size"))
    share = F.struct((n / F.col("size")).alias("share"), (-F.col("at")).alias("before"))
    best = held.join(sizes, ["item", "form"]).where(enough).groupBy("doc", "item").agg(F.max(share).alias("best"))
    return best.select("doc", "item", "best.share", (-F.col("best.before")).alias("at"))


def contaminated(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``item_id``, ``share`` of the item's windows found, and ``at`` (first matching token).

    One row per document and item it contains. An item of fewer than five tokens
    must stand there whole. Texts without tokens match nothing. Repeated rows
    count once. Rows without an id are searched like others and give null ids;
    different texts under one id are compared one by one, and the best match counts.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), row_key(item_id, text_col).alias("item"), F.col(text_col).alias("text"))
    items = items.dropDuplicates(["item"])
    named = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text_col).alias("doc"), F.col(text_col).alias("text"))
    found = stored(found_items(named.select("doc", "text"), items.select("item", "text")), "leaks")
    ids = named.select("doc", "doc_id").join(found.select("doc").distinct(), "doc", "left_semi").distinct()
    best = found.join(ids, "doc").join(items.select("item", "item_id"), "item").groupBy("doc_id", "item_id")
    best = best.agg(F.max(F.struct("share", (-F.col("at")).alias("before"))).alias("best"))
    return best.select(F.col("doc_id").alias(doc_id), F.col("item_id").alias(item_id), "best.share", (-F.col("best.before")).alias("at"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, unchanged."""
    key = row_key("doc_id", "text")
    items = benchmark.select(F.xxhash64("text").alias("item"), "text").dropDuplicates(["item"])
    found = found_items(docs.select(key.alias("doc"), "text"), items)
    leaks = stored(found.select("doc").distinct(), "contaminated")
    return docs.join(leaks, key == leaks["doc"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
