"""Rule-based quality filter: repetition and distance from a language's usual text.

Words are runs of characters other than ASCII white space. A text fails at
once if it is very short or repeats itself. Any other text is compared with
all texts of its language: its shares of character classes and of common words
must lie within a Jensen-Shannon distance of the language's own shares. Short
texts vary by chance, so each comparison asks for a minimum length.

All work is done by Spark's built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.llm.storage import read_table, stored

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5

# The most common words of each language; texts in other languages use all of them.
COMMON_WORDS = {
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit", "ist", "ein", "auf", "nicht"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "with"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "del", "se", "las", "por", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}
ALL_COMMON = sorted({w for words in COMMON_WORDS.values() for w in words})

# Character classes counted beside white space; all other characters form the last class.
CLASSES = {"n_upper": "[A-Z\u00c0-\u00d6\u00d8-\u00de]", "n_digits": "[0-9]", "n_stops": "[.,;:!?'\"()-]", "n_symbols": "[#*$%&|<>]"}

# A text of n words may lie this far from its language: a floor plus a spread over the root of n.
CLASS_FLOOR, CLASS_SPREAD = 0.12, 1.2
COMMON_FLOOR, COMMON_SPREAD = 0.10, 1.5
# Shorter texts are not compared at all.
LEAST_WORDS = 50


def measure(docs: DataFrame, record: Column, text_col: str, lang_col: str) -> DataFrame:
    """``record`` with the measures of each text, in one pass without a shuffle.

    A null text counts as empty; a null or unlisted language as "other".
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lang = F.when(F.col(lang_col).isin(list(COMMON_WORDS)), F.col(lang_col)).otherwise("other")
    words = F.filter(F.split(F.col("text"), SPACE), lambda w: w != "")
    rows = docs.select(record.alias("record"), text.alias("text"), lang.alias("lang")).withColumn("words", words)

    # 5-word windows as hashes of the hashes of their words.
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    first = F.slice("hashes", 1, F.greatest(F.lit(0), F.size("hashes") - WINDOW + 1))
    window = F.transform(first, lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW)]))
    rows = rows.withColumn("windows", window)

    # Only texts with some repeated window sort theirs to find where they are.
    ordered = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
    )
    rows = rows.withColumn("ordered", ordered)
    same = lambda e, k: F.coalesce(F.get("ordered", k)["hash"] == e["hash"], F.lit(False))
    twice = F.filter("ordered", lambda e, k: same(e, k - 1) | same(e, k + 1))
    rows = rows.withColumn("starts", F.sort_array(F.transform(twice, lambda e: e["at"])))
    reach = F.transform("starts", lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1) - s, F.lit(WINDOW))))
    covered = F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    lines = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    common = F.array_join(F.filter("words", lambda w: w.isin(ALL_COMMON)), "  ")
    rows = rows.withColumn("lines", lines).withColumn("common", F.concat(F.lit(" "), common, F.lit(" ")))
    listed = F.create_map(*[F.lit(x) for k, v in COMMON_WORDS.items() for x in (k, F.array(*map(F.lit, v)))])
    looked_for = F.coalesce(F.element_at(listed, F.col("lang")), F.array(*map(F.lit, ALL_COMMON)))
    # Each common word stands between two spaces of its own, so taking it out shows how often it was there.
    length_without = lambda c: F.octet_length(F.replace("common", F.concat(F.lit(" "), c, F.lit(" ")), F.lit("")))
    found = F.transform(looked_for, lambda c: F.floor((F.octet_length("common") - length_without(c)) / (F.octet_length(c) + 2)))
    for name, pattern in CLASSES.items():
        rows = rows.withColumn(name, F.regexp_count("text", F.lit(pattern)).cast("long"))
    return rows.select(
        "record",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length("text").cast("long").alias("n_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).alias("n_repeat_words"),
        F.array(*CLASSES).alias("class_counts"),
        found.alias("common_counts"),
    )


def with_rest(counts: str, total: Column) -> Column:
    """Counts with one more for what none of them covers."""
    return F.concat(F.col(counts), F.array(total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)))


def language_references(measured: DataFrame) -> DataFrame:
    """Per language the summed histograms of all its texts: one row for each listed language and "other"."""
    sums = [
        measured.select("lang", F.posexplode(kind)).groupBy("lang", "pos").agg(F.sum("col").alias("n"))
        .groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("pos", "n"))), lambda e: e["n"]).alias(f"{kind}_usual"))
        for kind in ("classes", "common")
    ]
    return reduce(lambda a, b: a.join(b, "lang"), sums)


def js_distance(counts: str, usual: str) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms; null if either is empty."""
    share = lambda c: F.transform(c, lambda n: F.try_divide(n, F.aggregate(c, F.lit(0.0), lambda a, b: a + b)))
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(share(counts), share(usual), lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)))


def judge(docs: DataFrame, record: Column, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``record`` with its measures, both distances, ``base_failed`` and ``kept`` per row.

    Every row is judged by itself, so repeated rows and null ids get a row
    each. An empty text fails. An empty table gives no rows.
    """
    measured = measure(docs, record, text_col, lang_col)
    measured = stored(
        measured.withColumn("classes", F.concat(F.array(F.col("n_chars") - F.col("word_chars")), "class_counts"))
        .withColumn("classes", with_rest("classes", F.col("n_chars")))
        .withColumn("common", with_rest("common_counts", F.col("n_words")))
        .drop("class_counts", "common_counts"),
        "text-measures",
    )
    usual = F.broadcast(language_references(measured))  # at most one row per listed language and one more
    n = F.col("n_words")
    return (
        measured.join(usual, "lang", "left")
        .withColumn("class_distance", js_distance("classes", "classes_usual"))
        .withColumn("common_distance", js_distance("common", "common_usual"))
        .withColumn("base_failed", (n < 10) | (100 * F.col("n_repeat_words") > 20 * n))
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (
                (n < LEAST_WORDS)
                | (F.col("class_distance") <= CLASS_FLOOR + CLASS_SPREAD / F.sqrt(n))
                & (F.col("common_distance") <= COMMON_FLOOR + COMMON_SPREAD / F.sqrt(n))
            ),
        )
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, unchanged."""
    return judge(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns])).where("kept").select("record.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule measures and the verdict of every document."""
    judged = judge(read_table(spark, data_dir, "documents"), F.struct("doc_id"))
    return judged.select(
        "record.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "common_distance",
    )
