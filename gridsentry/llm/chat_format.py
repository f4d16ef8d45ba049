"""Chat training examples: one per assistant turn, with all turns before it as context.

A turn reads ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.
Control strings inside texts get a backslash after their first character, which
reading takes away again. Only the last reply of an example is trained on.

All work is done by Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# What is left of a control string after its first character.
CONTROL_REST = r"(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_REST, "$1$2$3")


def examples(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``upto`` (turns in the example), ``text``, ``loss_start`` and ``loss_end``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read. Rows are put in order of ``turn``, then role and text; a null
    turn comes first, and null roles and texts are empty. The loss span counts
    characters from 0. A conversation that doesn't end with a reply gets one
    more example, without a loss span, so that no turn is lost. The context is
    repeated for every reply, so the output grows with the square of a
    conversation's length.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    role = F.replace(F.replace(blank("role"), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    turn = F.struct("turn", escape(role).alias("role"), escape(blank("text")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.withColumn("blocks", F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END))))
    reply = lambda k: F.get("turns", k - 1)["role"] == "assistant"
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda k: reply(k) | (k == F.size("turns")))
    each = whole.select("conv_id", "turns", "blocks", F.explode(ends).alias("upto"))
    each = each.withColumn("text", F.array_join(F.slice("blocks", F.lit(1), F.col("upto")), ""))
    loss_end = F.char_length("text") - len(END)
    length = F.when(reply(F.col("upto")), F.char_length(F.get("turns", F.col("upto") - 1)["text"])).otherwise(0)
    return each.select("conv_id", "upto", "text", (loss_end - length).alias("loss_start"), loss_end.alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of an example as role, line break, text, line break."""
    blocks = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda b: b != "")
    role = lambda b: F.substring_index(F.substr(b, F.lit(len(START) + 1)), "\n", 1)
    said = lambda b: F.substr(b, F.char_length(role(b)) + len(START) + 2)
    plain = lambda r: F.regexp_replace(F.regexp_replace(unescape(r), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
    return F.transform(blocks, lambda b: F.concat(plain(role(b)), F.lit("\n"), unescape(said(b)), F.lit("\n")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests per conversation of what its examples hold: all turns, and all text trained on."""
    loss = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    per = formatted.groupBy("conv_id").agg(
        read_turns(F.max_by("text", "upto")).alias("turns"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("upto", loss.alias("loss")))), lambda e: e["loss"]), "").alias("loss"),
        F.sum(F.char_length("text")).cast("long").alias("formatted_chars"),
    )
    return per.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
