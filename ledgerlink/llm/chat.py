"""Formatting conversations for training, with typed content and a loss mask.

A turn is a list of content parts. Text parts are written out; an image, an
audio clip or a document becomes a placeholder in its place, and the turn
records what it refers to and how many tokens it will expand to.

The format of a turn is ``<|role|>`` + text + ``<|/|>``. Texts, roles and kinds
of content cannot forge a marker, not even piece by piece: bars inside them are
escaped, and so are slashes in roles and kinds, reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.tables import corpus_table

END = "<|/|>"
LEARNED_ROLE = "assistant"

PARTS = "array<struct<kind: string, text: string, ref: string, units: bigint>>"
# Tokens per unit: an image tile, a second of audio, a page of a document.
EXPANDED_TOKENS = {"image": 256, "audio": 25, "document": 768}


def escaped(text: Column) -> Column:
    """``text`` without bars; ``unescaped`` gives it back unchanged."""
    return F.replace(F.replace(text, F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))


def marker(name: Column) -> Column:
    """The marker of a role or a kind of content; none is ``END``."""
    return F.concat(F.lit("<|"), F.replace(escaped(name), F.lit("/"), F.lit("%2F")), F.lit("|>"))


def unescaped(text: Column) -> Column:
    for code, character in (("%7C", "|"), ("%2F", "/"), ("%25", "%")):
        text = F.replace(text, F.lit(code), F.lit(character))
    return text


def _visit(part: Column) -> Column:
    """A part as it stands in the formatted turn; unknown kinds are placeholders too."""
    return F.when(part["kind"] == "text", escaped(F.coalesce(part["text"], F.lit("")))).otherwise(marker(F.coalesce(part["kind"], F.lit("unknown"))))


def _attachment(part: Column) -> Column:
    rate = F.coalesce(F.create_map(*(F.lit(x) for kind in EXPANDED_TOKENS.items() for x in kind))[part["kind"]], F.lit(0))
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), (rate * F.coalesce(part["units"], F.lit(0))).cast("bigint").alias("tokens"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts).

    Gives conv_id, formatted, loss_spans (start and end in code points, of the
    text the model learns to write) and attachments in reading order. Turns
    with one number are ordered by role, then content; null numbers come
    first. A null role is an empty one, null parts are an empty text, and rows
    with a null conv_id form one conversation. Other columns are ignored.
    """
    body = F.array_join(F.transform("parts", _visit), "")
    written = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(body, F.lit("")).alias("body"),
        F.coalesce(F.transform(F.filter("parts", lambda p: ~p["kind"].eqNullSafe("text")), _attachment), F.array()).alias("attachments"),
    ).withColumn("head", marker(F.col("role")))
    whole = F.length("head") + F.length("body") + len(END)
    ordered = "PARTITION BY conv_id ORDER BY turn, role, body, attachments ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    placed = written.withColumn("chars", whole.cast("bigint")).withColumn("stop", F.expr(f"sum(chars) OVER ({ordered})") - len(END))
    entry = F.struct(
        "stop",
        F.concat("head", "body", F.lit(END)).alias("text"),
        F.when(F.col("role") == LEARNED_ROLE, F.struct((F.col("stop") - F.length("body")).alias("start"), F.col("stop").alias("end"))).alias("span"),
        "attachments",
    )
    gathered = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(entry)).alias("t"))
    return gathered.select(
        "conv_id",
        F.array_join("t.text", "").alias("formatted"),
        F.filter("t.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten("t.attachments").alias("attachments"),
    )


def text_parts(text: Column) -> Column:
    """A plain text as a list of parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("bigint").alias("units")))


def read_parts(body: Column) -> Column:
    """Kind and text of every part between a turn's markers; only a real placeholder has another kind than text."""

    def pieces(x: Column, i: Column) -> Column:
        kind, rest = F.substring_index(x, "|>", 1), F.substring(x, F.instr(x, "|>") + 2, F.length(x))
        text = F.struct(F.lit("text").alias("kind"), unescaped(F.when(i == 0, x).otherwise(rest)).alias("text"))
        return F.when(i == 0, F.array(text)).otherwise(F.array(F.struct(unescaped(kind).alias("kind"), F.lit(None).cast("string").alias("text")), text))

    return F.filter(F.flatten(F.transform(F.split(body, r"<\|"), pieces)), lambda p: ~p["text"].eqNullSafe(""))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted conversation, as they were given."""
    turns = F.split(formatted, r"<\|/\|>")
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            unescaped(F.substring(F.substring_index(t, "|>", 1), 3, 1 << 30)).alias("role"),
            unescaped(F.substring(t, F.instr(t, "|>") + 2, F.length(t))).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, as it was given."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from the formatted ``turns`` (conv_id, turn, role, text), per conversation."""
    made = formatted_conversations(turns.withColumn("parts", text_parts(F.col("text"))))
    back = made.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
