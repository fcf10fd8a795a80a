"""Chat transcripts from event logs, rendered with a loss mask.

A log row is an event of one conversation, ordered by ``seq``:

- ``start`` begins a message of ``role`` with ``text``;
- ``delta`` appends ``text`` to it, as a streaming model sends it;
- ``edit`` replaces its text by ``text``;
- ``regenerate`` empties it, and further deltas fill it again.

Edits, regenerations and deltas concern the latest message, or the one whose
number (from 0) ``target`` gives.

The rendered form marks turns with control strings and escapes them inside
roles and texts, so the messages can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, ROLE_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    r"""Put ``\`` before every ``\`` and between ``<`` and ``|``: no control string is left."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: conv_id, message (number from 0), role, text.

    ``events`` has conv_id, seq, kind, target, role and text; other columns are
    ignored.  NULL role and text count as empty.  Events of equal ``seq`` are
    taken in the order of kind (starts last), role and text.  An event before
    any start makes a message with an empty role; unknown kinds act as deltas.
    """
    log = events.select(
        "conv_id", "seq", F.coalesce("kind", F.lit("delta")).alias("kind"), F.col("target").cast("long").alias("target"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("seq", "kind", "role", "text")
    started = F.count(F.when(F.col("kind") == "start", 1)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    log = log.select(
        "*", F.row_number().over(in_order).alias("n"), F.coalesce("target", F.greatest(started - 1, F.lit(0))).alias("message")
    )
    resets = F.max(F.when(F.col("kind").isin("start", "edit", "regenerate"), F.col("n")))
    parts = F.array_sort(F.collect_list(F.struct("n", "text")))
    folded = log.groupBy("conv_id", "message").agg(
        F.coalesce(F.min_by("role", F.when(F.col("kind") == "start", F.col("n"))), F.lit("")).alias("role"),
        F.coalesce(resets, F.lit(0)).alias("reset"),
        parts.alias("parts"),
    )
    live = F.transform(F.filter("parts", lambda p: p["n"] >= F.col("reset")), lambda p: p["text"])
    return folded.select("conv_id", "message", "role", F.array_join(live, "").alias("text"))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_mask.

    ``loss_mask`` has the spans (start, end; code points of ``formatted``) of
    the texts of role ``learn``, without control strings.  A conversation is
    one training example, so its row holds all of it.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(ROLE_END))
    body = escape(F.col("text"))
    piece = F.concat(head, body, F.lit(END))
    lengths = messages.select("conv_id", "message", piece.alias("piece"), F.length(head).alias("head"), F.length(body).alias("body"),
                              (F.col("role") == learn).alias("learn"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    placed = lengths.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.col("head"))
    span = F.struct(F.col("at").cast("int").alias("start"), (F.col("at") + F.col("body")).cast("int").alias("end"))
    turns = F.array_sort(F.collect_list(F.struct("message", "piece")))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(turns, lambda t: t["piece"]), "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("learn"), span))).alias("loss_mask"),
    )


def parse(formatted: Column) -> Column:
    """The messages of a rendered conversation, read back: array of (role, text)."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    marked = F.transform(turns, lambda t: F.split(F.substring(t, F.lit(len(START) + 1), F.length(t)), r"<\|im_sep\|>"))
    return F.transform(marked, lambda m: F.struct(unescape(m[0]).alias("role"), unescape(m[1]).alias("text")))


def transcript_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as whole messages and sum up what the output says.

    ``rows``: conv_id, turn, role, text; every row is one message, repeated rows
    too.  All figures are read back from the formatted text and its loss mask.
    """
    events = rows.select("conv_id", F.col("turn").alias("seq"), F.lit("start").alias("kind"), F.lit(None).alias("target"), "role", "text")
    out = render(fold_events(events)).withColumn("turns", parse(F.col("formatted")))
    learnt = F.array_join(
        F.transform("loss_mask", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), ""
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.withColumn("learnt", learnt).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
