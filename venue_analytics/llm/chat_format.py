"""Rebuild conversations from event logs and render them as training text.

A chat service logs what happens, not what remains: a message starts, its
text streams in as deltas, an edit replaces it, a regeneration discards the
answer and streams a new one.  The log is folded in sequence order, first
into final messages and then into conversations, which are rendered with
turn markers and a loss mask over the assistant's text.

Control strings inside a text get a backslash after their first character, so
that no text can open or close a turn; :func:`unescape` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: What must not appear in a text as it is: special tokens ``<|...``, ``<s>``, ``</s>``,
#: ``[INST]``, ``[/INST]``, ``<<SYS>>``, ``<</SYS>>``, also where backslashes are in them already.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Text with a backslash put into each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into the messages that remain.

    ``events``: ``conv_id``, ``seq``, ``message`` (key of a message within its
    conversation), ``kind``, ``role`` and ``text``.  ``start`` opens a message,
    ``delta`` appends to it, ``edit`` replaces its text and ``regenerate``
    empties it; other kinds are ignored.  Null texts are empty.  Events with
    one ``seq`` apply by kind and text; a message without ``start`` has no role
    (empty).  Messages stand in the order of their first event.
    """
    kind, text = F.col("kind"), F.coalesce("text", F.lit(""))
    anew = kind.isin("start", "edit", "regenerate")
    folded = events.where(anew | (kind == "delta")).groupBy("conv_id", "message").agg(
        F.min("seq").alias("first_seq"),
        F.max(F.when(kind == "start", F.col("role"))).alias("role"),
        F.max(F.when(anew, F.col("seq"))).alias("since"),
        F.collect_list(F.struct("seq", (~anew).alias("adds"), text.alias("text"))).alias("parts"))
    kept = F.filter("parts", lambda p: F.col("since").isNull() | (p["seq"] >= F.col("since")))
    return folded.select(
        "conv_id", "message", "first_seq", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(F.array_sort(kept), lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists ``(start, length)`` in code points of ``formatted``:
    the escaped texts of ``loss_role``, which are all that a model learns from.
    """
    head = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns = messages.select(
        "conv_id", "first_seq", "message", "role", head.alias("head"), escape(F.col("text")).alias("body")
    ).withColumn("piece", F.concat("head", "body", F.lit(TURN_END)))
    order = Window.partitionBy("conv_id").orderBy("first_seq", "message").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("at", F.coalesce(F.sum(F.char_length("piece")).over(order), F.lit(0)))
    span = F.when(F.col("role") == loss_role, F.struct(
        (F.col("at") + F.char_length("head")).cast("int").alias("start"), F.char_length("body").alias("length")))
    return placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    ).select("conv_id", F.array_join(F.col("pieces.piece"), "").alias("formatted"), "loss_spans")


def format_conversations(events: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Event log to rendered conversations; see :func:`final_messages` and :func:`render`."""
    return render(final_messages(events), loss_role)


def parse_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a rendered conversation."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    bodies = F.transform(F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))),
                         lambda p: F.substr(p, F.lit(len(TURN_START) + 1)))
    return F.transform(bodies, lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substr(p, F.position(F.lit("\n"), p) + 1)).alias("text")))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Sizes and digests of turns and loss text, read back from the rendered text.

    They show whether two runs, or a run and its source, hold the same turns.
    """
    read = rendered.select(
        "conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
