"""Chat transcripts for training, rebuilt from a log of events.

A conversation is logged as events: a message starts, its text streams in as
deltas, it may be edited or generated anew.  The fold orders each
conversation's events and keeps what the participants saw in the end.  The
rendering marks turns with control strings, escapes them inside texts so that
a text can never forge a turn, and records which characters count for the
training loss.  All of it is built-in column functions over one shuffle by
conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"

# What an event does to the text of its message.
RESETS = ("start", "edit", "regenerate")


def escape(text: Column) -> Column:
    """Add a backslash to every ``<|``, ``<\\|``, ``<\\\\|``, ... in the text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages from a log ``conv_id, seq, message, kind, role, text``.

    ``start``, ``edit`` and ``regenerate`` replace what the message said so
    far, ``delta`` adds to it, ``delete`` removes the message.  A later start
    or edit brings a deleted one back.  Events count in the order of ``seq``,
    ties in the order of kind and text.  A null text is empty.  The role is
    the last one given.  Returns ``conv_id, message, role, text``.
    """
    message = Window.partitionBy("conv_id", "message")
    order = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    resets = F.col("kind").isin(*RESETS, "delete")
    speaker = F.when(F.col("role").isNotNull(), F.struct("seq", "role"))
    last = events.select("conv_id", "message", order.alias("event"), "kind", speaker.alias("speaker")).withColumns({
        "reset": F.max(F.when(resets, F.col("event"))).over(message), "speaker": F.max("speaker").over(message)})
    live = last.where(F.col("reset").isNull() | (F.col("event") >= F.col("reset")))
    pieces = live.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list("event")).alias("events"), F.max("reset.kind").alias("by"),
        F.max("speaker.role").alias("role"))
    return pieces.where(F.coalesce("by", F.lit("")) != "delete").select(
        "conv_id", "message", "role", F.concat_ws("", "events.text").alias("text"))


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation.

    Returns ``conv_id, n_messages, formatted`` and ``loss_spans``: start and
    length, in code points, of the texts that ``trained_role`` wrote.  A null
    role or text is written as an empty one.
    """
    text = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    running = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, 0)
    turns = (messages.select("conv_id", "message", "role", head.alias("head"), text.alias("body"))
             .withColumn("end", F.sum(F.length("head") + F.length("body") + len(END)).over(running)))
    span = F.struct((F.col("end") - len(END) - F.length("body")).alias("start"),
                    F.length("body").cast("long").alias("length"))
    turn = F.struct("message", F.concat("head", "body", F.lit(END)).alias("piece"),
                    F.when(F.col("role") == trained_role, span).alias("span"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_messages"),
                    F.concat_ws("", "turns.piece").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    pieces = F.split(formatted, r"<\|end\|>")
    def turn(piece: Column) -> Column:
        parts = F.split(F.substr(piece, F.lit(len(START) + 1)), r"<\|text\|>", 2)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.concat_ws("", F.transform(spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))))


def events_of_rows(rows: DataFrame) -> DataFrame:
    """Stored conversation rows ``conv_id, turn, role, text`` as events.

    Each row is a message of its own, in the order of turn, role and text;
    repeated rows and turns all stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return rows.select("conv_id", place.alias("seq"), place.alias("message"),
                       F.lit("start").alias("kind"), "role", "text")


def format_digest(rendered: DataFrame) -> DataFrame:
    """Digests of what the formatted texts say when they are read back."""
    read = rendered.withColumns({"turns": parse(F.col("formatted")),
                                 "loss": loss_text(F.col("formatted"), F.col("loss_spans"))})
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
