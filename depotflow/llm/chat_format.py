"""Training text for chats, rebuilt from the log of events that made them.

A log holds what a chat service writes while people talk to it: whole
messages, streamed pieces, edits and regenerations. The events of each message
are sorted and folded into its final text; the messages of each conversation
are then rendered in order.

The template writes a reply as ``text</s>`` and any other turn as
``role[INST]text[/INST]``. A backslash inside a control string keeps it from
being one, and backslashes of the text are doubled, so every text can be read
back as it was. Only the texts of replies carry the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of events. A message or an edit sets the text, a delta appends to it, a regeneration discards it.
MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"

REPLY_ROLE = "assistant"
REPLY_END, TURN_TEXT, TURN_END = "</s>", "[INST]", "[/INST]"
CONTROL_STRINGS = (REPLY_END, TURN_TEXT, TURN_END)


def escape(text: Column) -> Column:
    """The text with no control string in it; ``unescape`` restores it."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """Drop single backslashes and halve doubled ones."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: conv_id, message, started, role, text.

    ``events`` has conv_id, message (the message's id within the conversation),
    seq, kind, role and text; other columns are ignored. seq and message may
    be of any type with an order. A null text is empty, a message without a
    role has an empty one, and events of other kinds append. Events that
    tie in seq apply in the order of kind, role and text.
    """
    logs = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("started"),
        F.sort_array(F.collect_list(F.struct("seq", "kind", "role", "text"))).alias("log"))
    resets = F.transform("log", lambda event, at: F.when(event.kind.isin(MESSAGE, EDIT, REGENERATE), at))
    logs = logs.withColumn("since", F.coalesce(F.array_max(resets), F.lit(0)))
    final = F.filter("log", lambda event, at: (at >= F.col("since")) & ~F.coalesce(event.kind == REGENERATE, F.lit(False)))
    roles = F.filter(F.transform("log", lambda event: event.role), lambda role: role.isNotNull())
    return logs.select("conv_id", "message", "started", F.coalesce(F.get(roles, F.lit(0)), F.lit("")).alias("role"),
                       F.array_join(F.transform(final, lambda event: F.coalesce(event.text, F.lit(""))), "").alias("text"))


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and segments, an array of (text, loss).

    The segments joined are the training text; those with loss are what a
    model learns to write. Messages stand in the order in which they began.
    Rows with a null conv_id form one conversation.
    """
    messages = fold_events(events)
    reply = F.col("role") == REPLY_ROLE
    turn = F.struct(
        "started", "message",
        F.when(reply, "").otherwise(F.concat(escape(F.col("role")), F.lit(TURN_TEXT))).alias("before"),
        escape(F.col("text")).alias("text"), reply.alias("reply"))
    chats = messages.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return chats.select("conv_id", F.flatten(F.transform("turns", lambda turn: F.array(
        segment(turn.before, F.lit(False)), segment(turn.text, turn.reply),
        segment(F.when(turn.reply, REPLY_END).otherwise(TURN_END), F.lit(False))))).alias("segments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations: conv_id, formatted, turns (role, text) and learned, the unescaped text under the loss."""
    whole = formatted.select(
        "conv_id", F.array_join(F.transform("segments", lambda segment: segment.text), "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda segment: segment.loss), lambda segment: unescape(segment.text)),
                     "").alias("learned"))
    ends = rf"(?<={REPLY_END}|\[/INST\])"
    pieces = F.filter(F.split("formatted", ends), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        reply = piece.endswith(REPLY_END)
        inner = F.split(piece, r"\[INST\]|\[/INST\]|</s>")
        return F.struct(F.when(reply, REPLY_ROLE).otherwise(unescape(F.get(inner, F.lit(0)))).alias("role"),
                        unescape(F.get(inner, F.when(reply, 0).otherwise(1))).alias("text"))

    return whole.select("conv_id", "formatted", F.transform(pieces, turn).alias("turns"), "learned")


def conversation_digests(events: DataFrame) -> DataFrame:
    """What a formatted corpus holds, read back from it: turns, learned text and length of each conversation."""
    parsed = read_back(format_conversations(events))
    turns = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
