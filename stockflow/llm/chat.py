"""Chat formatting: one training text per conversation, with a loss mask, in built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


START, PART, END, NEWLINE = "<|im_start|>", "<|im_part|>", "<|im_end|>", "<|im_newline|>"
# Control strings of common chat templates. Inside a text, "~" goes after their first character;
# a text that already looks escaped gets one more "~", so removing one restores every text.
CONTROL = r"([<\[])(~*)(\||/?s>|/?INST\])"
ESCAPED = r"([<\[])~(~*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """Format each conversation's turns, in order of ``turn``, as one text.

    Adjacent turns of the same role become one message; its parts stay apart by a control string.
    Returns ``conversation``, ``formatted`` (the text) and ``segments``, an array of
    ``(text, loss)`` that joins to the text and marks with ``loss`` what a model learns from:
    the texts of ``learned_role`` without any control string.

    A null text or role counts as empty. Turns of equal number are ordered by role, then text, and
    repeated rows are turns of their own. Rows with a null conversation form one conversation.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(
            F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
        ).alias("t"),
    )
    grouped = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    t = F.col("turns")
    first = F.filter(
        F.sequence(F.lit(0), F.size(t) - 1), lambda i: (i == 0) | (F.get(t, i)["role"] != F.get(t, i - 1)["role"])
    )
    grouped = grouped.withColumn("first", first)
    messages = F.transform("first", lambda i, k: F.struct(
        F.get(t, i)["role"].alias("role"),
        F.slice(t, i + 1, F.coalesce(F.get("first", k + 1), F.size(t)) - i)["text"].alias("parts"),
    ))

    def segment(text: Column, loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))

    def segments(message: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escape(message["role"]), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
        parts = F.flatten(F.transform(message["parts"], lambda p, i: F.array(
            segment(F.when(i == 0, head).otherwise(F.lit(PART)), False),
            segment(escape(p), message["role"] == learned_role),
        )))
        return F.concat(parts, F.array(segment(F.lit(END + "\n"), False)))

    grouped = grouped.select("conversation", messages.alias("messages"))
    grouped = grouped.select("conversation", F.flatten(F.transform("messages", segments)).alias("segments"))
    return grouped.select(
        F.col("conversation").alias(conversation), F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``(role, text)``."""
    def turns(message: Column) -> Column:
        role = unescape(F.replace(F.substring_index(message, "\n", 1), F.lit(NEWLINE), F.lit("\n")))
        # the message's text starts after the first newline and ends before the closing string
        body = F.regexp_extract(message, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)
        return F.transform(F.split(body, r"<\|im_part\|>", -1), lambda p: F.struct(role.alias("role"), unescape(p).alias("text")))

    messages = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(messages, 2, F.greatest(F.size(messages) - 1, F.lit(0))), turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each by counts and digests read back from the result.

    ``n_turns`` and ``turns_sha256`` come from the turns parsed out of the formatted text,
    ``loss_chars`` and ``loss_sha256`` from the text under the loss mask.
    """
    done = format_conversations(turns)
    done = done.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("back"), learned_text(F.col("segments")).alias("learned"))
    lines = F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


