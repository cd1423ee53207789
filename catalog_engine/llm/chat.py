"""Chat transcripts from conversation event logs, with a loss mask.

A log holds streamed deltas, edits and regenerations.  Events are partitioned
by conversation and folded in sequence order: a delta adds to its message, an
edit or a regeneration replaces what the message said so far.  The final
messages are rendered with control marks around each turn.

Everything is built from Spark SQL functions.  A conversation is one row in
the end, so its text must fit into memory; nothing else is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Event kinds that replace what a message said before.
REPLACING = ("edit", "regenerate")

OPEN, BODY, CLOSE = "<turn>", "<text>", "<end>"


def escaped(text: Column) -> Column:
    """The text without any ``<``, so that no text can hold a control mark."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def final_messages(events: DataFrame) -> DataFrame:
    """Folds events into messages: ``conv_id``, ``turn``, ``part``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``turn`` (orders the messages), ``part`` (tells
    messages of one turn apart), ``seq`` (orders the events of a message),
    ``kind``, ``role`` and ``text``.  Kinds other than edit and regenerate add
    their text.  The role is that of the last event.  Null texts and roles are
    empty.  A message is folded from the events since its last replacement.
    """
    log = F.sort_array(F.collect_list(F.struct(
        "seq", F.coalesce(F.col("kind").isin(*REPLACING), F.lit(False)).alias("replaces"),
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))))
    folded = events.groupBy("conv_id", "turn", "part").agg(log.alias("log"))
    last = F.array_position(F.reverse(F.transform("log", lambda e: e["replaces"])), True)
    count = F.size("log")
    live = F.when(last > 0, F.slice("log", (count - last + 1).cast("int"), last.cast("int"))).otherwise(F.col("log"))
    return folded.select("conv_id", "turn", "part", F.element_at("log", -1)["role"].alias("role"),
                         F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def formatted_chats(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Renders messages: ``conv_id``, ``formatted``, ``loss_spans``.

    Turns stand in the order of ``turn`` (nulls first), then ``part``.
    ``loss_spans`` lists the texts of ``learned_role`` as byte offset and
    length in the UTF-8 form of ``formatted``.
    """
    turn = F.struct("turn", "part", (F.col("role") == learned_role).alias("learned"),
                    F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(BODY)).alias("head"),
                    escaped(F.col("text")).alias("body"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    sizes = F.transform("turns", lambda t: F.struct(
        t["learned"].alias("learned"), F.octet_length(t["head"]).cast("long").alias("head"),
        F.octet_length(t["body"]).cast("long").alias("body")))
    spans = F.aggregate(
        F.col("sizes"),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")),
        lambda s, t: F.struct(
            (s["at"] + t["head"] + t["body"] + len(CLOSE)).alias("at"),
            F.when(t["learned"], F.concat(s["spans"], F.array(F.struct((s["at"] + t["head"]).alias("start"), t["body"].alias("length")))))
            .otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"])
    return (turns.withColumn("sizes", sizes)
            .select("conv_id", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "").alias("formatted"),
                    spans.alias("loss_spans")))


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of formatted chats, taken from their text and loss spans alone.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text and
    line feed for each turn), ``loss_chars``, ``loss_sha256`` (of the text
    under the loss mask) and ``formatted_chars``.
    """
    bodies = F.slice(F.split("formatted", OPEN), 2, F.greatest(F.size(F.split("formatted", OPEN)) - 1, F.lit(0)))
    turn = lambda t: unescaped(F.replace(F.replace(t, F.lit(BODY), F.lit("\n")), F.lit(CLOSE), F.lit("\n")))
    raw = F.encode("formatted", "UTF-8")
    loss = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.decode(
        F.substring(F.col("raw"), (s["start"] + 1).cast("int"), s["length"].cast("int")), "UTF-8"))), "")
    return (chats.withColumn("raw", raw).withColumn("turns", F.transform(bodies, turn)).withColumn("loss", loss)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.encode(F.array_join("turns", ""), "UTF-8"), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.encode("loss", "UTF-8"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))


def turn_events(conversations: DataFrame) -> DataFrame:
    """Stored turns as event logs: each row is one message that came in one delta.

    Rows that repeat a turn stay messages of their own, in the order of role
    and text.  Conversations are partitioned here; folding and rendering keep
    that partitioning and shuffle nothing again.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select("conv_id", "turn", F.row_number().over(order).alias("part"),
                                F.lit(0).alias("seq"), F.lit("delta").alias("kind"), "role", "text")
