"""Chat logs folded into conversations and rendered as training text.

A log holds what happened to the messages of a conversation, in sequence: a
message ``start``s, streamed ``delta``s add to it, an ``edit`` puts other
words in its place, a ``regenerate`` has it written anew. Folding a log gives
the messages as they ended up; rendering turns them into one text with the
spans that a model learns to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rendered turns read: <|role|> newline text <|end|> newline.
END = "<|end|>\n"

# Strings that chat templates and tokenizers take for commands, cut after
# their first character: "<|", "<s>", "</s>", "[INST]" and "[/INST]".
_HEAD, _TAIL = r"([<\[])", r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    r"""``text`` without control strings: ``<|`` becomes ``<\|``, ``<\|``
    becomes ``<\\|``, and likewise for the others. ``unescape`` undoes it."""
    return F.regexp_replace(text, _HEAD + r"(\\*)" + _TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _HEAD + r"\\(\\*)" + _TAIL, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Messages as they stand at the end of a log.

    ``events`` has ``conversation``, ``message`` (number in the
    conversation), ``sequence`` (order of events), ``kind``, ``role`` and
    ``text``. A message's text is what its last start, edit or regeneration
    said, with the deltas after it. Changing a message, by an edit or a
    regeneration, takes back all that the messages after it had said by then;
    what they say later counts. Null texts are empty, events of equal sequence
    go by text, and deltas to a message that never started make one. Returns
    ``conversation``, ``message``, ``role`` and ``text``.
    """
    before = (Window.partitionBy("conversation").orderBy("message")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (
        events.groupBy("conversation", "message")
        .agg(
            F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("sequence"))).alias("changed"),
            F.array_sort(F.collect_list(F.struct(
                "sequence", (F.col("kind") == "delta").alias("adds"),
                F.coalesce("text", F.lit("")).alias("text"), "role"))).alias("said"),
        )
        .withColumn("taken_back", F.max("changed").over(before))
        .withColumn("said", F.filter("said", lambda event: F.coalesce(
            event["sequence"] > F.col("taken_back"), F.lit(True))))
        .filter(F.size("said") > 0)
        .withColumn("since", F.array_max(F.filter("said", lambda event: ~event["adds"])["sequence"]))
        .select(
            "conversation", "message",
            F.get(F.reverse(F.filter(F.col("said.role"), lambda role: role.isNotNull())), 0).alias("role"),
            F.array_join(F.filter("said", lambda event: F.coalesce(
                event["sequence"] >= F.col("since"), F.lit(True)))["text"], "").alias("text"))
    )


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One training text per conversation.

    Returns ``conversation``, ``formatted`` and ``loss_spans``: where in
    ``formatted`` (code points from 0, end exclusive) the texts of the role
    ``learn`` stand. Texts are escaped and roles URL-encoded, so nothing
    that a user types can end a turn. A null role is an empty one. A
    conversation becomes one row, so it has to fit a task.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))
    before = (Window.partitionBy("conversation").orderBy("message")
              .rowsBetween(Window.unboundedPreceding, -1))
    turns = (
        messages.select("conversation", "message", "role",
                        F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("head"),
                        escape(F.coalesce("text", F.lit(""))).alias("body"))
        .withColumn("length", F.length("head") + F.length("body") + len(END))
        .withColumn("start", F.coalesce(F.sum("length").over(before), F.lit(0)) + F.length("head"))
        .withColumn("turn", F.struct("message", F.concat("head", "body", F.lit(END)).alias("text")))
        .withColumn("span", F.when(F.col("role") == learn, F.struct(
            "start", (F.col("start") + F.length("body")).alias("end"))))
    )
    return turns.groupBy("conversation").agg(
        F.array_join(F.array_sort(F.collect_list("turn"))["text"], "").alias("formatted"),
        F.array_sort(F.collect_list("span")).alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The turns of a rendered text: an array of (``role``, ``text``)."""
    turns = F.split(formatted, r"<\|end\|>\n")
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda turn: F.struct(
            F.url_decode(F.substring_index(F.substring(turn, 3, 2**31 - 1), "|>\n", 1)).alias("role"),
            unescape(F.substring(turn, F.locate("|>\n", turn) + 3, F.length(turn))).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape(F.substring(
        formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations stored turn by turn, rendered and read back.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns, read
    from the rendered texts: ``conv_id``, ``n_turns``, ``turns_sha256`` (of
    role, newline, text, newline for each turn), ``loss_chars`` and
    ``loss_sha256`` (of the text to learn), ``formatted_chars``,
    ``formatted`` and ``loss_spans``. Every row is a turn of its own, also
    where a turn number is repeated; null numbers come first.
    """
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    # Dealt by conversation here, once for all that follows.
    events = turns.select(
        F.col("conv_id").alias("conversation"), "turn", "role", "text").repartition("conversation").select(
        "conversation", F.row_number().over(order).alias("message"),
        F.lit("start").alias("kind"), "role", "text").withColumn("sequence", F.col("message"))
    spoken = F.array_join(F.transform(
        read_back(F.col("formatted")),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    return render(fold_events(events)).select(
        F.col("conversation").alias("conv_id"),
        F.size(read_back(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted", "loss_spans")
