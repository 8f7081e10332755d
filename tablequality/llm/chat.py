r"""Chat formatting with a grammar that always reads back what was written.

A conversation is rendered turn by turn as::

    ### assistant: text</turn>

``###`` and ``</turn>`` are the control strings.  A deterministic parser cuts
the rendered text at the turn ends, reads the role up to the first ``: `` and
removes backslash escapes.  Every turn is first rendered as it stands and
parsed again; if the parser does not recover exactly the source turn (the text
holds a control string or a backslash), the turn is rendered with escapes,
which no control string survives: ``\#`` for ``#``, ``\/`` for ``/`` and
``\\`` for a backslash.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "### "
TURN_END = "</turn>\n"
ROLE_END = ": "
CONTROL = "###|</turn>"


def escape_text(text: Column) -> Column:
    """Backslashes, ``#`` and ``/`` behind a backslash, so that no control string is left."""
    return F.regexp_replace(text, r"([\\#/])", r"\\$1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape_text`; text without a backslash stays as it is."""
    return F.regexp_replace(text, r"\\([\s\S])", "$1")


def parse_turn(body: Column) -> Column:
    """Role and text of one rendered turn without its turn end; null if the grammar does not accept it."""
    role_end = F.instr(body, ROLE_END)
    role = F.substring(body, F.lit(len(TURN_START) + 1), role_end - len(TURN_START) - 1)
    text = F.substring(body, role_end + len(ROLE_END), F.length(body))
    accepted = body.startswith(TURN_START) & ~F.substring(body, F.lit(len(TURN_START)), F.length(body)).rlike(CONTROL)
    return F.when(accepted, F.struct(unescape(role).alias("role"), unescape(text).alias("text")))


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order."""
    bodies = F.split(formatted, TURN_END)
    return F.transform(F.slice(bodies, F.lit(1), F.size(bodies) - 1), parse_turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """Render every conversation and mark what a model is trained on.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are put in order of ``turn`` (null first), then role,
    then text; repeated rows stay repeated turns.  A null role or text counts
    as empty.  Rows with a null ``conv_id`` form one conversation.  An empty
    table gives an empty result.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (0-based ``start`` and
    ``length`` in code points of every assistant text in ``formatted``, as
    rendered), ``turns`` (parsed back from ``formatted``) and ``identical``
    (whether they equal the source turns).  A conversation becomes one row, so
    the longest conversation has to fit in one.
    """
    turns = rows.select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    role = F.regexp_replace("role", r"([\\#/ ])", r"\\$1")
    header = F.concat(F.lit(TURN_START), role, F.lit(ROLE_END))
    plain = F.concat(header, "text")
    source = F.struct("role", "text")
    turns = turns.withColumn("header_length", F.length(header)).withColumn(
        "body", F.when(parse_turn(plain).eqNullSafe(source), plain).otherwise(F.concat(header, escape_text(F.col("text"))))
    )
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum(F.length("body") + len(TURN_END)).over(before), F.lit(0)))
    span = F.struct(
        (F.col("start") + F.col("header_length")).alias("start"),
        (F.length("body") - F.col("header_length")).alias("length"),
    )
    gathered = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "body", source.alias("source")))).alias("parts"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss_spans"),
    )
    formatted = F.concat(F.array_join("parts.body", TURN_END), F.lit(TURN_END))
    return (
        gathered.withColumn("formatted", formatted)
        .withColumn("turns", parse_conversation(F.col("formatted")))
        .select(
            "conv_id",
            "formatted",
            "loss_spans",
            "turns",
            F.col("turns").eqNullSafe(F.col("parts.source")).alias("identical"),
        )
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from the rendered text.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` all assistant texts under the loss mask, unescaped.
    """
    written = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    trained = F.transform(
        "loss_spans",
        lambda span: unescape(F.substring(F.col("formatted"), (span["start"] + 1).cast("int"), span["length"])),
    )
    return conversations.withColumn("loss_text", F.array_join(trained, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
