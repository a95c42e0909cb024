"""Chat transcripts for training, rebuilt from an event log.

A conversation arrives as events: streamed ``delta`` pieces of a message,
``edit`` events that replace its text, and ``regenerate`` events that throw
the reply away and start it again.  The log is partitioned by conversation,
sorted by sequence number and folded into final messages, which are rendered
with turn markers and a mask of the text to learn from.

Marker strings inside a message are escaped, so the rendered text can always
be read back into the same turns.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""Put one more backslash into every ``<|``, ``<\|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_text(role: Column) -> Column:
    """A role must fit on the marker's line."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_back(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Finished turns (conv_id, turn, role, text) as a log of one delta each.

    Rows that repeat a turn number are separate messages, ordered by role and
    text.
    """
    same_turn = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    return turns.select(
        "conv_id",
        F.struct("turn", F.row_number().over(same_turn).alias("copy")).alias("message"),
        F.lit(0).cast("long").alias("seq"), F.lit("delta").alias("kind"), "role", "text",
    )


def fold_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): every message as it finally stood.

    ``events`` has conv_id, message (any orderable key), seq, kind, role and
    text.  Null roles and texts count as empty; the first event names the role.
    """
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    messages = events.groupBy("conv_id", "message").agg(log.alias("log"))
    restarts = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i).otherwise(0))
    messages = messages.withColumn("since", F.array_max(restarts) + 1)
    current = F.slice("log", F.col("since"), F.size("log"))
    return messages.select("conv_id", "message", F.col("log")[0]["role"].alias("role"), F.array_join(current["text"], "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, pieces, formatted): one row per conversation.

    ``formatted`` is the training text; ``pieces`` is the same text cut where
    the loss mask changes, each piece with its ``loss`` flag.
    """
    turns = F.array_sort(F.collect_list(F.struct("message", "role", "text")))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN_START), _role_text(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == LEARNED_ROLE).alias("loss")),
        F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")),
    )))
    return (
        messages.groupBy("conv_id").agg(turns.alias("turns"))
        .select("conv_id", pieces.alias("pieces"))
        .withColumn("formatted", F.array_join(F.col("pieces")["text"], ""))
    )


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    bodies = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda body: body != "")
    def turn(body: Column) -> Column:
        line = F.instr(body, F.lit("\n"))
        return F.struct(
            _role_back(F.substr(body, F.lit(len(TURN_START) + 1), line - len(TURN_START) - 1)).alias("role"),
            unescape(F.substr(body, line + 1)).alias("text"),
        )
    return F.transform(bodies, turn)


def learned_text(pieces: str) -> Column:
    """All text under the loss mask, unescaped and without separators."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def digest(rendered: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what can be read back from ``render``."""
    read_back = rendered.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), learned_text("pieces").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
