"""Chat transcripts as training text that can be read back exactly.

A turn is written as ``[INST] role [/INST]text</s>``. Control strings inside roles
and texts are escaped, so only real turns have turn marks. A deterministic parser
reads every rendered turn back, and a turn that differs from its source is escaped.
The turn that is really written is then read back once more: the job stops
rather than write one that differs. The loss mask covers the texts of the assistant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST] ", " [/INST]", "</s>"
#: A control string, with any number of backslashes behind its first character.
CONTROL = r"([<\[])(\\*)(/s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(/s>|/?INST\])"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """One more backslash in every control string."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """One backslash less in every escaped control string."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def header(role: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """Turns of a formatted text: an array of (role, text)."""
    pieces = F.split(formatted, END, -1)
    role_at = F.lit(len(OPEN) + 1)

    def turn(piece: Column) -> Column:
        close = F.instr(piece, CLOSE)
        role = F.substring(piece, role_at, close - role_at)
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substring(piece, close + len(CLOSE), F.char_length(piece))).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def format_chats(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (conv_id, turn, role, text):
    ``formatted`` and ``loss_spans``, the places (``start`` from 0, ``length``,
    in code points) of the assistant's texts in it.

    Rows are ordered by turn (NULL first), equal turns by role and text. NULL
    roles and texts count as empty; a NULL ``conv_id`` is a conversation of its
    own. A conversation is one text, so its rows meet in one task.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    plain = F.concat(header(F.col("role")), F.col("text"), F.lit(END))
    marked = F.col("role").rlike(CONTROL) | F.col("text").rlike(CONTROL)
    source = F.array(F.struct("role", "text"))
    same = ~marked & (parse(plain) == source)
    rows = (rows.withColumn("same", same)
            .withColumn("head", header(F.when(F.col("same"), F.col("role")).otherwise(escape(F.col("role")))))
            .withColumn("body", F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))))
            .withColumn("written", F.concat("head", "body", F.lit(END)))
            .withColumn("written", F.when(parse(F.col("written")) == source, F.col("written")).otherwise(
                F.raise_error(F.lit("a formatted turn does not read back as its source")))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum(F.char_length("written")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.when(F.col("role") == TRAINED_ROLE,
                  F.struct((before + F.char_length("head")).alias("start"), F.char_length("body").cast("long").alias("length")))
    placed = rows.select("conv_id", F.row_number().over(order).alias("place"), "written", span.alias("span"))
    chats = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "written", "span"))).alias("turns"))
    return chats.select("conv_id", F.array_join("turns.written", "").alias("formatted"),
                        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a reader recovers from each formatted conversation: the number and
    digest of its turns, and the size and digest of the text under the mask."""
    turns = F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return (chats.withColumn("parsed", parse(F.col("formatted"))).withColumn("masked", F.array_join(masked, ""))
            .select("conv_id", F.size("parsed").cast("long").alias("n_turns"),
                    F.sha2(F.encode(F.array_join(turns, ""), "UTF-8"), 256).alias("turns_sha256"),
                    F.char_length("masked").cast("long").alias("loss_chars"),
                    F.sha2(F.encode("masked", "UTF-8"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
