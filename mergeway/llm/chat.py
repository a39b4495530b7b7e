r"""Conversations rendered to training text, with a mask over what the model should learn to say.

The grammar of a rendered conversation is ``(<s>role NEWLINE text </s> NEWLINE)*``.
A text may itself hold control strings.  Each turn is therefore rendered,
parsed again and compared with its source; a turn that does not come back is
escaped: every control string in it gets a backslash after its first
character, and one that already has backslashes there gets one more.  Removing
one backslash restores the source, so an escaped turn always comes back.

Everything is expressed with built-in functions.  Turns are rendered and
checked one by one, before the rows of a conversation are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<s>", "</s>"
#: What must not stand inside a text: this template's marks and the instruction marks that tokenizers know.
CONTROL = r"<s>|</s>|\[INST\]|\[/INST\]"
_TAIL = r"(?=/?s>|/?INST\])"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)" + _TAIL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _TAIL, "$1")


def _role_out(role: Column) -> Column:
    """A role on one line: per cent signs and line breaks as %25 and %0A, control strings escaped."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def parse_turn(rendered: Column) -> Column:
    """Role and text of one rendered turn without its end mark; a text that holds control strings is null."""
    head = F.substring_index(rendered, "\n", 1)
    body = F.substr(rendered, F.length(head) + 2)
    return F.struct(_role_in(F.substr(head, F.lit(len(START) + 1))).alias("role"),
                    F.when(~body.rlike(CONTROL), unescape(body)).alias("text"))


def parse_conversation(formatted: Column) -> Column:
    """The turns of a rendered conversation, in order."""
    pieces = F.split(formatted, END + "\n", -1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), parse_turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and the ``loss`` spans (start and length in code points, from 0).

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Null roles and texts count as empty.  Rows of equal ``turn``
    are ordered by role and text, repeated rows stay repeated turns, and a
    null ``turn`` comes first.  Each assistant text has one span, which leaves
    out the role line and the end mark.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(START), _role_out(role), F.lit("\n"))
    plain = F.concat(head, text)
    comes_back = parse_turn(plain).getField("text").eqNullSafe(text)
    body = F.when(comes_back, text).otherwise(escape(text))
    rendered = turns.select("conv_id", F.struct(
        F.col("turn"), role.alias("role"), text.alias("text"), F.length(head).alias("skip"), F.length(body).alias("length"),
        F.concat(head, body, F.lit(END + "\n")).alias("rendered")).alias("t"))
    whole = rendered.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:int>>").alias("spans"))
    spans = F.aggregate("turns", start, lambda done, t: F.struct(
        (done["at"] + F.length(t["rendered"])).alias("at"),
        F.when(t["role"] == LEARNED_ROLE, F.concat(done["spans"], F.array(F.struct(
            (done["at"] + t["skip"]).alias("start"), t["length"].alias("length"))))).otherwise(done["spans"]).alias("spans")))
    return whole.select("conv_id", F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"),
                        spans["spans"].alias("loss"))


def loss_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, unescaped, read by position from the turn in which each span lies."""
    pieces = F.split(formatted, END + "\n", -1)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).alias("next"), F.array().cast("array<string>").alias("texts"))

    def step(done: Column, piece: Column) -> Column:
        span = F.get(loss, done["next"])
        end = done["at"] + F.length(piece) + len(END) + 1
        inside = F.coalesce(span["start"] < end, F.lit(False))
        text = F.substr(piece, (span["start"] - done["at"] + 1).cast("int"), span["length"])
        return F.struct(end.alias("at"), F.when(inside, done["next"] + 1).otherwise(done["next"]).alias("next"),
                        F.when(inside, F.concat(done["texts"], F.array(unescape(text)))).otherwise(done["texts"]).alias("texts"))
    return F.aggregate(pieces, start, step)["texts"]


def formatting_report(turns: DataFrame) -> DataFrame:
    """What the rendered conversations say when read back: turns and learned text, as counts and digests."""
    parsed = format_conversations(turns).select(
        "conv_id", "formatted", parse_conversation(F.col("formatted")).alias("turns"),
        F.array_join(loss_texts(F.col("formatted"), F.col("loss")), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
