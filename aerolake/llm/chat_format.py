"""Chat formatting that is proved by reading the text back.

A conversation becomes one string:

    <s>[INST]role[/INST]text</s>[INST]role[/INST]text</s>...

A text may itself hold such control strings. Every turn is therefore rendered,
parsed by the grammar above and compared with its source; if it doesn't come
back unchanged, its control strings are escaped and the turn is rendered again.
The escape puts a backslash behind the opening bracket (`</s>` to `<\\/s>`); a
control string that already has backslashes there gets one more. The parser
takes one away, so the escape is reversible for every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, ROLE, TEXT, END = "<s>", "[INST]", "[/INST]", "</s>"
_NAMES = r"(/?(?:s>|INST\]))"
_CONTROL = r"([<\[])(\\*)" + _NAMES
_ESCAPED = r"([<\[])\\(\\*)" + _NAMES


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(ROLE), role, F.lit(TEXT), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """Turns of rendered text as array<struct<role, text>>; a piece outside the grammar has a null text."""
    pieces = F.split(formatted, r"\Q</s>\E")
    body = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        halves = F.split(F.substr(piece, F.lit(len(ROLE) + 1)), r"\Q[/INST]\E")
        whole = F.startswith(piece, F.lit(ROLE)) & (F.size(halves) == 2)
        return F.struct(unescape(F.get(halves, F.lit(0))).alias("role"),
                        F.when(whole, unescape(F.get(halves, F.lit(1)))).alias("text"))

    return F.transform(body, turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render conversations and mark the text that a model is trained on.

    `turns` has conv_id, turn, role and text. Returns one row per conv_id:
    `formatted`, and `loss_spans`, the start and end (code points, end
    exclusive) of each text of `trained_role` in it, in order.

    Turns come in the order of turn (null first), then role, then text, so
    repeated turn numbers and repeated rows give the same string every time;
    all of them are kept. A null role or text is an empty string. Other columns
    are ignored; an empty table gives an empty result.
    """
    source = turns.select(
        "conv_id", "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = render(F.col("role"), F.col("text"))
    same = parse(plain) == F.array(F.struct("role", "text"))
    rendered = source.withColumn("escaped", ~F.coalesce(same, F.lit(False))).withColumn(
        "piece", F.when(F.col("escaped"), render(escape(F.col("role")), escape(F.col("text")))).otherwise(plain))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    ends = F.sum(F.length("piece")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) + len(BEGIN)
    trained = F.when(F.col("role") == trained_role, F.struct(
        (F.col("_end") - F.length("piece") + F.length(F.substring_index("piece", TEXT, 1)) + len(TEXT)).alias("start"),
        (F.col("_end") - len(END)).alias("end")))
    placed = rendered.withColumn("_end", ends).select("conv_id", F.struct(
        F.col("_end").alias("end"), "role", "text", "piece", trained.alias("span")).alias("t"))
    grouped = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("_turns"))
    whole = grouped.select(
        "conv_id", F.concat(F.lit(BEGIN), F.array_join(F.col("_turns.piece"), "")).alias("formatted"),
        F.array_compact(F.col("_turns.span")).alias("loss_spans"),
        F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("_source"))
    back = read_turns(F.col("formatted"))
    return whole.select(
        "conv_id",
        F.when(back == F.col("_source"), F.col("formatted"))
        .otherwise(F.raise_error(F.lit("a formatted conversation does not read back as its source"))).alias("formatted"),
        "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation."""
    return parse(F.substr(formatted, F.lit(len(BEGIN) + 1)))


def read_trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the pieces."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def formatting_digest(formatted: DataFrame) -> DataFrame:
    """Sizes and hashes of formatted conversations, taken from what reads back.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    for each turn), loss_chars, loss_sha256 and formatted_chars.
    """
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(flat, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
