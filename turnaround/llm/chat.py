"""Formatting conversations as training windows with a loss mask, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</s>"
BUDGET = 2048
HISTORY = 256
# Turns of one conversation are summed in groups of so many turn numbers.
GROUP_TURNS = 256

# Characters that open or close a control string, of this template or of common others, and their escapes.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("[", "&#91;"))


def escaped(text: Column) -> Column:
    """Text without any character that can open a control string."""
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def token_estimate(text: Column) -> Column:
    """One token for each four characters begun, and two for the turn's marks."""
    return F.ceil(F.length(text) / 4) + 2


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Cut conversations into windows of whole turns and format each as one text.

    A turn is ``<|role|>text</s>``.  Prefix sums of the turns' tokens put each
    turn into one window as new; a later window opens with the conversation's
    system turn and up to ``history`` tokens of the turns just before, repeated
    for context.  A window's new turns come to at most half the budget plus its
    last turn, so only a turn longer than the rest exceeds it; turns are never
    cut.  ``loss`` lists (start, length) of the new assistant texts in code
    points; repeated ones are masked.

    Rows go by turn, ties by role and text; equal rows are separate turns.  A
    null text or role is empty, a null conv_id is a conversation of its own.
    Returns conv_id, window, formatted, repeated (turns at the start that an
    earlier window has as new) and loss.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    turns = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text.alias("body"),
        token_estimate(text).cast("long").alias("tokens"),
        F.floor(F.coalesce(F.col("turn").cast("long"), F.lit(-1)) / GROUP_TURNS).alias("group"),
    )
    same_conv = Window.partitionBy("conv_id").orderBy("group")
    before = same_conv.rowsBetween(Window.unboundedPreceding, -1)
    groups = turns.groupBy("conv_id", "group").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("turns"))
    groups = groups.select(
        F.col("conv_id").alias("group_conv"),
        F.col("group").alias("conv_group"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
        F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("turns_before"),
    )
    order = Window.partitionBy("conv_id", "group").orderBy("turn", "role", "body")
    rows = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        turns.join(groups, F.col("conv_id").eqNullSafe(F.col("group_conv")) & (F.col("group") == F.col("conv_group")))
        .withColumn("place", F.col("turns_before") + F.row_number().over(order))
        .withColumn("start", F.col("tokens_before") + F.sum("tokens").over(rows) - F.col("tokens"))
        .withColumn("window", F.floor(F.col("start") / (budget // 2)))
        .select("conv_id", "place", "role", "body", "start", "window")
    )
    system = (
        placed.where("role = 'system'").groupBy("conv_id").agg(F.min_by(F.struct("place", "body"), "place").alias("system"))
    )
    following = Window.partitionBy("conv_id").orderBy("window")
    windows = (
        placed.groupBy("conv_id", "window")
        .agg(F.min("start").alias("first"))
        .select(
            F.col("conv_id").alias("window_conv"),
            F.col("window").alias("own_window"),
            F.lead("window").over(following).alias("next_window"),
            F.lead("first").over(following).alias("next_first"),
        )
    )
    placed = placed.join(
        windows, F.col("conv_id").eqNullSafe(F.col("window_conv")) & (F.col("window") == F.col("own_window"))
    )
    own = F.struct("window", F.lit(False).alias("again"))
    again = F.struct(F.col("next_window").alias("window"), F.lit(True).alias("again"))
    repeats = F.coalesce(F.col("next_first") - F.col("start") <= history, F.lit(False))
    shown = placed.select(
        "conv_id", "place", "role", "body", F.inline(F.when(repeats, F.array(own, again)).otherwise(F.array(own)))
    )
    turn = F.struct("place", "role", "body", "again")
    windows = shown.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    system = system.withColumnRenamed("conv_id", "system_conv")
    windows = windows.join(system, F.col("conv_id").eqNullSafe(F.col("system_conv")), "left")
    lead = F.transform(
        F.filter(F.array("system"), lambda s: s.isNotNull() & (s["place"] < F.col("turns")[0]["place"])),
        lambda s: F.struct(
            s["place"].alias("place"), F.lit("system").alias("role"), s["body"].alias("body"), F.lit(True).alias("again")
        ),
    )
    marked = F.transform(
        F.concat(lead, "turns"),
        lambda t: F.struct(
            F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>")).alias("opening"),
            escaped(t["body"]).alias("body"),
            t["again"].alias("again"),
            (~t["again"] & (t["role"] == "assistant")).alias("target"),
        ),
    )
    windows = windows.select("conv_id", "window", marked.alias("turns"))
    pieces = F.transform("turns", lambda t: F.concat(t["opening"], t["body"], F.lit(TURN_END)))
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda state, t: F.struct(
            (state["at"] + F.length(t["opening"]) + F.length(t["body"]) + len(TURN_END)).alias("at"),
            F.when(
                t["target"],
                F.concat(
                    state["loss"],
                    F.array(F.struct((state["at"] + F.length(t["opening"])).alias("start"), F.length(t["body"]).alias("length"))),
                ),
            )
            .otherwise(state["loss"])
            .alias("loss"),
        ),
    )
    return windows.select(
        "conv_id",
        "window",
        F.array_join(pieces, "").alias("formatted"),
        F.size(F.filter("turns", lambda t: t["again"])).alias("repeated"),
        spans["loss"].alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Each window's new turns (role, text) and the text under its loss mask, parsed from the formatted text."""
    marked = F.split("formatted", TURN_END, -1)
    turns = F.transform(
        F.slice(marked, F.col("repeated") + 1, F.size(marked) - 1 - F.col("repeated")),
        lambda t: F.struct(
            unescaped(F.substring_index(F.substr(t, F.lit(3)), "|>", 1)).alias("role"),
            unescaped(F.substr(t, F.instr(t, "|>") + 2)).alias("text"),
        ),
    )
    masked = F.transform("loss", lambda s: unescaped(F.substr("formatted", s["start"] + 1, s["length"])))
    return windows.select("conv_id", "window", turns.alias("turns"), F.array_join(masked, "").alias("loss_text"), "formatted")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation hold, read back from them, as counts and digests.

    A digest runs over a whole conversation, so one row here holds one
    conversation's text; the windows themselves stay within their budget.
    """
    parts = F.struct("window", "turns", "loss_text", F.length("formatted").alias("chars"))
    whole = read_back(format_conversations(turns)).groupBy("conv_id").agg(F.sort_array(F.collect_list(parts)).alias("parts"))
    said = F.flatten("parts.turns")
    lines = F.transform(said, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("parts.loss_text", "")
    return whole.select(
        "conv_id",
        F.size(said).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.aggregate("parts.chars", F.lit(0).cast("long"), lambda total, n: total + n).alias("formatted_chars"),
    )
