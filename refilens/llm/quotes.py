"""Rebuilding conversations from messages that quote what they answer.

Quoted lines start with ``>``, once for each level. What a message quotes at the
first level is text of the message it answers; what it quotes at the second level
is what that one quoted in turn. Hashes of these passages, with layout and case
evened out, lead to the original:

1. passage and second-level passage against a message's own text and its quote,
   which tells equal short answers in different conversations apart;
2. the passage alone against a message's whole own text;
3. each quoted paragraph against the paragraphs of own texts, for partial quotes.

The first rule that finds an earlier message decides; of several equal ones the
smallest id is taken, so a phrase that everybody writes adds no more links than
there are quotes of it.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refilens.llm.batches import in_small_batches
from refilens.sources.storage import Scratch

_QUOTED = re.compile(r"\s*((?:>\s?)+)(.*)", re.DOTALL)
_INTRODUCTION = re.compile(r"(?:^|.*\s)(?:wrote|schrieb|écrit|escribió)\s*:\s*", re.IGNORECASE)
_PARSED = ("own string, written array<struct<rule: int, passage: binary>>, "
           "quoted array<struct<rule: int, passage: binary>>")


def levels_of(text: str) -> list[list[str]]:
    """Lines by quote level without their marks, level 0 being the message's own; introductions of quotes go."""
    levels: list[list[str]] = [[]]
    at = 0
    for line in text.split("\n"):
        found = _QUOTED.fullmatch(line)
        level = found[1].count(">") if found else 0
        if level > at:
            while levels[at] and not levels[at][-1].strip():
                levels[at].pop()
            if levels[at] and len(levels[at][-1]) < 200 and _INTRODUCTION.fullmatch(levels[at][-1]):
                levels[at].pop()
        if level != at:
            levels[at].append("")
        while len(levels) <= level:
            levels.append([])
        levels[level].append(found[2] if found else line)
        at = level
    return levels


def _even(lines: list[str]) -> str:
    return " ".join(" ".join(lines).lower().split())


def _paragraphs(lines: list[str]) -> list[str]:
    found, now = [], []
    for line in [*lines, ""]:
        if line.strip():
            now.append(line)
        elif now:
            found.append(_even(now))
            now = []
    return found


def _passages(lines: list[str], behind: list[str]) -> list[dict]:
    """What to look a text up by, under each rule; ``behind`` is what it quotes."""
    whole = _even(lines)
    if not whole:
        return []
    keys = [(1, f"{whole}\n{_even(behind)}"), (2, whole), *[(3, p) for p in dict.fromkeys(_paragraphs(lines))]]
    return [{"rule": rule, "passage": blake2b(key.encode("utf-8", "replace"), digest_size=16).digest()}
            for rule, key in keys]


def parse(text: str | None) -> tuple[str, list[dict], list[dict]]:
    """Own text without quotes, passages it can be quoted by, and passages it quotes."""
    levels = levels_of(text or "") + [[], []]
    return "\n".join(levels[0]).strip(), _passages(levels[0], levels[1]), _passages(levels[1], levels[2])


def answered_messages(parsed: DataFrame) -> DataFrame:
    """``message_id, parent_id`` for every message that quotes an earlier one."""
    scratch = Scratch(parsed.sparkSession, "quotes")
    written = parsed.select("message_id", F.explode("written").alias("p")).select("message_id", "p.*")
    originals = scratch.store(
        written.groupBy("rule", "passage").agg(F.min("message_id").alias("parent_id")), "originals")
    quoted = scratch.store(
        parsed.select("message_id", F.explode("quoted").alias("p")).select("message_id", "p.*"), "quoted")
    found = quoted.join(originals, ["rule", "passage"]).where(F.col("parent_id") < F.col("message_id"))
    return (found.groupBy("message_id").agg(F.min(F.struct("rule", "parent_id")).alias("best"))
            .select("message_id", "best.parent_id"))


def reply_levels(answers: DataFrame) -> DataFrame:
    """``message_id, parent_id, conversation_id, depth`` for each answering message.

    Every round doubles the distance that is looked up, so long threads take few rounds.
    """
    scratch = Scratch(answers.sparkSession, "threads")
    now = scratch.store(answers.select("message_id", "parent_id", F.col("parent_id").alias("conversation_id"),
                                       F.lit(1).cast("long").alias("depth"), F.lit(True).alias("moved")), "level-0")
    rounds = 0
    while not now.where("moved").isEmpty():
        above = now.select(F.col("message_id").alias("conversation_id"), F.col("conversation_id").alias("higher"),
                           F.col("depth").alias("more"))
        rounds += 1
        now = scratch.store(
            now.join(above, "conversation_id", "left").select(
                "message_id", "parent_id", F.coalesce("higher", "conversation_id").alias("conversation_id"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("higher").isNotNull().alias("moved")), f"level-{rounds}")
        scratch.drop(f"level-{rounds - 1}")
    return now.drop("moved")


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text",
                    role_col: str = "role") -> DataFrame:
    """``conversation_id, depth, message_id, parent_id, role, text``: one row per message, without quotes.

    Ids grow with time. A conversation carries the id of its first message;
    sorted by depth and id, every answer comes after what it answers. Null texts
    count as empty. Messages without text, quotes or id stand alone; rows repeated
    under one id are placed alike.
    """

    @F.pandas_udf(_PARSED)
    def parts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([parse(t) for t in texts], columns=["own", "written", "quoted"])

    scratch = Scratch(messages.sparkSession, "messages")
    parsed = scratch.store(
        in_small_batches(messages).select(F.col(id_col).cast("long").alias("message_id"), F.col(role_col).alias("role"),
                        parts(F.col(text_col)).alias("p")).select("message_id", "role", "p.*"), "parsed")
    threads = reply_levels(answered_messages(parsed.where(F.col("message_id").isNotNull())))
    return parsed.join(threads, "message_id", "left").select(
        F.coalesce("conversation_id", "message_id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0).cast("long")).alias("depth"), "message_id", "parent_id", "role",
        F.col("own").alias("text"))
