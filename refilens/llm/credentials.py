"""Finding leaked credentials, and linking the parts of those that come in several.

Some secrets give themselves away: an assignment to a word like ``password``, a
cloud access key, a long hexadecimal string. Others only mean something together:
a user name, a random-looking string and an address. Such weak parts are reported
only where their complements stand within the same stretch of text. The parts of
a document are matched as sorted intervals, so a document full of them takes no
more than a sort.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refilens.llm.batches import in_small_batches
from refilens.sources.tables import read_table

SCOPE_CHARS = 200  # how far apart the parts of one credential may be

KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_IDENTIFIER = re.compile(r"""\b(?:user(?:_?name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?"""
                         r"[A-Za-z0-9@+_.-]{3,}", re.ASCII | re.IGNORECASE)
_KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}")
_ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+|\bhost[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9.-]+",
                       re.ASCII | re.IGNORECASE)

Span = tuple[int, int, int]  # start, kind, end


def certain_spans(text: str) -> list[Span]:
    """Secrets that need no context."""
    return sorted([(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
                  + [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
                  + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


class _Near:
    """Whether any of some intervals comes within reach of another one."""

    def __init__(self, spans: list[Span], reach: int):
        self.reach, self.starts, self.furthest, end = reach, [], [], -1
        for start, _, stop in sorted(spans):
            end = max(end, stop)
            self.starts.append(start)
            self.furthest.append(end)

    def __call__(self, span: Span) -> bool:
        before = bisect_left(self.starts, span[2] + self.reach)
        return before > 0 and self.furthest[before - 1] > span[0] - self.reach


def linked_spans(text: str, certain: list[Span], reach: int = SCOPE_CHARS) -> list[Span]:
    """Weak parts whose complements are near: identifier and secret need each other, an endpoint needs both."""
    identifiers = [(m.start(), 3, m.end()) for m in _IDENTIFIER.finditer(text)]
    known_ids = [s for s in certain if s[1] == 1]
    if not identifiers and not known_ids:
        return []
    known = _Near(certain, 0)
    keys = [s for m in _KEY.finditer(text) if not known(s := (m.start(), 4, m.end()))]
    near_id = _Near(identifiers + known_ids, reach)
    near_secret = _Near(keys + [s for s in certain if s[1] != 1], reach)
    endpoints = [(m.start(), 5, m.end()) for m in _ENDPOINT.finditer(text)] if near_secret.starts else []
    return ([s for s in identifiers if near_secret(s)] + [s for s in keys if near_id(s)]
            + [s for s in endpoints if near_id(s) and near_secret(s)])


def credential_spans(text_col: str = "text", reach: int = SCOPE_CHARS) -> Column:
    """Array of ``kind, start, end`` in code points, end exclusive, by start and kind; empty for a null text."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            certain = certain_spans(text or "")
            every = sorted(certain + linked_spans(text or "", certain, reach))
            found.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in every])
        return pd.Series(found, dtype="object")

    return spans(F.col(text_col))


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, found``: one row per input row, with the spans of all credentials in its whole text."""
    return in_small_batches(docs).select(F.col(id_col).alias("doc_id"), credential_spans(text_col).alias("found"))


def document_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many certain secrets of each kind, a digest of their places, and all spans."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter(found, lambda s: s["kind"].isin(*kinds))

    found, base = F.col("found"), KINDS[:3]
    return find_credentials(read_table(spark, root, "documents")).select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(joined(of_kinds(*base)), 256).alias("base_sha256"),
        joined(found).alias("spans"))
