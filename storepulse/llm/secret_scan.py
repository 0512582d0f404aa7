"""Finds secrets in texts: by their form, and by the names they are assigned to.

Source code and configuration are read as assignments, ``name = literal``.
Constants are propagated: a name that was given a literal stands for it
wherever it is assigned on, also under a different name. A literal counts as a
secret if one of the names it reaches is sensitive and it looks like a
credential rather than a word or a placeholder.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "named")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: A name, an assignment operator, then a quoted literal or a bare value. A name starts only where none goes on.
BINDING = re.compile(
    r"""(?<![\w$.-])([\w$.-]++)["'\]]*+[ \t]*+(?:=>|:=|=(?!=)|:)[ \t]*+"""
    r"""(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([^\s"',;(){}\[\]]++))""")
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
REFERENCE = re.compile(r"\$?\{?([A-Za-z_$][\w$.]*)\}?")

#: Parts of names, and how much each says that the value is secret.
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3, "credentials": 3, "token": 2,
             "apikey": 3, "private": 1, "access": 1, "auth": 2, "key": 1, "api": 1, "signing": 1, "encryption": 1, "bearer": 2}
PLACEHOLDER = re.compile(r"example|changeme|placeholder|your|dummy|xxx|\*\*\*|<|\$\{|%\(", re.IGNORECASE)
LEAST_SCORE = 5


def scan_text(text: str | None) -> list[tuple[int, int, str]]:
    """``start``, ``end`` (in code points, exclusive) and kind of each secret, by start and then by kind."""
    if not text:
        return []
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [(*span, "named") for span in _named_literals(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def _named_literals(text: str) -> set[tuple[int, int]]:
    """Spans of literals that reach a sensitive name and look like a credential."""
    literals: dict[str, tuple[int, int]] = {}  # what each name stands for at this point of the text
    scores: dict[tuple[int, int], int] = {}
    found = set()
    for m in BINDING.finditer(text):
        name, group = m[1].lstrip("0123456789.-"), m.lastindex
        value, span = m[group], m.span(group)
        reference = REFERENCE.fullmatch(value)
        if group == 4 and reference and reference[1] in literals:
            span = literals[reference[1]]
        if not name:
            continue
        literals[name] = span
        if sensitive := _name_score(name):
            if span not in scores:
                scores[span] = _literal_score(text[slice(*span)])
            if sensitive + scores[span] >= LEAST_SCORE:
                found.add(span)
    return found


def _name_score(name: str) -> int:
    return sum(SENSITIVE.get(part.lower(), 0) for part in NAME_PARTS.findall(name))


def _literal_score(value: str) -> int:
    """Up to 4: for length, mixed kinds of characters and entropy; 0 for placeholders and short values."""
    if len(value) < 8 or PLACEHOLDER.search(value) or re.search(r"\s", value):
        return 0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(kind, value)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return (len(value) >= 16) + (kinds >= 2) + (entropy >= 2.5) + (entropy >= 3.5)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``secrets`` of every document: an array of ``start``, ``end`` and ``kind``.

    Whole texts are read, one at a time, where they lie: nothing is shuffled.
    Null and empty texts have an empty array; repeated rows and null ids stay.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"].astype("Int64"), "secrets": [
                [{"start": s, "end": e, "kind": k} for s, e, k in scan_text(text)] for text in frame["text"]]})

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInPandas(
        scan, "id long, secrets array<struct<start: long, end: long, kind: string>>").withColumnRenamed("id", id_column)


def spans_text(secrets: list[tuple[int, int, str]]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in secrets)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
