"""Finds credentials in texts and links their parts.

Some parts are telling by themselves: an assignment to a name such as `password`, an
access key id, a long hexadecimal run. Others are weak: a URL, a user name, or a run of
mixed letters and digits, may be anything. Weak parts are reported only if the parts that
complete a credential stand in the same scope (a block of text without an empty line): a
bare secret needs an identifier, a user name, client id or temporary key id needs a
secret, an endpoint needs both. The user and password in a URL are such parts. A reach in
characters can narrow the scope. Nearness is an interval join: the parts of each role are kept sorted by
position and each weak part looks up its neighbours, so no pairs are formed.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from snapform.llm.spans import SPAN_TYPE, as_arrow

STRONG_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("secret", "endpoint", "identity")
REACH = 300

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
BARE_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}(?![A-Za-z0-9+/_-])")
ENDPOINT = re.compile(r"(?<![A-Za-z0-9_+])[a-z][a-z0-9+]+://[^\s\"'<>]{4,}")
PLAIN_NAME = re.compile(r"[A-Z]?[a-z]*(?:[._-][A-Za-z]?[a-z]*)*[0-9.]*")
IDENTITY = re.compile(
    r"""\bASIA[A-Z0-9]{14,}|(?<![A-Za-z])(?i:client[_-]?id|user(?:[_-]?(?:name|id))?|login|account[_-]?(?:name|id))"""
    r"""["']?\x20*[:=]\x20*["']?[^\s"'<>,;&]+""",
    re.ASCII,
)
USER_INFO = re.compile(r"""(?<=://)([^\s"'<>/?#:@]+)(?::([^\s"'<>/?#@]+))?@""")
EMPTY_LINE = re.compile(r"\n[ \t\r]*\n")

ROLES = {"assign": "secret", "hex": "secret", "secret": "secret", "access": "identifier", "identity": "identifier", "endpoint": "endpoint"}
NEEDS = {"secret": ("identifier",), "endpoint": ("identifier", "secret"), "identity": ("secret",)}


def strong_parts(text: str) -> list[tuple[str, int, int]]:
    """Spans that count by themselves, by start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], STRONG_KINDS.index(x[0])))


def clear_of(taken: list[tuple[str, int, int]]) -> Callable[[re.Match], bool]:
    """Whether a match overlaps none of the parts."""
    taken = sorted(taken, key=lambda x: x[1])
    starts, ends = [x[1] for x in taken], list(accumulate((x[2] for x in taken), max))

    def clear(m: re.Match) -> bool:
        i = bisect_right(starts, m.end() - 1)
        return not i or ends[i - 1] <= m.start()

    return clear


def identities(text: str, strong: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """User names, client ids and temporary key ids that overlap no strong part, and the
    users in URLs with their passwords, which are secrets."""
    clear, found = clear_of(strong), []
    if ":" in text or "=" in text or "ASIA" in text:
        found += [("identity", *m.span()) for m in IDENTITY.finditer(text) if clear(m)]
    if "://" in text and "@" in text:
        for m in USER_INFO.finditer(text):
            found.append(("identity", *m.span(1)))
            if m[2]:
                found.append(("secret", *m.span(2)))
    return found


def is_path(run: str) -> bool:
    """Whether a run is a file path: at least half of it are plain names between slashes."""
    names = run.split("/")
    return len(names) > 2 and 2 * sum(len(x) for x in names if PLAIN_NAME.fullmatch(x)) >= len(run) - len(names) + 1


def weak_parts(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Endpoints, and bare secrets that overlap neither these nor the known parts; bare
    secrets mix cases and digits and are no file paths."""
    found = [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    clear = clear_of(known + found)
    for m in BARE_SECRET.finditer(text):
        if clear(m) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[0-9]", m[0]) and not is_path(m[0]):
            found.append(("secret", *m.span()))
    return found


def linked(text: str, parts: list[tuple[str, int, int]], reach: int | None) -> list[tuple[str, int, int]]:
    """Those weak parts that have every role they need in the same scope, and within
    `reach` characters if that is given."""
    breaks = [m.start() for m in EMPTY_LINE.finditer(text)]
    index = defaultdict(list)
    for kind, start, end in sorted(parts, key=lambda x: x[1]):
        index[bisect_right(breaks, start), ROLES[kind]].append((start, end))
    lookup = {
        key: ([s for s, _ in own], list(accumulate((e for _, e in own), max))) for key, own in index.items()
    }

    def near(role: str, start: int, end: int) -> bool:
        starts, ends = lookup.get((bisect_right(breaks, start), role), ((), ()))
        if reach is None:
            return len(starts) > 0
        i = bisect_right(starts, end + reach)
        return i > 0 and ends[i - 1] >= start - reach

    return [x for x in parts if x[0] in WEAK_KINDS and all(near(role, x[1], x[2]) for role in NEEDS[x[0]])]


def find_in_text(text: str | None, reach: int | None = REACH) -> list[tuple[str, int, int]]:
    """All reported spans of one text, by start and then kind (strong kinds first)."""
    if not text:
        return []
    strong = strong_parts(text)
    known = strong + identities(text, strong)
    if not any(ROLES[x[0]] == "identifier" for x in known):
        return strong  # every weak part needs an identifier, or is one
    weak = linked(text, known + weak_parts(text, known), reach)
    order = STRONG_KINDS + WEAK_KINDS
    return sorted(strong + weak, key=lambda x: (x[1], order.index(x[0])))


def find_credentials(text: Column, reach: int | None = None) -> Column:
    """Spans of credentials in a text column; empty for a null or empty text. Their parts
    are linked over the whole scope unless a reach is given."""

    @arrow_udf(SPAN_TYPE)
    def found(texts: pa.Array) -> pa.Array:
        return as_arrow([find_in_text(t, reach) for t in texts.to_pylist()])

    return found(text)
