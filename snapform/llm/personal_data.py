"""Finds personal data in texts, disguised or not, at its place in the source.

Plain identifiers are matched in the text as it stands. Disguises are undone by a
transducer: one pass replaces lookalike characters, runs of spelled digits and
"at"/"dot" marks, and notes where every replaced piece came from. Identifiers matched in
the rewritten text are mapped back to source characters, and reported if they owe
something to a replacement.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from snapform.llm.spans import SPAN_TYPE, as_arrow

KINDS = ("email", "ip", "card", "phone")

# A whole run of local-part characters, with the domain if one follows: a run without
# a domain is skipped at once, so long runs take linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip(
    "асԁеһіјӏорԛѕԝхуАВЕНІЈКМОРЅТХУαοργΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "acdehijlopqswxyABEHIJKMOPSTXYaopyABEZHIKMNOPTYX",
    strict=True,
))
# Full-width forms of the printable ASCII characters lie at a fixed distance.
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}

DIGIT_WORD = "(?a:" + "|".join(DIGIT_WORDS) + ")"  # no other letters that fold to ASCII ones, such as \u017f
BLANKS = r"(?:(?<!\s)\s+)?"  # a run is only tried from its start, so long ones take linear time
BARE_DOT = r"\s+dot\s+"
MARKED_DOT = rf"{BLANKS}[\[({{<]\s*dot\s*[\])}}>]\s*"
DISGUISE = re.compile(
    rf"(?P<at>{BLANKS}[\[({{<]\s*at\s*[\])}}>]\s*|(?<!\s)\s+at\s+(?=[a-z0-9-]+(?:{BARE_DOT}|{MARKED_DOT})[a-z0-9]))"
    rf"|(?P<dot>{MARKED_DOT}|(?<=[a-z0-9]){BARE_DOT}(?=[a-z0-9]))"
    rf"|(?P<digits>\b{DIGIT_WORD}(?:[\s-]+{DIGIT_WORD})*\b)"
    rf"|(?P<like>(?-i:[{''.join(map(re.escape, LOOKALIKES))}]))",
    re.IGNORECASE,
)
LOOKALIKE = re.compile(f"[{''.join(map(re.escape, LOOKALIKES))}]")
# A spelled digit next to another digit, spelled or not.
SPELLED = re.compile(
    rf"\b{DIGIT_WORD}\b[\s().-]*(?:[0-9]|{DIGIT_WORD}\b)|[0-9][\s().-]*\b{DIGIT_WORD}\b", re.IGNORECASE
)
LONG_RUN = 3
AT_MARK = re.compile(r"at\s*[\])}>]")


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """Plain identifiers by kind and then start."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in EMAIL.finditer(text) if m[1]]
    if "." in text:
        for m in IP.finditer(text):
            if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = re.sub("[ -]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [
            ("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15
        ]
    return found


def normalise(text: str, marks: list[re.Match]) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text with the disguises `marks` undone, and its replaced pieces in order as
    (start, end) there and (start, end) in the source."""
    out, pieces, at, length = [], [], 0, 0
    for m in marks:
        kind = m.lastgroup
        if kind == "digits":
            new = "".join(DIGIT_WORDS[w.lower()] for w in re.findall("[A-Za-z]+", m[0]))
        else:
            new = {"at": "@", "dot": "."}.get(kind) or LOOKALIKES[m[0]]
        start = length + m.start() - at
        out += [text[at : m.start()], new]
        pieces.append((start, start + len(new), *m.span()))
        at, length = m.end(), start + len(new)
    return "".join(out) + text[at:], pieces


def disguised(text: str) -> list[tuple[str, int, int]]:
    """Source spans of the identifiers that only show once disguises are undone.

    A number word beside an identifier can spoil it, as in "one 4111 one one one
    ...". So what shows with long runs of spelled digits alone counts too, unless it
    overlaps what shows with all."""
    marks = list(DISGUISE.finditer(text))
    found = revealed(text, marks)
    long = [m for m in marks if m.lastgroup != "digits" or len(re.findall("[A-Za-z]+", m[0])) >= LONG_RUN]
    if len(long) < len(marks):
        ends = {kind: [x[2] for x in found if x[0] == kind] for kind in KINDS}
        starts = {kind: [x[1] for x in found if x[0] == kind] for kind in KINDS}
        found += [
            x for x in revealed(text, long) if bisect_right(ends[x[0]], x[1]) == bisect_right(starts[x[0]], x[2] - 1)
        ]
    return found


def revealed(text: str, marks: list[re.Match]) -> list[tuple[str, int, int]]:
    """Source spans of the identifiers that owe something to the disguises `marks`."""
    plain, pieces = normalise(text, marks)
    if not pieces:
        return []
    starts = [p[0] for p in pieces]

    def source(at: int, end: bool) -> int:
        """Source position of a boundary; one inside a piece goes to the piece's edge."""
        i = bisect_right(starts, at - end) - 1
        if i < 0:
            return at
        _, new_end, old_start, old_end = pieces[i]
        return old_end + at - new_end if at >= new_end else old_end if end else old_start

    found = []
    for kind, start, end in identifiers(plain):
        i = bisect_right(starts, end - 1) - 1
        if i >= 0 and pieces[i][1] > start:
            found.append((kind, source(start, False), source(end, True)))
    return found


def may_be_disguised(text: str) -> bool:
    """A cheap test that every disguised identifier passes."""
    low = text.lower()
    return (
        "dot" in low
        or (any(c in low for c in "])}>") and AT_MARK.search(low) is not None)
        or (not text.isascii() and LOOKALIKE.search(text) is not None)
        or SPELLED.search(text) is not None
    )


def find_in_text(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The plain identifiers of one text, and these with the disguised ones; both by
    kind and then start."""
    plain = identifiers(text) if text else []
    if not text or not may_be_disguised(text):
        return plain, plain
    every = dict.fromkeys(plain + disguised(text))
    return plain, sorted(every, key=lambda x: (KINDS.index(x[0]), x[1], x[2]))


@arrow_udf(StructType().add("plain", SPAN_TYPE).add("every", SPAN_TYPE))
def find_personal_data(texts: pa.Array) -> pa.Array:
    """Spans of personal data in a text column: the undisguised ones as `plain`, all as
    `every`. Both are empty for a null or empty text."""
    found = [find_in_text(t.as_py()) for t in texts]
    return pa.StructArray.from_arrays([as_arrow([x[i] for x in found]) for i in (0, 1)], ["plain", "every"])
