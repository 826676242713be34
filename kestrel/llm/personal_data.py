"""Personal data in text, found even when it is disguised.

Plain identifiers are found in the text as it is. Disguised ones are found in a rewritten
text: small transducers turn look-alike characters, spelled-out digits and "at"/"dot"
disguises into the plain characters they stand for, and remember every edit, so that what
is found there can be traced back to a span of the original characters.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match can only begin where a run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Digits as they are spelled in English, French, German and Spanish, from zero to nine.
_SPELLED = """
zero one two three four five six seven eight nine
zéro un deux trois quatre cinq six sept huit neuf
null eins zwei drei vier fünf sechs sieben acht neun
cero uno dos tres cuatro cinco seis siete ocho nueve
"""
_DIGIT_OF = {word: str(n) for line in _SPELLED.split("\n") for n, word in enumerate(line.split())}
_DIGIT = "(?:" + "|".join(sorted(_DIGIT_OF, key=len, reverse=True)) + ")"
_DOT_WORDS = "dot|punto|punkt|point"
# Cyrillic and Greek letters that look like Latin ones, each followed by its likeness.
_LOOK_ALIKES = (
    "аa еe оo рp сc уy хx іi јj ѕs ԁd һh ӏl ԛq ԝw АA ВB ЕE КK МM НH ОO РP СC ТT УY ХX ІI ЈJ ЅS "
    "αa οo νv ρp ιi κk τt υu ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX"
)


def _plain_characters() -> dict[int, str]:
    """One plain character for each look-alike: letters above, wide and mathematical forms, foreign digits."""
    plain = {ord(pair[0]): pair[1] for pair in _LOOK_ALIKES.split()}
    for code in [*range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)]:
        form = unicodedata.normalize("NFKC", chr(code))
        if len(form) == 1 and form.isascii():
            plain[code] = form
    for code in range(0x0660, 0x1FBFA):
        digit = unicodedata.decimal(chr(code), None)
        if digit is not None:
            plain[code] = str(digit)
    return plain | {0x2024: ".", 0xFF61: ".", 0x3002: ".", 0x2010: "-", 0x2011: "-", 0x2012: "-", 0x2013: "-", 0xA0: " "}


_PLAIN = _plain_characters()


class Rewritten:
    """A rewritten text that can trace its spans back to the text it was made from."""

    def __init__(self, text: str, source: Rewritten | None = None, edits: list[tuple[int, int, int, int]] | None = None):
        self.text, self.source = text, source
        self.edits = edits or []  # start and end here, start and end in the source
        self.starts = [e[0] for e in self.edits]

    def apply(self, pattern: re.Pattern[str], new: Callable[[re.Match[str]], str | None]) -> Rewritten:
        """Replace the matches for which ``new`` gives a string."""
        pieces, edits, last, length = [], [], 0, 0
        for m in pattern.finditer(self.text):
            put = new(m)
            if put is None:
                continue
            pieces += [self.text[last : m.start()], put]
            length += m.start() - last
            edits.append((length, length + len(put), *m.span()))
            length += len(put)
            last = m.end()
        if not edits:
            return self
        return Rewritten("".join(pieces) + self.text[last:], self, edits)

    def _position(self, at: int, end: bool) -> int:
        k = bisect_right(self.starts, at - end) - 1
        if k < 0:
            return at
        here_start, here_end, start, stop = self.edits[k]
        if at - end < here_end:  # inside an edit: its whole source belongs to the span
            return stop if end else start
        return at - here_end + stop

    def original(self, span: Span) -> Span:
        at: Rewritten | None = self
        while at is not None and at.source is not None:
            span = at._position(span[0], False), at._position(span[1], True)
            at = at.source
        return span

    def edited(self, start: int, end: int) -> bool:
        """Whether an edit of the last rewriting lies within the span."""
        k = bisect_right(self.starts, start - 1)
        return k < len(self.starts) and self.starts[k] < end


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Identifiers written plainly, leftmost first and without overlaps within a kind."""
    emails: list[Span] = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            emails.append((start, last))
        at = text.find("@", max(at + 1, last))
    ips = [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    cards = [m.span() for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and _luhn(d)]
    phones = [m.span() for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15] if "+" in text else []
    return {"email": emails, "ip": ips, "card": cards, "phone": phones}


_INVISIBLE = re.compile("[­​-‏⁠-⁤﻿]+")
_SPELLED_RUN = re.compile(rf"\b(?:{_DIGIT}|[0-9]+)(?:(?:[\s,.()+-]{{1,3}}|\s(?:{_DOT_WORDS})\s)(?:{_DIGIT}|[0-9]+)\b){{3,}}", re.I)
_SPELLED_DIGIT = re.compile(rf"\b{_DIGIT}\b(?:[\s,-]+(?={_DIGIT}\b))?", re.I)
_PLUS = re.compile(r"\bplus\s+(?=[0-9])", re.I)
_DOT = re.compile(rf"\s?[\[({{<]\s?(?:{_DOT_WORDS}|\.)\s?[\])}}>]\s?|(?<=\w)\s(?:{_DOT_WORDS})\s(?=\w)", re.I)
_BRACKET_AT = re.compile(r"\s?[\[({<]\s?(?:at|arroba|@)\s?[\])}>]\s?|\s@\s|(?<=@)\s(?=\w)", re.I)
_BARE_AT = re.compile(r"\s(?:at|arroba)\s(?=[A-Za-z0-9-]+\.[A-Za-z0-9-])", re.I)


_BEYOND_LATIN = re.compile("[\xa0\u0370-\U0010ffff]")  # where all look-alikes are
_BRACKET = re.compile(r"[\[({<]")
_DOTS, _ATS = frozenset(_DOT_WORDS.split("|")), frozenset(["at", "arroba"])


def _undisguised(text: str) -> Rewritten:
    """Apply the transducers; each looks first whether the text has any of its words or signs."""
    now = Rewritten(text)
    if not text.isascii():
        if _BEYOND_LATIN.search(text):  # character for character, so positions stay
            now = Rewritten(text.translate(_PLAIN), now)
        now = now.apply(_INVISIBLE, lambda m: "")
    lowered = now.text.lower()
    for sign in ",.-()+[]{}<>":
        lowered = lowered.replace(sign, " ")
    words = lowered.split()
    bracket = _BRACKET.search(now.text) is not None

    def digits(run: re.Match[str]) -> str | None:
        new = _SPELLED_DIGIT.sub(lambda m: _DIGIT_OF[re.match(r"\w+", m[0])[0].lower()], run[0])
        return new if len(_SPELLED_DIGIT.findall(run[0])) > 1 else None  # "un" and "six" are also plain words

    if sum(map(_DIGIT_OF.__contains__, words)) > 1:
        now = now.apply(_SPELLED_RUN, digits).apply(_PLUS, lambda m: "+")
    dotted = now if not bracket and _DOTS.isdisjoint(words) else now.apply(_DOT, lambda m: ".")

    def bare_at(m: re.Match[str]) -> str | None:
        """Prose has "at" too: the domain must be disguised as well, or the name not be a mere word."""
        domain = _DOMAIN.match(dotted.text, m.end())
        start = m.start()
        while start > 0 and m.start() - start < 64 and dotted.text[start - 1] in _LOCAL:
            start -= 1
        if start == m.start():
            return None
        hidden = dotted is not now and dotted.edited(domain.start(), domain.end())
        return "@" if hidden or re.search(r"[0-9._%+-]\w", dotted.text[start : m.start()]) else None

    joined_up = dotted if _ATS.isdisjoint(words) else dotted.apply(_BARE_AT, bare_at)
    return joined_up.apply(_BRACKET_AT, lambda m: "@") if bracket or "@" in joined_up.text else joined_up


def disguised_spans(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans of identifiers that only the rewritten text shows, or shows in full."""
    rewritten = _undisguised(text)
    if rewritten.source is None:
        return {kind: [] for kind in KINDS}
    found = {}
    for kind, spans in plain_spans(rewritten.text).items():
        known, starts = plain[kind], [s for s, _ in plain[kind]]
        found[kind] = []
        for start, end in map(rewritten.original, spans):
            k = bisect_right(starts, start) - 1
            if k < 0 or known[k][1] < end:  # not within a plain one
                found[kind].append((start, end))
    return found


def joined(spans: dict[str, list[Span]]) -> str:
    """``kind:start:end`` for each span, by kind and start, with commas between."""
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(spans[kind]))


def redacted(text: str) -> str:
    """The text with every identifier replaced by its kind in angle brackets."""
    plain = plain_spans(text)
    hidden = disguised_spans(text, plain)
    pieces, last = [], 0
    for start, end, kind in sorted((s, -e, k) for k in KINDS for s, e in plain[k] + hidden[k]):
        if -end > last:
            pieces += [text[last : max(start, last)], f"<{kind}>" if start >= last else ""]
            last = -end
    return "".join(pieces) + text[last:]


def personal_data(text: str | Column) -> Column:
    """A struct of what a text column holds.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the plain identifiers, ``plain``
    and ``spans`` list the plain and all spans (code points, end exclusive), and
    ``n_disguised`` counts those that only rewriting shows. Null is the empty text.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, n_disguised long, plain string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain = plain_spans(text or "")
            hidden = disguised_spans(text or "", plain)
            every = {kind: plain[kind] + hidden[kind] for kind in KINDS}
            rows.append((*[len(plain[k]) for k in KINDS], sum(map(len, hidden.values())), joined(plain), joined(every)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "n_disguised", "plain", "spans"])

    return find(F.col(text) if isinstance(text, str) else text)


def without_personal_data(text: str | Column) -> Column:
    """A text column with identifiers replaced by ``<email>``, ``<ip>``, ``<card>`` and ``<phone>``; null stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else redacted(t) for t in texts], dtype=object)

    return redact(F.col(text) if isinstance(text, str) else text)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card numbers and phone numbers."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data("text").alias("found"))
    counts = [F.col(f"found.n_{kind}").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("found.plain", 256).alias("base_sha256"), "found.spans", "found.n_disguised")
