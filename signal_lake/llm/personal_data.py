"""Personal data in whole texts, found by expanding around anchors.

One Aho-Corasick pass marks the characters and words that personal data
cannot do without: at-signs, digits, plus signs, schemes and cue words. Around
each mark a small parser finds the exact boundaries and checks the value. Text
without a mark is never looked at again.

Kinds: ``email``, ``ip``, ``card``, ``phone``; ``address``, a link that names a
person (a user before the host, or a mail, phone or chat scheme); ``account``,
an IBAN with right check digits, or a number after a cue word such as
"account".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signal_lake.llm.workers import send_code

KINDS = ("email", "ip", "card", "phone", "address", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"

SCHEMES = ("http://", "https://", "ftp://", "ssh://", "sftp://", "mailto:", "tel:", "sip:", "xmpp:", "skype:")
CUES = ("iban", "account", "acct", "konto", "kontonummer", "cuenta", "compte", "passport", "ssn", "social security")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
DIGITS = re.compile(r"[0-9]+")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NAMED_LINK = re.compile(r"(?:https?|s?ftp|ssh)://[^\s/?#@]+@[A-Za-z0-9.-]+|(?:mailto|sip|xmpp|skype):[A-Za-z0-9._%+-]{3,}(?:@[A-Za-z0-9.-]+)?|tel:\+?[0-9][0-9().-]{6,}", re.I | re.A)
AFTER_CUE = re.compile(r"(?:[ ._-]?(?:no|nr|num|number|nummer|id)\b)?\.?(?: (?:is|was|ist|lautet|est|es))?[ ]?[:=#(]?[ (]{0,2}([A-Z0-9][A-Z0-9 -]{4,40}[A-Z0-9])", re.I | re.A)

#: An IBAN is told by its form and check digits, whatever stands before it.
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30}(?![A-Za-z0-9])")


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark in [*"@+0123456789", *SCHEMES, *CUES]:
        found.add_word(mark, mark)
    found.make_automaton()
    return found


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and all else as it is, so that every place stays where it was."""
    return text.encode().lower().decode()


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def iban(value: str) -> bool:
    """Two letters, two check digits and the account; the whole number leaves 1 when divided by 97."""
    moved = value[4:] + value[:4]
    return bool(re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", value)) and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def iban_at(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The longest IBAN that begins at the start and ends with a group of letters and digits."""
    words = text[start:end]
    for stop in [i for i in range(len(words), 14, -1) if i == len(words) or words[i] in " -"]:
        if iban(re.sub("[ -]", "", words[:stop])):
            return start, start + stop
    return None


def account_after(text: str, end: int) -> tuple[int, int] | None:
    """The account number that follows a cue word: an IBAN, or as many whole groups of digits as have 6 to 17 digits."""
    if not (m := AFTER_CUE.match(text, end)):
        return None
    start, words = m.start(1), m[1].upper()
    if found := iban_at(words, 0, len(words)):
        return start, start + found[1]
    number = re.match(r"[0-9](?:[ -]?[0-9]){5,16}(?![0-9A-Z])", words)
    return (start, start + number.end()) if number else None


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of the text as (kind, start, end) in code points, by kind and start."""
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys((*KINDS, "number"), 0)  # up to where each parser has read
    for last, mark in anchors().iter(lower_ascii(text)):
        at = last - len(mark) + 1
        if mark == "@":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                found["email"].append((start, m.end()))
                done["email"] = m.end()
        elif mark == "+":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                done["phone"] = m.end()
                if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                    found["phone"].append(m.span())
        elif mark.isdigit():
            if at >= done["number"]:
                done["number"] = DIGITS.match(text, at).end()
                if at >= done["ip"] and (m := IP.match(text, at)):
                    done["ip"] = m.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups()):
                        found["ip"].append(m.span())
            if at >= done["card"] and (m := SPACED_DIGITS.match(text, at)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "") if m.end() - at <= 40 else ""
                if 16 <= len(digits) <= 19 and luhn(digits):
                    found["card"].append(m.span())
        elif mark in SCHEMES:
            if at >= done["address"] and (m := NAMED_LINK.match(text, at)):
                found["address"].append(m.span())
                done["address"] = m.end()
        elif at >= done["account"] and not text[at - 1 : at].isalnum() and (span := account_after(text, last + 1)):
            found["account"].append(span)
            done["account"] = span[1]
    cued = list(found["account"])
    for m in IBAN.finditer(text):
        span = iban_at(text, *m.span())
        if span and not any(a < span[1] and span[0] < b for a, b in cued):
            found["account"].append(span)
    return [(kind, *span) for kind in KINDS for span in sorted(found[kind])]


def find(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add all spans of personal data as an array of (kind, start, end), by kind and start.

    Offsets count code points and the end is exclusive. Spans of one kind
    don't overlap; those of two kinds may. A null or empty text has none.
    """
    send_code(df)

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t or "")] for t in texts.to_pylist()], kind)

    return df.withColumn(spans, found(F.col(text)))


def mask_text(text: str) -> str:
    """The text with each stretch of personal data replaced by its kind, as in ``<EMAIL>``."""
    parts, read = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in find_spans(text)):
        if start >= read:
            parts += text[read:start], f"<{kind.upper()}>"
        read = max(read, -end)
    return "".join(parts) + text[read:]


def mask(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in the text column. Null stays null; other columns stay as they are."""
    send_code(df)

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([t and mask_text(t) for t in batch.to_pylist()], pa.string())

    return df.withColumn(text, masked(F.col(text)))


def joined_spans(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined in the order they have."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
