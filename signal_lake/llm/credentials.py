"""Secrets in whole texts: known forms, and strings too novel to be words or code.

Three known forms are always reported: a value assigned to a name such as
"password", an access key id, and a long run of hex digits. Beyond these, each
long string in the line of a sensitive word, or in the line after it, is a candidate. Its novelty is the number of
bytes it adds when its surroundings are compressed with it rather than without
it, by a zstandard compressor whose dictionary and letter frequencies come from
common identifiers and words. Names, paths and placeholders compress well; random
keys don't, and are reported as ``novel``.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signal_lake.llm.personal_data import lower_ascii
from signal_lake.llm.vocabulary import WORDS
from signal_lake.llm.workers import send_code

KINDS = ("assign", "access", "hex", "novel")
SPANS = "array<struct<kind:string,start:int,end:int,novelty:double>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")

BLOCK = 256

ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
SENSITIVE_WORDS = (*ASSIGNED_NAMES, "passphrase", "pwd", "credential", "private key", "access key", "bearer", "authorization", "signature", "client_id", "webhook")

#: Identifiers, key words and placeholders that surround or stand for secrets in source code and settings.
IDENTIFIERS = """
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 xxxxxxxxxxxxxxxx ****************
function return const import from class public static private final void string boolean integer null true false
password username user_name user_id account_id client_id client_secret access_token refresh_token secret_key api_key
private_key public_key access_key_id secret_access_key authorization bearer basic credentials certificate signature
config settings environment production development staging localhost example.com your_password_here your-api-key-here
changeme placeholder undefined application/json content-type text/html charset=utf-8 https://www. http:// .com/ /usr/local/bin
/etc/ssl/certs /var/lib/ /home/user/ connection_string database_url max_connections timeout_seconds get_secret_value
BEGIN PRIVATE KEY END PRIVATE KEY BEGIN CERTIFICATE ssh-rsa AAAAB3NzaC1yc2E
"""


@lru_cache(maxsize=1)
def sensitive_words() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in SENSITIVE_WORDS:
        found.add_word(word, word)
    found.make_automaton()
    return found


def made_of(words: list[str], rng: random.Random) -> str:
    """A name, path, phrase or constant of several words, at times with a number and a time."""
    chosen = rng.choices(words, k=rng.randrange(4, 14))
    kind = rng.randrange(8)
    text = " _-/."[kind].join(chosen) if kind < 5 else "".join(w.capitalize() for w in chosen) if kind < 7 else "_".join(chosen).upper()
    return text if rng.random() < 0.7 else f"{text} {rng.randrange(10000)} 20{rng.randrange(10, 40)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}T{rng.randrange(24):02}:00:00.000"


@lru_cache(maxsize=4)
def compressor(dictionary: str) -> tuple[zstandard.ZstdCompressor, bytes]:
    """A compressor trained on names made of common words and the dictionary's, and a lead for what it compresses.

    The lead stands in the dictionary. It keeps short inputs compressible as a
    whole, since those that aren't would be stored as they are, names included.
    """
    rng, words = random.Random(2), WORDS + dictionary.split()
    samples = [made_of(words, rng).encode() for _ in range(4000)] + [x.encode() for x in dictionary.splitlines() if len(x) >= 8] * 40
    trained = zstandard.train_dictionary(40_000, samples, k=64, d=6, level=3).as_bytes()
    primer = zstandard.ZstdCompressionDict(trained)
    primer.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False), trained[-400:]


def novelty(text: str, start: int, end: int, dictionary: str = IDENTIFIERS, around: int = 200) -> float:
    """Compressed bytes that the string adds to its surroundings, for each of its own bytes."""
    before, value, after = text[max(0, start - around) : start], text[start:end], text[end : end + around]
    primed, lead = compressor(dictionary)
    size = lambda x: len(primed.compress(lead + x.encode()))
    return max(0, size(before + after + value) - size(before + after)) / len(value.encode())


def highest_novelty(text: str, start: int, end: int, dictionary: str = IDENTIFIERS) -> float:
    """The novelty of the string, or of its most novel part if it has several blocks of 256 characters.

    The blocks are equally long, so that none is too short to be measured well.
    """
    blocks = max(1, -(-(end - start) // BLOCK))
    cuts = [start + (end - start) * k // blocks for k in range(blocks + 1)]
    return max(novelty(text, a, b, dictionary) for a, b in zip(cuts, cuts[1:]))


def lines_with_next(text: str, places: list[int]) -> Iterator[tuple[int, int]]:
    """The lines at ascending places and the line after each, every line once."""
    read = -1
    for place in places:
        for _ in range(2):
            end = text.find("\n", place)
            end = len(text) if end < 0 else end
            if end > read:
                yield text.rfind("\n", 0, place) + 1, end
                read = end
            place = end + 1
            if place >= len(text):
                break


def find_spans(text: str, dictionary: str = IDENTIFIERS, least_novelty: float = 0.78) -> list[tuple[str, int, int, float]]:
    """All spans as (kind, start, end, novelty), by start and kind; offsets count code points."""
    words = [(last, word) for last, word in sensitive_words().iter(lower_ascii(text))]
    known = [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        known += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if any(word in ASSIGNED_NAMES for _, word in words):
        known += [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found = [(kind, start, end, highest_novelty(text, value, end, dictionary)) for kind, start, end, value in known]

    known.sort(key=lambda s: s[1])
    starts, ends = [s[1] for s in known], list(accumulate((s[2] for s in known), max))
    for start, end in lines_with_next(text, [last for last, _ in words]):
        for m in CANDIDATE.finditer(text, start, end):
            earlier = bisect_left(starts, m.end())
            if not (earlier and ends[earlier - 1] > m.start()):
                rate = highest_novelty(text, *m.span(), dictionary)
                if rate >= least_novelty:
                    found.append(("novel", *m.span(), rate))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find(df: DataFrame, text: str = "text", spans: str = "spans", dictionary: str = IDENTIFIERS) -> DataFrame:
    """Add all secrets of the text as an array of (kind, start, end, novelty), by start and kind.

    The end is exclusive. Spans of one kind don't overlap. A null or empty
    text has none. Texts are read whole; a long value has the novelty of its
    most novel part.
    """
    send_code(df)

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "novelty")
        kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int32(), pa.int32(), pa.float64())))))
        return pa.array([[dict(zip(names, s)) for s in find_spans(t or "", dictionary)] for t in texts.to_pylist()], kind)

    return df.withColumn(spans, found(F.col(text)))
