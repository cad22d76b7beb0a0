"""Allow and block rules for URLs as one bit-parallel automaton of wildcard patterns.

Every pattern is a row of bits, one for each of its characters; all patterns
lie side by side in a few machine words. Reading one character moves all
patterns on at once with a shift and a mask (Shift-And), and numpy does so for
a whole batch of URLs.

In a pattern ``*`` stands for any characters but ``/``, ``**`` for any at all.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signal_lake.llm.workers import send_code

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules of host and start of path, with their verdicts; subdomains are included and the longest rule wins.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Sites that no rule names are blocked if their host or path matches one of these.
BLOCKED = tuple(f"**{word}**" for word in ("spam", "casino", "-bets", "free-prize", "porn", "xxx", "malware", "phishing"))


class Patterns:
    """Shift-And masks of many wildcard patterns."""

    def __init__(self, patterns: tuple[str, ...]):
        accepts, loops, starts, ends = [], [], [], []
        for pattern in patterns:
            starts.append(len(accepts))
            accepts.append(None)
            loops.append("")
            for part in pattern.replace("**", "\0").encode():
                if part in b"*\0":
                    loops[-1] = "any" if part == 0 or loops[-1] == "any" else "segment"
                else:
                    accepts.append(part)
                    loops.append("")
            ends.append(len(accepts) - 1)
        words = len(accepts) // 64 + 1
        bit = lambda i: (i // 64, np.uint64(1 << (i % 64)))
        self.step, self.stay = np.zeros((2, 256, words), np.uint64)
        self.start = np.zeros(words, np.uint64)
        for i, (byte, loop) in enumerate(zip(accepts, loops)):
            word, mask = bit(i)
            if byte is not None:
                self.step[byte, word] |= mask
            if loop:
                self.stay[:, word] |= mask
                if loop == "segment":
                    self.stay[ord("/"), word] &= ~mask
        for i in starts:
            self.start[i // 64] |= bit(i)[1]
        self.ends = [bit(i) for i in ends]

    def match(self, urls: list[str]) -> np.ndarray:
        """Whether each URL (row) matches each pattern (column) as a whole."""
        texts = [u.encode() for u in urls]
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        letters = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        states = np.tile(self.start, (len(texts), 1))
        still = len(texts)
        for at in range(int(lengths.max(initial=0))):
            while lengths[order[still - 1]] <= at:
                still -= 1
            letter, state = letters[begins[:still] + at], states[:still]
            moved = state << np.uint64(1)
            moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
            states[:still] = moved & self.step[letter] | state & self.stay[letter]
        found = np.zeros((len(texts), len(self.ends)), bool)
        for k, (word, mask) in enumerate(self.ends):
            found[order, k] = (states[:, word] & mask) != 0
        return found


@lru_cache(maxsize=4)
def compiled(patterns: tuple[str, ...]) -> Patterns:
    return Patterns(patterns)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge(df: DataFrame, url: str = "url", rules: dict[str, str] | None = None, blocked: tuple[str, ...] = BLOCKED) -> DataFrame:
    """Add host, path, the longest fitting rule and the verdict ``allow`` or ``block``.

    Where no rule fits, ``rule`` is null and the URL is blocked if it matches
    one of the ``blocked`` patterns; these see an empty path as ``/``, which is
    the same address. A null or malformed URL fits no rule and is allowed. URLs
    of any length are read in full.
    """
    rules = RULES if rules is None else rules
    longest = sorted(rules, key=len, reverse=True)
    patterns = (*(f"{r}**" for r in longest), *(f"*.{r}**" for r in longest))
    send_code(df)

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judged(urls: pa.Array) -> pa.Array:
        urls = urls.to_pylist()
        found = compiled(patterns).match(urls)
        n = len(longest)
        fits = found[:, :n] | found[:, n : 2 * n]
        first = np.where(fits.any(1), fits.argmax(1), -1) if n else np.full(len(found), -1)
        other = compiled(blocked).match([u + "/" if u and "/" not in u else u for u in urls]).any(1)
        names = [longest[k] if k >= 0 else None for k in first]
        verdicts = [rules[r] if r else "block" if bad else "allow" for r, bad in zip(names, other)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(verdicts, pa.string())], ["rule", "verdict"])

    host, path = url_parts(F.col(url))
    parted = df.withColumns({"host": host, "path": path})
    return parted.withColumn("__judged", judged(F.concat("host", "path"))).withColumns(
        {"rule": F.col("__judged.rule"), "verdict": F.col("__judged.verdict")}
    ).drop("__judged")
