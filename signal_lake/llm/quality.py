"""Quality rules over whole texts, applied as a cascade of the cheapest useful rule first.

All rules are DataFrame expressions. A bounded sample shows how long each rule
takes and how many texts it rejects; rules are then tried in order of
rejections per second, and a text rejected by one is not shown to the next.
The order changes only the speed: a text is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
SAMPLE_TEXTS, SAMPLE_CHARS = 300, 50_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Measures:
    """Counts over one text by name, as expressions that are built when a rule asks for them."""

    def __init__(self, text: Column, words: Column, known: dict[str, Column] | None = None):
        self.text, self.words, self.known = text, words, known or {}

    def __getitem__(self, name: str) -> Column:
        return self.known[name] if name in self.known else getattr(self, name)().cast("long")

    def lines(self) -> Column:
        return F.filter(F.split(self.text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))

    def n_words(self) -> Column:
        return F.size(self.words)

    def word_chars(self) -> Column:
        return F.length(F.array_join(self.words, ""))

    def n_symbols(self) -> Column:
        return F.length(F.regexp_replace(self.text, "[^#*$%&|<>]+", ""))

    def n_capitals(self) -> Column:
        return F.length(F.regexp_replace(self.text, r"[^\p{Lu}]+", ""))

    def n_lines(self) -> Column:
        return F.size(self.lines())

    def n_dup_lines(self) -> Column:
        return bound(self.lines(), lambda x: F.size(x) - F.size(F.array_distinct(x)))

    def n_repeat_words(self) -> Column:
        return repeat_words(self.words)


Rule = Callable[[Measures], Column]


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """The body with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeat_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text has more than once.

    Most texts have no such window, which their windows' hashes show at once.
    For the others, the hashes are sorted with their places. Equal windows are
    then neighbours; the words themselves confirm it.
    """
    n = F.size(words)
    word = lambda i, k: F.get(words, i + k)
    hashes = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def same(x: Column, y: Column) -> Column:
        alike = x["hash"] == y["hash"]
        for k in range(3):
            alike = alike & (word(x["place"], k) == word(y["place"], k))
        return F.coalesce(alike, F.lit(False))

    def repeated(order: Column) -> Column:
        return F.filter(order, lambda x, i: same(x, F.get(order, i - 1)) | same(x, F.get(order, i + 1)))

    def covered(found: Column) -> Column:
        placed = F.transform(found, lambda x, i: F.struct(x.alias("hash"), i.alias("place")))
        places = F.sort_array(F.transform(bound(F.sort_array(placed), repeated), lambda x: x["place"].cast("long")))
        zero = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).cast("long").alias("last"))
        add = lambda seen, i: F.struct((seen["words"] + F.least(F.lit(3).cast("long"), i - seen["last"])).alias("words"), i.alias("last"))
        return F.aggregate(places, zero, add, lambda seen: seen["words"])

    def counted(found: Column) -> Column:
        none = F.size(F.array_distinct(found)) == F.size(found)
        return F.when(none, F.lit(0).cast("long")).otherwise(covered(found))

    return F.when(n < 3, F.lit(0).cast("long")).otherwise(bound(hashes, counted))


RULES: dict[str, Rule] = {
    "few words": lambda m: m["n_words"] < 50,
    "repeated words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "repeated lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "capitals": lambda m: 10 * m["n_capitals"] > 3 * m["word_chars"],
    "word length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 12 * m["n_words"]),
}


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def order_rules(df: DataFrame, text: str, rules: dict[str, Rule]) -> list[str]:
    """Rule names, most rejections per second first, as measured on a bounded sample.

    The sample is at most 300 texts of at most 50,000 characters. It decides
    the order alone; every rule still applies to every text.
    """
    short = df.select(F.col(text).alias("text")).where(F.length("text") <= SAMPLE_CHARS)
    texts = [(r[0],) for r in short.limit(SAMPLE_TEXTS).collect()]
    if not texts:
        return list(rules)
    sample = df.sparkSession.createDataFrame(texts, "text string").coalesce(1)

    def tried(rule: Rule) -> tuple[float, int]:
        passed = verdict(F.col("text"), {"rule": rule}, ["rule"])
        for _ in range(2):  # the first run compiles the rule's code
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(~passed)).collect()[0][0]
        return time.perf_counter() - began, rejected

    idle, _ = tried(lambda counts: counts["n_words"] < 0)
    results = {name: tried(rule) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -results[name][1] / max(results[name][0] - idle, 0.001))


def cascade(counts: Measures, rules: dict[str, Rule], order: list[str]) -> Column:
    """True where no rule rejects; a later rule is evaluated only where the earlier ones pass."""
    passed = F.when(rules[order[0]](counts), F.lit(False))
    for name in order[1:]:
        passed = passed.when(rules[name](counts), F.lit(False))
    return passed.otherwise(F.lit(True))


def verdict(text: Column, rules: dict[str, Rule], order: list[str]) -> Column:
    """The cascade over one text, split into words once."""
    return bound(words_of(text), lambda words: cascade(Measures(text, words), rules, order))


def judge(df: DataFrame, text: str = "text", kept: str = "kept", rules: dict[str, Rule] | None = None) -> DataFrame:
    """Add whether each text passes all rules; only the counts that a text's rules need are made.

    A null or empty text has no words and fails "few words".
    """
    rules = rules or RULES
    return df.withColumn(kept, verdict(F.coalesce(text, F.lit("")), rules, order_rules(df, text, rules)))


def judge_with_counts(df: DataFrame, text: str = "text", kept: str = "kept", rules: dict[str, Rule] | None = None) -> DataFrame:
    """As ``judge``, and add the counts named in COUNTS for every text."""
    rules = rules or RULES
    order = order_rules(df, text, rules)
    whole = F.coalesce(text, F.lit(""))
    counted = df.withColumn("__counts", bound(words_of(whole), lambda words: F.struct(*(Measures(whole, words)[n].alias(n) for n in COUNTS))))
    known = {name: F.col(f"__counts.{name}") for name in COUNTS}
    # Rules read the counts already made; what else they need comes from the text alone.
    judged = counted.withColumn("__kept", cascade(Measures(whole, words_of(whole), known), rules, order))
    return judged.withColumns(known | {kept: F.col("__kept")}).drop("__counts", "__kept")
