"""Repairing the structure of chat conversations at the least cost.

A well-formed conversation is empty, or has an optional system turn and then
pairs of a user and an assistant turn. Turns may be kept (K), given another role
(R), deleted (D) or inserted with an empty text (I); the letters of all edits in
order are the conversation's audit.

The cheapest audit comes from dynamic programming over the turns. All states
share the beginnings of their audits as linked nodes, each with its ancestors at
distances 1, 2, 4 and so on and a rolling hash of all letters up to it. Two
audits of equal cost are compared at the end of their longest common prefix,
which the hashes find in logarithmic time; nodes with equal hashes are compared
letter by letter before they count as equal.

A turn enters that search as one letter for its role and fault, so a
conversation takes no more memory there than its audit. Texts are read only to
judge and to write them, a batch at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signal_lake.llm.places import number_rows
from signal_lake.llm.storage import stored
from signal_lake.llm.workers import send_code

SPACES = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, RENAME = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, RENAME: 2}
#: Roles by initial; any other role is the fourth. Faults in the order in which they count.
ROLES, FAULTS = "sua", ("fine", "blank", "duplicate", "truncated")
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
START, SYSTEM, USER, ASSISTANT = range(4)
LEGAL = {(0, 1), (1, 2), (2, 1)}
BLOCK, SETTLE = 4096, 4096
PRIME, BASE = (1 << 61) - 1, 1_000_003


class Edits:
    """The last letter of an audit's beginning, linked to the letters before it."""

    __slots__ = ("letter", "depth", "hash", "ups")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter, self.ups = letter, []
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * BASE + ord(letter)) % PRIME if before else 0
        while before:
            self.ups.append(before)
            level = len(self.ups) - 1
            before = before.ups[level] if level < len(before.ups) else None

    def at(self, depth: int) -> Edits:
        node = self
        while node.depth > depth:
            node = node.ups[(node.depth - depth).bit_length() - 1]
        return node

    def same(self, other: Edits) -> bool:
        """Whether two audits of equal length are equal."""
        a, b = self, other
        if a.hash != b.hash:
            return False
        while a is not b:
            if a.letter != b.letter:
                return False
            a, b = a.ups[0], b.ups[0]
        return True

    def __lt__(self, other: Edits) -> bool:
        depth = min(self.depth, other.depth)
        a, b = self.at(depth), other.at(depth)
        if a.same(b):
            return self.depth < other.depth
        for level in reversed(range(len(a.ups))):
            if level < len(a.ups) and not a.ups[level].same(b.ups[level]):
                a, b = a.ups[level], b.ups[level]
        return a.letter < b.letter

    def letters(self) -> str:
        found, node = [], self
        while node.depth:
            found.append(node.letter)
            node = node.ups[0]
        return "".join(reversed(found))


Best = list[tuple[int, Edits] | None]


def offer(best: Best, state: int, cost: int, before: Edits, letter: str) -> None:
    """Let a state have these edits if they are cheaper than its own, or as cheap and first in order."""
    held = best[state]
    if held is None or cost < held[0]:
        best[state] = cost, Edits(before, letter)
    elif cost == held[0] and (edits := Edits(before, letter)) < held[1]:
        best[state] = cost, edits


def insert_turns(best: Best) -> None:
    """Take in inserted turns, and drop states that are behind for good.

    After an assistant turn, whatever another state can do next costs at most
    three more: a system turn is deleted instead of kept, or a turn is inserted.
    """
    for state, after in ((START, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)):
        if best[state]:
            offer(best, after, best[state][0] + COST[INSERT], best[state][1], INSERT)
    most = best[ASSISTANT][0] + COST[DELETE]
    best[:] = [b if b and b[0] <= most else None for b in best]


def edit_turn(best: Best, role: int, fault: int) -> Best:
    after: Best = [None] * 4
    for state, held in enumerate(best):
        if held is None:
            continue
        cost, edits = held
        offer(after, state, cost + COST[DELETE], edits, DELETE)
        if fault in (BLANK, DUPLICATE):
            continue
        cost += fault == TRUNCATED
        wanted = ASSISTANT if state == USER else USER
        if role + 1 == wanted or (role + 1 == SYSTEM and state == START):
            offer(after, role + 1, cost, edits, KEEP)
        if role + 1 != wanted:
            offer(after, wanted, cost + COST[RENAME], edits, RENAME)
    return after


def settle(best: Best) -> tuple[str, Best]:
    """Cut off the beginning that all states share, since no later turn can change it."""
    held = [b[1] for b in best if b]
    low, high = 0, min(e.depth for e in held)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if len({id(e.at(middle)) for e in held}) == 1 else (low, middle - 1)
    cut = held[0].at(low)
    copies = {id(cut): Edits()}
    for edits in held:
        above = []
        while id(edits) not in copies:
            above.append(edits)
            edits = edits.ups[0]
        for node in reversed(above):
            copies[id(node)] = Edits(copies[id(node.ups[0])], node.letter)
    return cut.letters(), [b and (b[0], copies[id(b[1])]) for b in best]


@lru_cache(maxsize=10_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, given as one code for each turn."""
    best: Best = [(0, Edits()), None, None, None]
    settled = []
    for i, code in enumerate(codes, 1):
        insert_turns(best)
        best = edit_turn(best, *divmod(ord(code) - ord("A"), 4))
        if i % SETTLE == 0:
            done, best = settle(best)
            settled.append(done)
    insert_turns(best)
    cost, edits = min(b for b in (best[START], best[ASSISTANT]) if b)
    return cost, "".join(settled) + edits.letters()


def reviewed(codes: str) -> dict:
    """Counts of faults and of neighbours in the wrong order, and the cheapest repair."""
    pairs = [divmod(ord(c) - ord("A"), 4) for c in codes]
    counts = {name: sum(f == i for _, f in pairs) for i, name in enumerate(FAULTS) if i}
    illegal = sum((a, b) not in LEGAL for (a, _), (b, _) in zip(pairs, pairs[1:]))
    cost, audit = cheapest_edits(codes)
    return {**counts, "illegal": illegal, "cost": cost, "audit": audit}


def turn_order(text: Column) -> list[Column]:
    """What orders the turns of equal number and role: the start of their texts, then a digest."""
    return [F.substring(text, 1, 64).alias("__start"), F.unhex(F.sha2(text, 256)).alias("__digest")]


ORDER = ["__turn", "__role", "__start", "__digest"]


def turns(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    return df.select(F.col(conversation).alias("__id"), F.col(turn).alias("__turn"), F.coalesce(role, F.lit("")).alias("__role"), F.coalesce(text, F.lit("")).alias("__text"))


def turn_codes(df: DataFrame) -> DataFrame:
    """(__id, codes, gaps) of each conversation of ``turns``: a letter for each turn, and how many turn numbers are missing."""
    spoken = F.rtrim("__text", F.lit(SPACES))
    fault = F.when(spoken == "", BLANK).when(F.substring(spoken, -1, 1).isin(*".!?"), FINE).otherwise(TRUNCATED)
    initial = F.substring("__role", 1, 1)
    kind = F.when(initial == "", len(ROLES)).otherwise(F.coalesce(F.nullif(F.instr(F.lit(ROLES), initial), F.lit(0)) - 1, F.lit(len(ROLES))))
    light = df.select("__id", "__turn", "__role", *turn_order(F.col("__text")), fault.alias("fault"), kind.alias("kind"))
    placed = stored(number_rows(stored(light, "turns"), ["__id"], ORDER), "placed-turns")
    # The first turn of each role and text is known by its place, so that a much repeated text isn't a join key.
    first = placed.groupBy("__id", "__role", "__digest").agg(F.min("place").alias("place")).select(F.col("__id").alias("__first"), F.col("place").alias("__place"))
    marked = placed.join(first, F.col("__id").eqNullSafe(F.col("__first")) & (F.col("place") == F.col("__place")), "left")
    fault = F.when((F.col("fault") != BLANK) & F.col("__place").isNull(), DUPLICATE).otherwise(F.col("fault"))
    coded = marked.select("__id", "__turn", "place", F.char(F.lit(ord("A")) + F.col("kind") * 4 + fault).alias("code"))
    in_order = lambda key, value: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda x: x[value]), "")
    blocks = coded.groupBy("__id", F.floor(F.col("place") / BLOCK).alias("block")).agg(in_order("place", "code").alias("codes"))
    codes = blocks.groupBy("__id").agg(in_order("block", "codes").alias("codes"))
    # One row for each turn number first, so that counting them needs no set.
    numbers = coded.groupBy("__id", "__turn").count().groupBy("__id").agg((F.max("__turn") - F.min("__turn") + 1 - F.count("__turn")).alias("gaps"))
    return codes.join(numbers.select(F.col("__id").alias("__same"), F.coalesce("gaps", F.lit(0)).alias("gaps")), F.col("__id").eqNullSafe(F.col("__same"))).drop("__same")


def review(df: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults and its audit; written once."""
    send_code(df)

    @F.arrow_udf("struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string>")
    def review_codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])
        for batch in batches:
            yield pa.array(map(reviewed, batch.to_pylist()), kind)

    return stored(turn_codes(df).select("__id", "gaps", review_codes("codes").alias("found")).select("__id", "gaps", "found.*"), "audits")


def beside_audits(df: DataFrame, audits: DataFrame) -> DataFrame:
    """Every conversation's turns in order in one partition, its audit before them."""
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("__turn", df.schema["__turn"].dataType), ("__role", "string"), ("__start", "string"), ("__digest", "binary"))]
    heads = audits.select("__id", F.lit(0).alias("__kind"), *none, F.col("audit").alias("__text"))
    rows = df.select("__id", F.lit(1).alias("__kind"), "__turn", "__role", *turn_order(F.col("__text")), "__text")
    return heads.unionByName(rows).repartition("__id").sortWithinPartitions("__id", "__kind", *ORDER).select("__id", "__kind", "__role", "__text")


def repaired_turns(audit: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of each turn of the repaired conversation."""
    last = ""
    for letter in audit:
        _, _, role, text = next(rows) if letter != INSERT else (None, None, "", "")
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = "assistant" if last == "u" else "user"
        last = role[0]
        yield role, text, letter


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The id and the repaired turns of each conversation; turns are read as they are asked for."""

    def numbered() -> Iterator[tuple]:
        number = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                number += row[1] == 0
                yield number, row

    for _, group in groupby(numbered(), itemgetter(0)):
        rows = map(itemgetter(1), group)
        head = next(rows)
        yield head[0], repaired_turns(head[3], rows)


def repair(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of all repaired conversations: (conversation, position, role, text, edit).

    Turns are taken by number, NULL first, those of equal number by role and
    text. A blank turn (NULL, empty or white space) and one whose role and text
    came before are always deleted. A turn that doesn't end in ``.``, ``!`` or
    ``?`` costs one more if it stays. Of equally cheap repairs the one whose
    audit comes first in ASCII order is made. Roles count by their initial; a
    NULL or unknown role must be changed or deleted. A conversation without
    good turns has no rows, and an empty table stays empty. Other columns are
    dropped.
    """
    rows = turns(df, conversation, turn, role, text)
    audits = review(rows)
    schema = f"`{conversation}` {df.schema[conversation].dataType.simpleString()}, position bigint, role string, text string, edit string"

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = [conversation, "position", "role", "text", "edit"], []
        for key, repaired in by_conversation(batches):
            for position, (who, what, letter) in enumerate(repaired):
                held.append((key, position, who, what, letter))
                if len(held) == 1000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held))), names)
                    held = []
        if held:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held))), names)

    return beside_audits(rows, audits).mapInArrow(written, schema)


def audit(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` neighbours in
    the wrong order. ``repaired_sha256`` digests the turns that ``repair``
    gives, as ``role:text`` lines. Ties, NULLs and odd rows are taken as there.
    """
    rows = turns(df, conversation, turn, role, text)
    audits = review(rows)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, repaired in by_conversation(batches):
            digest, gap = hashlib.sha256(), ""
            for who, what, _ in repaired:
                digest.update(f"{gap}{who}:{what}".encode())
                gap = "\n"
            held.append((key, digest.hexdigest()))
            if len(held) == 1000:
                yield batch_of(held)
        if held:
            yield batch_of(held)

    held: list[tuple] = []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["__same", "repaired_sha256"])
        rows.clear()
        return batch

    key = df.schema[conversation].dataType.simpleString()
    digested = beside_audits(rows, audits).mapInArrow(digests, f"__same {key}, repaired_sha256 string")
    return audits.join(digested, F.col("__id").eqNullSafe(F.col("__same"))).drop("__same").withColumnRenamed("__id", conversation)
