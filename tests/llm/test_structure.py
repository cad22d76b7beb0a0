"""Merkle proofs, conversation repair and language identification against plain versions."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from signal_lake.llm import conversations, languages, merkle, places


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- proofs ------------------------------------------------------------------------


def levels_of(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i : i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def plain_proofs(rows):
    """{id: (group root, root, joined siblings)} for (id, group, leaf) rows."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0], r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels_of([r[2] for r in groups[g]]) for g in names}
    top = levels_of([trees[g][-1][0] for g in names])

    def siblings(levels, i):
        for level in levels[:-1]:
            start = i // 16 * 16
            yield "".join(level[start:i] + level[i + 1 : start + 16])
            i //= 16

    return {
        (row[0], row[2]): (trees[g][-1][0], top[-1][0], "".join([*siblings(trees[g], i), *siblings(top, n)]))
        for n, g in enumerate(names) for i, row in enumerate(groups[g])
    }


def assert_proven(spark, rows):
    df = spark.createDataFrame(rows, "id long, grp string, leaf string, root string").repartition(3)
    proven = merkle.prove(df, "grp", "id").select("id", "leaf", "subroot", "root", merkle.proof("path"), merkle.fold("leaf", "path"), merkle.fold(F.lit("x"), "path")).collect()
    assert len(proven) == len(rows)
    assert {(r[0], r[1]): tuple(r[2:5]) for r in proven} == plain_proofs([r[:3] for r in rows])
    assert all(r[5] == r[3] and (r[6] != r[3] or not r[4]) for r in proven)


def test_proofs_of_groups_of_all_sizes(spark):
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "é": 257, "z": 1}
    rows = [(i, g, sha(f"{g}{i}"), "old") for g, n in sizes.items() for i in range(n)]
    assert_proven(spark, [*rows, rows[5], rows[5]])


def test_proofs_climb_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(merkle, "DEPTH", 1)
    monkeypatch.setattr(merkle, "BLOCK", 16)
    assert_proven(spark, [(i, "ab"[i % 7 == 0], sha(str(i)), None) for i in range(600)])


def test_one_row_and_no_rows(spark):
    assert_proven(spark, [(1, None, sha("x"), None)])
    assert_proven(spark, [])


def test_leaf_tells_null_from_text(spark):
    row = spark.sql("select 12 as a, cast(null as string) as b, 'é' as c, '' as d").select(merkle.leaf("a", "b", "c", "d")).first()
    assert row[0] == sha("2:12-2:é0:")


def test_rows_are_numbered_within_groups(spark):
    rows = [(g, i) for g in (None, "", "x") for i in (None, 3, 3, *range(50))]
    numbered = places.number_rows(spark.createDataFrame(rows, "g string, i int").repartition(5), ["g"], ["i"]).collect()
    for g in (None, "", "x"):
        held = sorted((r.place, -1 if r.i is None else r.i, r.group_rows) for r in numbered if r.g == g)
        assert [h[0] for h in held] == list(range(53)) and {h[2] for h in held} == {53}
        assert [h[1] for h in held] == sorted(h[1] for h in held)


# --- conversations -------------------------------------------------------------------


def plain_repair(turns):
    """Cheapest (cost, audit) of (role initial, fault) turns, by trying all edits."""
    best = (3 * len(turns), "D" * len(turns))

    def search(i, cost, audit, roles, inserted):
        nonlocal best
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if inserted < 2:
            for role in "ua":
                search(i, cost + 2, audit + "I", roles + role, inserted + 1)
        if i < len(turns):
            role, fault = turns[i]
            search(i + 1, cost + 3, audit + "D", roles, 0)
            if fault in ("fine", "truncated"):
                cost += fault == "truncated"
                search(i + 1, cost, audit + "K", roles + role, 0)
                for other in "ua":
                    search(i + 1, cost + 2, audit + "R", roles + other, 0)

    search(0, 0, "", "", 0)
    return best


def code(role, fault):
    return chr(ord("A") + 4 * "suax".index(role) + conversations.FAULTS.index(fault))


def some_turns(rng, n):
    return [(rng.choice("suuuaaax"), rng.choice(["fine", "fine", "fine", *conversations.FAULTS[1:]])) for _ in range(n)]


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(4)
    for turns in (some_turns(rng, rng.randrange(5)) for _ in range(250)):
        assert conversations.cheapest_edits("".join(code(*t) for t in turns)) == plain_repair(turns), turns


def test_settling_and_equal_hashes_change_nothing(monkeypatch):
    codes = "".join(code(*t) for t in some_turns(random.Random(9), 2500))
    wanted = conversations.cheapest_edits.__wrapped__(codes)
    monkeypatch.setattr(conversations, "SETTLE", 3)
    assert conversations.cheapest_edits.__wrapped__(codes) == wanted
    monkeypatch.setattr(conversations, "SETTLE", 10**9)
    monkeypatch.setattr(conversations, "PRIME", 2)  # most hashes collide
    assert conversations.cheapest_edits.__wrapped__(codes[:300]) == conversations.cheapest_edits(codes[:300])


# Chat turns made up for this test.
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hi!"),
    (2, 0, "assistant", "Hi!"), (2, 3, "assistant", "Hi!"), (2, 3, "user", "no end"),
    (3, None, None, None), (3, None, "user", " \t"),
    (4, 5, "tool", "Four."), (4, None, "user", "What is two and two?"),
]


def test_conversations_are_repaired(spark):
    df = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string").withColumn("edit", F.lit("old")).repartition(3)
    audits = {r.conv_id: r for r in conversations.audit(df).collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in audits.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, *plain_repair([("a", "fine"), ("a", "duplicate"), ("u", "truncated")])),
        3: (0, 2, 0, 0, 1, 6, "DD"), 4: (0, 0, 0, 0, 1, 2, "KR"),
    }
    turns = {}
    for r in sorted(conversations.repair(df).collect(), key=lambda r: (r.conv_id, r.position)):
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert turns[1] == ["system:Be kind.", "user:Hello there.", "assistant:Hi!"]
    assert turns[2] == ["user:", "assistant:Hi!"] and 3 not in turns
    assert turns[4] == ["user:What is two and two?", "assistant:Four."]
    for key, r in audits.items():
        assert r.repaired_sha256 == sha("\n".join(turns.get(key, [])))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.audit(none).count() == conversations.repair(none).count() == 0


# --- languages -----------------------------------------------------------------------

SOUNDS = {"aa": ["ka", "to", "mi", "ru", "na"], "bb": ["sch", "ung", "er", "ich", "ö"], "cc": ["th", "ing", "ea", "the", "wh"]}


def made_up_text(rng, language, words):
    return " ".join("".join(rng.choices(SOUNDS[language], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    label = lambda: rng.choice(list(SOUNDS))
    rows = [(lang, made_up_text(rng, lang, rng.randint(3, 60))) for lang in (label() for _ in range(600))]
    odd = [(None, "ka to"), ("aa", None), ("bb", ""), ("cc", "12 ?! _")]
    df = spark.createDataFrame([*rows, *odd], "lang string, text string").repartition(4)
    model = languages.fit(df, sample=300)
    assert model.languages == sorted(SOUNDS) and 0 < (model.weights != 0).mean() < 0.1
    fresh = [(lang, made_up_text(rng, lang, 12)) for lang in (label() for _ in range(300))]
    found = languages.identify(spark.createDataFrame(fresh, "lang string, text string"), model).collect()
    assert np.mean([r.lang == r.language for r in found]) > 0.97 and all(0 <= r.score <= 1 for r in found)
    odd = languages.identify(spark.createDataFrame(odd, "language string, text string"), model).collect()
    assert [(r.language, r.score) for r in odd[1:]] == [("und", 0.0)] * 3 and odd[0].language == "aa"


def test_nothing_to_learn_is_an_error(spark):
    with pytest.raises(ValueError):
        languages.fit(spark.createDataFrame([("aa", "12"), (None, "ka")], "lang string, text string"))


@pytest.mark.parametrize("text", ["", "a", "abcdefg hij" * 40])
def test_slots_count_every_n_gram(text, monkeypatch):
    whole = languages.count_slots(text)
    assert whole[1].sum() == sum(max(len(text) + 3 - n, 0) for n in range(1, 5))
    monkeypatch.setattr(languages, "BLOCK_CHARS", 7)
    assert all((a == b).all() for a, b in zip(whole, languages.count_slots(text)))
