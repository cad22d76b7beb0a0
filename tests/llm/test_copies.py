"""Shards, near copies, components and fingerprints against brute force."""

import hashlib
import re

import numpy as np
import xxhash

from signal_lake.llm import fingerprints
from signal_lake.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(nodes, near):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3), (5, 4), (5, 4)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_near_fingerprints_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    numbers = [int(x) for x in rng.integers(-(2**63), 2**63 - 1, 30)]
    rows = [(a ^ sum(1 << int(b) for b in set(rng.integers(0, 62, i % 6))), numbers[0]) for i, a in enumerate(numbers * 4)]
    rows = sorted(set(rows))
    df = spark.createDataFrame([((a, b),) for a, b in rows], "print struct<high:bigint,low:bigint>")
    found = {(tuple(r.query), tuple(r.print)) for r in fingerprints.find_near(df, df.limit(20)).collect()}
    queries = {tuple(r.print) for r in df.limit(20).collect()}
    far = lambda a, b: sum(((x ^ y) % 2**64).bit_count() for x, y in zip(a, b))
    assert found == {(a, b) for a in queries for b in rows if far(a, b) <= 3}
