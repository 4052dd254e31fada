import hashlib
import random
from collections import defaultdict

import pytest

from screenml.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, path string, shard int, node long"


def _plain(rows):
    paths = [(i, [((t and t[0]) or "", (t and t[1]) or "") for t in turns or []]) for i, turns in rows if i is not None]
    members, children = defaultdict(list), defaultdict(set)
    for i, path in paths:
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append((i, d == len(path)))
            if d:
                children[tuple(path[: d - 1])].add(tuple(path[:d]))
    out = []

    def below(node):
        leaves, saved = 0, (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        leaves = leaves or 1
        ends = ",".join(str(i) for i in sorted(i for i, last in members[node] if last))
        out.append((min(members[node])[0], len(node), min(members[node[:-1]])[0] if node else None, len(members[node]),
                    len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if members:
        below(())
    return sorted(out, key=str)


def _conversations():
    # Made-up turns: a common opening, a third of all conversations equal, and odd rows.
    r = random.Random(4)
    turns = [(role, text) for role in ("user", "bot", "") for text in ("", "hi", "né ☃", "a:b", "1:")]
    rows = [(i, [("user", "hello")] * (i % 3 > 0) + [r.choice(turns) for _ in range(r.randrange(6))]) for i in range(400)]
    rows += [(1000 + i, [("user", "hello"), ("bot", "same")]) for i in range(200)]
    rows += [(2000, []), (2001, None), (2002, [(None, None)]), (2003, [None]), (None, [("user", "hello")]), (5, rows[5][1]), (-7, rows[9][1])]
    rows += [(3000, [("user", str(i)) for i in range(700)]), (3001, [("user", str(i)) for i in range(650)] + [("bot", "x")])]
    return rows


@pytest.mark.parametrize("shard_turns", [100, 10**9])
def test_matches_building_the_whole_trie(spark, shard_turns):
    rows = _conversations()
    table = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA).repartition(5)
    found = sorted((tuple(r) for r in prefix_trie(table, shard_turns=shard_turns).collect()), key=str)
    assert found == _plain(rows)


def test_small_tables(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(3, None, "x", 1, 2)], SCHEMA)
    assert [tuple(r) for r in prefix_trie(one).collect()] == _plain([(3, None)])
