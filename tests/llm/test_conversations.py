"""The conversation trie and conversation repair against brute force. All chat turns are made up for the tests."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from cwelake.llm import conversation_repair, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, place int"


def turns_frame(spark, conversations):
    return spark.createDataFrame([(c, i, role, text, "x", 1) for c, turns in conversations.items()
                                  for i, (role, text) in enumerate(turns)], SCHEMA)


def brute_nodes(conversations):
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        below_it = [below(child) for child in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        return sum(b[0] for b in below_it) or 1, own + sum(b[1] for b in below_it)

    return {(ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), len(children[path]), *below(path))
            for path, ids in members.items()}


def test_trie_equals_brute_force_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", 40)
    rng = random.Random(5)
    openings = [("user", "hello there"), ("user", "one two three"), ("system", "")]
    talks = {c: [rng.choice(openings), *[(r, rng.choice(["yes", "no no", ""])) for r in ["assistant", "user"] * 3]]
             [:rng.randint(1, 6)] for c in range(0, 900, 3)}
    talks[1] = [("user", f"turn {i}") for i in range(300)]
    talks[2] = talks[1][:200]
    nodes, ends = conversation_trie.prefix_trie(turns_frame(spark, talks))
    found = {tuple(r) for r in nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                            "saved_tokens").collect()}
    assert found == brute_nodes(talks)
    listed = defaultdict(list)
    for r in ends.orderBy("part").collect():
        listed[bytes(r.node)] += r.conv_ids
    assert sorted(c for ids in listed.values() for c in ids) == sorted(talks)
    digests = {bytes(r.node): r.sha256 for r in conversation_trie.list_digests(ends).collect()}
    assert digests == {node: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
                       for node, ids in listed.items()}


def test_trie_of_odd_conversations(spark):
    rows = [(1, None, None, None, None, None), (1, 0, "user", "hi", None, None), (1, 0, "user", "hi", None, None),
            (2, None, "", "", None, None), (None, 1, "user", "lost", None, None)]
    nodes, _ = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA),
                                             spark.createDataFrame([(7,), (1,)], "conv_id long"))
    found = {(r.conv_id, r.depth): (r.n_convs, r.n_children) for r in nodes.collect()}
    assert found == {(1, 0): (3, 1), (1, 1): (2, 1), (1, 2): (1, 1), (1, 3): (1, 0)}
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA))[0].count() == 0


def cheapest_edits(symbols):
    """Least cost, then first audit in ASCII order, over all edits, by uniform-cost search."""
    allowed = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(symbols) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        ways = [(3, "I", i, role) for role in "ua" if role in allowed[last]]
        if i < len(symbols):
            role, truncated, gone = "sua?"[symbols[i] % 4], 3 * (symbols[i] >= 4), symbols[i] == 8
            ways.append((4, "D", i + 1, last))
            if not gone and role in allowed[last]:
                ways.append((truncated, "K", i + 1, role))
            if not gone:
                ways += [(3 + truncated, "R", i + 1, new) for new in "ua" if new in allowed[last]]
        for more, edit, at, role in ways:
            heapq.heappush(heap, (cost + more, audit + edit, at, role))


def test_block_tables_find_the_cheapest_and_first_edits():
    rng = random.Random(3)
    for _ in range(1500):
        symbols = [rng.choice([0, 1, 2, 1, 2, 3, 4, 5, 6, 7, 8]) for _ in range(rng.randint(0, 11))]
        assert conversation_repair.tables().repair(symbols) == cheapest_edits(symbols)


@pytest.mark.parametrize("turns, expected", [
    ([("user", "Hi."), ("assistant", "Yes.")], (0, 0, 0, 0, 0, "KK", ["user:Hi.", "assistant:Yes."])),
    ([("user", "Hi."), ("user", "Hi."), ("assistant", "Y")], (0, 1, 1, 1, 7, "KDK", ["user:Hi.", "assistant:Y"])),
    ([("system", "Be kind."), ("assistant", "Yes!")], (0, 0, 0, 1, 3, "KIK", ["system:Be kind.", "user:", "assistant:Yes!"])),
    ([("user", " \t"), ("robot", None)], (2, 0, 0, 1, 8, "DD", [])),
])
def test_repair(spark, turns, expected):
    found = conversation_repair.repair_conversations(turns_frame(spark, {5: turns})).first()
    assert (found.blank, found.duplicate, found.truncated, found.illegal, found.cost, found.audit,
            [f"{t.role}:{t.text}" for t in found.repaired]) == expected


def test_repair_of_odd_conversations(spark):
    rows = [(1, None, "user", "A?", "", 0), (1, 9, "assistant", "B.", "", 0), (1, 5, "user", "C", "", 0),
            (None, 1, None, "D.", "", 0)]
    found = {r.conv_id: (r.gaps, r.cost, r.audit) for r in conversation_repair.repair_conversations(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(2,)], "conv_id long")).collect()}
    assert found == {1: (3, 4, "KDK"), 2: (0, 0, ""), None: (0, 4, "D")}
    assert conversation_repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
