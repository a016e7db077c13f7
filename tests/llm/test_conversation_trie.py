import hashlib
import random
import re
from collections import defaultdict

import pytest

from cairn.llm import conversation_trie as c
from cairn.llm.zfast_trie import Path, ZFastTrie, two_fattest

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def brute(conversations):
    """Every prefix of every conversation, spelled out."""
    members = defaultdict(list)
    for i, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(c.WORD, n[-1][1])) for n in below if n)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        out.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node],
                    sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def table(conversations):
    return [(i, t, *turn, "other") for i, turns in conversations.items() for t, turn in enumerate(turns)]


@pytest.mark.parametrize("stretch, most", [(4096, 10**6), (3, 40)])
def test_equals_all_prefixes(spark, monkeypatch, stretch, most):
    # Turns of conversations, made up for the test.
    rng = random.Random(stretch)
    conversations = {i: [(rng.choice("ua"), rng.choice(["hi", "well  yes", ""])) for _ in range(rng.randrange(9))] for i in range(120)}
    conversations |= {200 + i: conversations[7] for i in range(50)}
    conversations[300] = [("u", "again")] * 25
    monkeypatch.setattr(c, "STRETCH", stretch)
    monkeypatch.setattr(c, "MOST_TURNS", most)
    rows = [(i, t, r or None, x or None, o) for i, t, r, x, o in table(conversations)] + [(None, 0, "u", "lost", "x")]
    ids = spark.createDataFrame([(i,) for i in conversations] * 2, "conv_id bigint")
    got = c.prefix_nodes(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == brute(conversations)


def test_no_conversations(spark):
    assert c.prefix_nodes(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_node_lies_under_its_handle():
    rng = random.Random(1)
    trie = ZFastTrie()
    words = {tuple(rng.choices((0, 1), k=rng.randrange(1, 40))) for _ in range(500)}
    for i, word in enumerate(words):
        trie.insert(Path(0, [hash(word[:d]) for d in range(len(word) + 1)], i), 1, i)
    for node in trie.nodes:
        if node.parent:
            assert trie.handles[node.path.at(two_fattest(node.parent.length, node.length))] is node
    assert len(trie.handles) == len(trie.nodes) - 1 and sum(n.members for n in trie.nodes) == len(words)
