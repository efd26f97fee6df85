"""The trie of conversation prefixes against a plain dictionary of all prefixes."""

from collections import defaultdict

import pytest

from streamlearn.llm.prefix_trie import build_trie, fingerprints, gather_turns

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
#: Made-up chats: shared openings of several lengths, equal chats, one that ends where others go on, null turns, roles and texts.
CHATS = {i: ["hello"] * (i % 4) + [f"q{i % 3}", "", f"a{i % 5}"][:i % 7] for i in range(1, 60)}
CHATS |= {100 + i: ["long opening"] * 30 + [f"end {i}"] for i in range(8)} | {200: ["long opening"] * 12}
ROWS = [(i, turn, "user" if turn % 2 else None, text, "x") for i, texts in CHATS.items() for turn, text in enumerate(texts)]
ROWS += [(300, None, "user", "first", "x"), (300, 0, None, None, "x"), (301, 5, "user", "first", "x")]


def plain(chats):
    members, children = defaultdict(list), defaultdict(set)
    for i, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, spared = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        spared[node] = sum(spared[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return {(min(m), len(n)): (min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], spared[n], any(len(chats[i]) == len(n) for i in m))
            for n, m in members.items()}


@pytest.mark.parametrize("container", [1, 5, 4096])
def test_trie_equals_all_prefixes(spark, container):
    chats = defaultdict(list)
    for i, turn, role, text, _ in sorted(ROWS, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        chats[i].append((role or "", text or ""))
    conversations = gather_turns(spark.createDataFrame(ROWS, SCHEMA))
    without_turns = spark.createDataFrame([(400, [])], conversations.schema)
    nodes = build_trie(fingerprints(conversations.union(without_turns)), container).collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends is not None) for r in nodes}
    assert len(found) == len(nodes)
    assert found == plain({i: tuple(turns) for i, turns in chats.items()} | {400: ()})


def test_empty_table(spark):
    assert build_trie(fingerprints(gather_turns(spark.createDataFrame([], SCHEMA)))).count() == 0
