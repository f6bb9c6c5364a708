"""The tree of conversation beginnings against a plain version that compares whole turns."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from orderlens.llm import prefix_tree

CHANCE = random.Random(4)
SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def plain_tree(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])

    def below(node):
        return [node] + [x for child in children[node] for x in below(child)]

    rows = set()
    for node, ids in members.items():
        nodes = below(node)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), sum(not children[x] for x in nodes),
            sum((len(members[x]) - 1) * len(x[-1][1]) for x in nodes if x), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats over few different turns, so that beginnings repeat; one is very common and one very long."""
    turns = [("user", "hi"), ("assistant", ""), ("", "ünïcode 🙂"), ("user", "hi there"), ("", "")]
    found = {c: tuple(CHANCE.choice(turns) for _ in range(CHANCE.randint(0, 5))) for c in range(0, 900, 3)}
    found |= {c: (turns[0], turns[1]) for c in range(4000, 4200)} | {-7: (), 5000: tuple(turns[:2] * 60)}
    return found


@pytest.mark.parametrize("together", [8, 300, prefix_tree.TURNS_TOGETHER])
def test_tree_equals_plain_version(spark, conversations, together):
    rows = [(c, i or None, r or None, t or None, "clash") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    CHANCE.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "no id", "")], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_tree.prefix_tree(table, ids, together).collect()]
    want = plain_tree(conversations)
    assert len(got) == len(want)
    assert set(got) == want


def test_no_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_parentheses_close():
    for n in (1, 5, 700):
        opening, depth, left = [], 0, n
        while left or depth:
            opening.append(bool(left) and (depth == 0 or CHANCE.random() < 0.55))
            depth, left = depth + (1 if opening[-1] else -1), left - opening[-1]
        stack, want = [], {}
        for i, opens in enumerate(opening):
            if opens:
                stack.append(i)
            else:
                want[stack.pop()] = i
        tree = prefix_tree.Parentheses(np.array(opening))
        assert dict(zip(tree.opens.tolist(), tree.closes().tolist())) == want
