"""Shared prefixes and training texts of conversations; every turn here is made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tabletrail.llm import chat_format, prefix_trie, queries

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, part string"
ODD = ["", "</turn>", "<turn>user\n", r"<\/turn>", r"a <\\turn> \n b", "x</turn>\n<turn>assistant\nno", "\\", "é\n" * 9, "<", "/turn>\n"]


def table(spark, conversations: dict[int, list]):
    rows = [(c, i, role, text, "clash", "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    out = {c: [(rng.choice(["user", "assistant"]), rng.choice("ab") * rng.randint(1, 2)) for _ in range(rng.randint(1, 5))] for c in range(60)}
    out |= {c: out[0] for c in range(100, 400)}  # many copies
    out[500] = [("user", str(i // 2)) for i in range(900)]  # one long conversation, and one that starts the same
    out[501] = out[500][:700] + [("user", "end")]
    return out


def nodes_of(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        children = below[node]
        leaves[node] = sum(leaves[n] for n in children) or 1
        saved[node] = sum(saved[n] for n in children) + (len(node[-1][1]) * (len(members[node]) - 1) if node else 0)
        if node:
            below[node[:-1]].append(node)
    ids = {n: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)) for n, m in members.items()}
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(below[n]), leaves[n], saved[n],
             hashlib.sha256(ids[n].encode()).hexdigest()) for n, m in members.items()}


def test_trie_equals_plain_prefixes(spark, conversations):
    known = spark.createDataFrame([(c,) for c in [*conversations, 900, 901]], "conv_id bigint")
    found = queries.shared_prefixes(table(spark, conversations), known).collect()
    assert len(found) == len(set(found)) and set(found) == nodes_of({**conversations, 900: [], 901: []})


def test_full_sketch_changes_nothing(spark, conversations):
    # With few counters, many prefixes look shared that aren't.
    many = table(spark, conversations | {1000 + i: [("user", str(i)), ("assistant", str(i)), ("user", "x")] for i in range(6000)})
    usual, full = (prefix_trie.build_trie(many, counters=n).nodes for n in (prefix_trie.COUNTERS, 1 << 14))
    assert sorted(map(str, usual.collect())) == sorted(map(str, full.collect()))


def test_trie_of_odd_rows(spark):
    odd = spark.createDataFrame([(1, None, None, None), (1, 0, "", ""), (2, 5, "", None), (2, 5, None, ""), (None, 0, "user", "x")],
                                "conv_id bigint, turn int, role string, text string")
    trie = prefix_trie.build_trie(odd)
    assert {(r["conv_id"], r["depth"], r["n_convs"], r["n_ends"]) for r in trie.nodes.collect()} == {(1, 0, 2, 0), (1, 1, 2, 0), (1, 2, 2, 2)}
    assert sorted(r["member"] for r in trie.ends.collect()) == [1, 2]
    assert prefix_trie.build_trie(odd.limit(0)).nodes.count() == 0


@pytest.mark.parametrize("part_bytes", [chat_format.PART_BYTES, 50])
def test_formatted_turns_read_back(spark, conversations, part_bytes):
    odd = {700 + i: [("user", a), ("assistant", b), (a, b)] for i, a in enumerate(ODD) for b in ODD[i:i + 3]}
    given = conversations | odd | {800: [("assistant", "long " * 20_000)]}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        rows = chat_format.format_conversations(table(spark, given), part_bytes).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    found, learnt = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["conv_id"], r["part"])):
        found[r["conv_id"]] += chat_format.parse_turns(r["text"])
        learnt[r["conv_id"]] += [chat_format.unescape(r["text"][s["start"]:s["end"]]) for s in r["loss"]]
    assert found == given
    assert learnt == {c: [text for role, text in turns if role == "assistant"] for c, turns in given.items()}
    assert (len(rows) == len(given)) == (part_bytes > 50)


def test_formatting_of_odd_rows(spark):
    odd = spark.createDataFrame([(1, 3, "assistant", None), (1, None, None, "first"), (1, 3, "assistant", None), (None, 0, "user", "x")],
                                "conv_id bigint, turn int, role string, text string")
    row, = chat_format.format_conversations(odd).collect()
    assert list(chat_format.parse_turns(row["text"])) == [("", "first"), ("assistant", ""), ("assistant", "")]
    assert chat_format.format_conversations(odd.limit(0)).count() == 0
