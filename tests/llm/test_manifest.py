"""The hash tree over documents against a plain one, on small rows invented here."""

import hashlib
from collections import defaultdict

from tabletrail.llm.manifest import FANOUT, build_manifest, verify_documents

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, first string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def proofs(nodes):
    """The root over ``nodes``, and for each of them the hashes before and after it on every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + FANOUT] for i in range(0, len(nodes), FANOUT)]
    root, above = proofs([digest(*run) for run in runs])
    return root, [[("".join(run[:i]), "".join(run[i + 1:]))] + up for run, up in zip(runs, above) for i in range(len(run))]


def expected(rows, changed):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in names:
        groups[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[s] = proofs([leaf(r) for r in groups[s]])
    root, above = proofs([trees[s][0] for s in names])
    out = []
    for s, up in zip(names, above):
        for r, path in zip(groups[s], trees[s][1]):
            folded = leaf(changed.get(r[0], r))
            for before, after in path + up:
                folded = digest(before, folded, after)
            out.append((r[0], leaf(r), trees[s][0], root, digest(*(a + b for a, b in path + up)), folded, folded == root))
    return sorted(out, key=str)


def test_manifest_equals_plain_tree(spark):
    # Sources of 1, 16, 17, 257 and 300 documents, and enough of them for two levels of sources.
    sizes = {"é": 1, "Z": 16, "a": 17, None: 257, "hot": 300, **{f"s{i}": 1 + i % 2 for i in range(14)}}
    rows = [(1000 * i + j, s, None if j % 3 else "en", j, None if j == 2 else f"text {j} É", "clash", "clash")
            for i, (s, n) in enumerate(sizes.items()) for j in range(n)]
    changed = {r[0]: (*r[:4], "other", *r[5:]) for r in rows[::7]}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    received = spark.createDataFrame([changed.get(r[0], r) for r in rows], SCHEMA)
    found = verify_documents(build_manifest(docs), received).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, changed)
    assert {r["verified"] for r in found} == {True, False}


def test_odd_rows(spark):
    twice = (1, None, None, None, None, "", "")
    rows = [twice, twice, (1, "a", None, None, "other", "", ""), (None, "a", "x", 1, "no id", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = build_manifest(docs)
    assert [r["verified"] for r in verify_documents(manifest, docs).collect()] == [True] * 4
    missing = verify_documents(manifest, docs.filter("doc_id is null")).collect()
    assert sorted((r["doc_id"] is None, r["verified"], r["folded_root"] is None) for r in missing) == [(False, False, True)] * 3 + [(True, True, False)]
    assert verify_documents(build_manifest(docs.limit(0)), docs).count() == 0
    alone, = verify_documents(build_manifest(docs.limit(1)), docs.limit(1)).collect()
    assert alone["leaf"] == alone["subroot"] == alone["root"] == alone["folded_root"] and alone["proof_sha256"] == digest()
