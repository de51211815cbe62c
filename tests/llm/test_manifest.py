"""The distributed manifest compared with one built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cyclekit.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, row string, tree long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def expected(rows):
    """(doc_id, leaf, subroot, root, digest of siblings) of every row."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    of = {x: sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for x in langs}
    trees = {x: levels([leaf(r) for r in of[x]]) for x in langs}
    top, out = levels([trees[x][-1][0] for x in langs]), []
    for place, x in enumerate(langs):
        for i, r in enumerate(of[x]):
            siblings = []
            for tree, at in ((trees[x], i), (top, place)):
                for level in tree[:-1]:
                    siblings += level[at ^ 1:(at ^ 1) + 1]
                    at //= 2
            out.append((r[0], leaf(r), trees[x][-1][0], top[-1][0], digest(*siblings)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    """Languages with many, few and single documents, equal rows, nulls, and column names that clash with the operator's own."""
    out = [(i, "a", "en" if i % 3 else "dé", i, f"text {i}") for i in range(90)]
    out += [(200, None, None, None, None), (None, "b", None, 1, ""), (201, "a", "zz", 1, "é" * 50_000), out[5], out[5], (5, "a", "en", 5, "other")]
    return [(*r, "clash", 1) for r in out]


@pytest.mark.parametrize("block_levels", [2, 3, 10])
def test_manifest_matches_plain_python(spark, rows, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(manifest, "_top", with_levels(manifest._top, block_levels))
    monkeypatch.setattr(manifest, "_hand_down", with_levels(manifest._hand_down, block_levels))
    monkeypatch.setattr(manifest, "_versions", with_levels(manifest._versions, block_levels))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = manifest.Manifest.build(docs).proofs().collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == expected(rows)
    assert all(r.folded_root == r.root and r.copied is None for r in got)


def with_levels(function, block_levels):
    """The function with this block size in the worker process, too."""
    if "above" in function.__code__.co_varnames[:2]:
        def run(nodes, above):
            manifest.BLOCK_LEVELS = block_levels
            return function(nodes, above)
    else:
        def run(nodes):
            manifest.BLOCK_LEVELS = block_levels
            return function(nodes)
    return run


def test_a_changed_row_copies_only_its_path(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") == 7, F.lit("other")).otherwise(F.col("text"))
    claimed = manifest.leaf_digest(*(changed if name == "text" else F.col(name) for name in manifest.FIELDS))
    got = {r.doc_id: r for r in manifest.Manifest.build(docs, claimed).proofs().collect()}
    changed_rows = [(*r[:4], "other", *r[5:]) if r[0] == 7 else r for r in rows]
    assert got[7].folded_root == expected(changed_rows)[0][3] != got[7].root
    assert got[7].copied[-1] == got[7].folded_root and len(got[7].copied) == 8  # 63 documents in six levels, four languages in two
    assert all(r.folded_root == r.root for i, r in got.items() if i != 7)


def test_small_corpora(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", "", 1)], SCHEMA)
    row = manifest.Manifest.build(docs).proofs().first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest()
    assert manifest.Manifest.build(docs.limit(0)).proofs().count() == 0
