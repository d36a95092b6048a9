"""Merkle trees against plain recursion, over several blocks, with odd rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from barlake.llm import manifest

SCHEMA = "id long, part string, value string, root string, place int, tree string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels(nodes, arity):
    rows = [nodes]
    while len(rows[-1]) > 1:
        rows.append([digest("".join(rows[-1][i : i + arity])) for i in range(0, len(rows[-1]), arity)])
    return rows


def expected(rows, arity):
    """Leaf, subroot, root, siblings on the way up and the root a changed leaf gives."""
    groups = {}
    for key, part, value, *_ in rows:
        groups.setdefault(part, []).append((key is not None, key or 0, digest(value or "-"), key))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf for _, _, leaf, _ in sorted(groups[g], key=lambda r: r[:3])], arity) for g in order}
    top = levels([trees[g][-1][0] for g in order], arity)
    out = []
    for at, group in enumerate(order):
        for i, (_, _, leaf, key) in enumerate(sorted(groups[group], key=lambda r: r[:3])):
            folded, beside = digest(leaf), ""
            for tree, place in ((trees[group], i), (top, at)):
                for level in tree[:-1]:
                    first = place - place % arity
                    run = level[first : first + arity]
                    beside += "".join(run[: place - first] + run[place - first + 1 :])
                    folded = digest("".join([*run[: place - first], folded, *run[place - first + 1 :]]))
                    place //= arity
            out.append((key, group, leaf, trees[group][-1][0], top[-1][0], beside, folded))
    return out


@pytest.mark.parametrize("arity", [2, 3])
def test_every_row_has_its_proof(spark, monkeypatch, arity):
    monkeypatch.setattr(manifest, "BLOCK", 4)
    rows = [(i, "big" if i % 3 else f"g{i % 5}", f"v{i}", "mine", 1, "x") for i in range(120)]
    rows += [(7, "big", "again", None, None, None)] * 3 + [(None, "big", None, None, None, None), (5, None, "é", None, None, None), (1, "", "", None, None, None)]
    leaf = F.sha2(F.coalesce("value", F.lit("-")), 256)
    # An empty value and a missing one are the same leaf here only.
    leaf = F.when(F.col("value") == "", F.sha2(F.lit("-"), 256)).otherwise(leaf)
    found = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA), "id", "part", leaf, F.sha2(leaf, 256), arity)
    assert found.columns == ["id", "part", "leaf", "subroot", "root", "proof", "folded_root"]
    got = [(*r[:5], "".join(r["proof"]), r["folded_root"]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected(rows, arity), key=str)


def test_unchanged_rows_fold_to_the_root_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(i, "a", str(i), None, None, None) for i in range(5)], SCHEMA)
    leaf = manifest.row_digest("id", "part", "value")
    rows = manifest.build_manifest(docs, "id", "part", leaf).collect()
    assert len(rows) == 5 and all(r["folded_root"] == r["root"] == r["subroot"] for r in rows)
    assert manifest.build_manifest(docs.limit(0), "id", "part", leaf).collect() == []


def test_row_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, None, "é"), (2, "-", "")], "a long, b string, c string")
    got = [r[0] for r in rows.orderBy("a").select(manifest.row_digest("a", "b", "c")).collect()]
    assert got == [digest("1:1-2:é"), digest("1:21:-0:")]
