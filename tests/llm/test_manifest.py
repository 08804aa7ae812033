"""The manifest's digests against a plain construction, and tampered documents. All texts are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from gapmap.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root, and per leaf its siblings in a row."""
    beside, at, level = [""] * len(leaves), list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, own in enumerate(at):
            run = own // 3 * 3
            beside[i] += "".join(level[run:own] + level[own + 1 : run + 3])
            at[i] = own // 3
        level = [digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], beside


@pytest.mark.parametrize("levels", [1, 5])  # trees of many blocks and of a few
def test_digests_equal_a_plain_construction(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 2, "": 1, "a": 3, "b": 4, "é": 28, "z": 260, "漢": 9}
    rows, i = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((i * 7 % 1009, source, None if i % 5 == 0 else f"tëxt\n{i}", "x"))
            i += 1
    rows.append((rows[4][0], rows[4][1], "same id", "x"))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string").repartition(5)
    built = manifest.build_manifest(docs, ["doc_id", "source", "text"], keep=["text"])
    path, leaf = F.col("path"), F.col("leaf")
    got = built.select("doc_id", "text", "leaf", "subroot", "root", manifest.siblings_digest(path), manifest.folded_root(leaf, path)).collect()

    subroots, found = [], []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        leaves = []
        for doc_id, _, text, _ in (r for r in rows if r[1] == source):
            values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, text)]
            leaves.append((doc_id, digest(*values), text))
        leaves.sort(key=lambda leaf: leaf[:2])
        subroot, beside = tree([leaf for _, leaf, _ in leaves])
        found += [(doc_id, text, leaf, subroot, own, len(subroots)) for (doc_id, leaf, text), own in zip(leaves, beside)]
        subroots.append(subroot)
    root, above = tree(subroots)
    want = [(doc_id, text, leaf, subroot, root, digest(own, above[group]), root) for doc_id, text, leaf, subroot, own, group in found]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_a_changed_document_leads_to_another_root(spark):
    docs = spark.createDataFrame([(i, "s", f"text {i}") for i in range(10)], "doc_id int, source string, text string")
    built = manifest.build_manifest(docs, ["doc_id", "text"], keep=["text"])
    changed = F.when(F.col("doc_id") == 4, "text  4").otherwise(F.col("text"))
    now = manifest.folded_root(manifest.document_leaf("doc_id", changed), F.col("path"))
    assert [r["doc_id"] for r in built.where(now != F.col("root")).collect()] == [4]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id int, source string, text string")
    assert manifest.build_manifest(docs, ["doc_id", "text"]).count() == 0
