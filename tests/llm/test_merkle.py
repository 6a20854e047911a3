"""Merkle proofs against trees built in memory."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm import merkle

SCHEMA = "source string, doc_id long, text string, root int"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text):
    return _digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (doc_id, text)))


def _tree(nodes):
    """The top and, for every leaf, what stands beside its path."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            run = place // 3 * 3
            path.append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 3])))
        nodes = [_digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        places = [place // 3 for place in places]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_are_those_of_whole_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "WIDTHS", [3**level for level in range(levels + 1)])
    rows = [("big", i * 7 % 41, f"text {i}", 0) for i in range(41)]
    rows += [("big", 5, None, 0), ("big", 5, None, 0), ("big", None, "", 0), (None, 1, "é", 0), ("one", 9, "x" * 5000, 0), ("", 3, "a", 0)]
    documents = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.record_digest("doc_id", F.col("text")))
    found = merkle.prove_rows(documents, "source", "doc_id", "leaf").withColumn("folded", merkle.folded_root("leaf", "proof"))

    groups = defaultdict(list)
    for source, doc_id, text, _ in rows:
        groups[source].append((doc_id is not None, doc_id or 0, _leaf(doc_id, text)))
    groups = {source: [leaf for *_, leaf in sorted(groups[source])] for source in sorted(groups, key=lambda s: (s is not None, s or ""))}
    tops = {source: _tree(leaves) for source, leaves in groups.items()}
    root, above = _tree([top for top, _ in tops.values()])
    expected = [(source, leaf, top, root, path + upper) for (source, (top, paths)), upper in zip(tops.items(), above)
                for leaf, path in zip(groups[source], paths)]
    got = [(row.source, row.leaf, row.subroot, row.root, [tuple(step) for step in row.proof]) for row in found.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert {row.folded for row in found.collect()} == {root}


def test_changed_rows_do_not_lead_to_the_root(spark):
    documents = spark.range(10).select(F.lit("a").alias("source"), "id", merkle.record_digest("id").alias("leaf"))
    found = merkle.prove_rows(documents, "source", "id", "leaf").select(
        "root", merkle.folded_root(merkle.record_digest(F.col("id") + 1), "proof").alias("folded"))
    assert found.where("root = folded").isEmpty()


def test_an_empty_table_has_no_proofs(spark):
    documents = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("x"))
    assert merkle.prove_rows(documents, "source", "doc_id", "leaf").isEmpty()
