"""The seal equals a tree folded in plain Python, and exactly the altered rows fail."""

from __future__ import annotations

from hashlib import sha256

import pytest

from logscope.llm.manifest import append, check_rows, place_of, siblings

SCHEMA = "doc_id long, lang string, text string, back string, leaf long, tree string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The top node, and for each leaf the digests of its siblings from below."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        proofs = [p + "".join(runs[i // 8][: i % 8] + runs[i // 8][i % 8 + 1 :]) for p, i in zip(proofs, at, strict=True)]
        nodes, at = [h(*r) for r in runs], [i // 8 for i in at]
    return (nodes or [None])[0], proofs


def expected(rows):
    def leaf(row, text):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], text)])

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    ordered = {g: sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[2]), leaf(r, r[3]))) for g in names}
    trees = {g: tree([leaf(r, r[2]) for r in ordered[g]]) for g in names}
    root, upper = tree([trees[g][0] for g in names])
    return sorted(
        (repr(r[0]), leaf(r, r[2]), trees[g][0], root, proof + above, r[2] == r[3])
        for g, above in zip(names, upper, strict=True)
        for r, proof in zip(ordered[g], trees[g][1], strict=True)
    )


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, "de": 9}, {"en": 4200, None: 513, "": 1, "de": 512, "fr": 65, **{f"x{i}": 2 for i in range(9)}}])
def test_equals_a_tree_folded_by_hand(spark, sizes):
    rows = [(i * 7, lang, f"Text {i} é", f"text {i} é" if i % 3 == 0 else f"Text {i} é", 1, "t") for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "en", "no id", "no id", 1, "t")] * 2 + [(7, "en", None, None, 1, "t"), (7, "en", "", "", 1, "t"), (7, "en", None, "", 1, "t"), (5, "en", "long " * 50_000, "long " * 50_000, 1, "t")]
    out = check_rows(spark.createDataFrame(rows, SCHEMA).repartition(4), ["doc_id", "text"], ["doc_id", "back"]).collect()
    assert sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, r.proof, r.folded_root == r.root) for r in out) == expected(rows)


@pytest.mark.parametrize("leaves", [1, 7, 8, 9, 64, 65, 200, 511, 512])
def test_nodes_stand_where_arithmetic_says(leaves):
    digests = [h(str(i)) for i in range(leaves)]
    log = append(digests, 3)
    assert [log[place_of(0, i, leaves)] for i in range(leaves)] == digests
    assert place_of(3, 0, leaves) == len(log) - 1
    assert [siblings(log, leaves, i) for i in range(leaves)] == tree(digests)[1]


def test_empty_table(spark):
    assert check_rows(spark.createDataFrame([], SCHEMA), ["doc_id", "text"], ["doc_id", "back"]).count() == 0


def test_proofs_are_read_and_folded_in_one_python_step(spark):
    """Long proofs handed from one Python worker to another within a task could stop a large job for good."""
    rows = spark.range(1_100).selectExpr("id AS doc_id", "if(id % 11 = 0, 'de', 'en') AS lang", "cast(id AS string) AS text")
    checked = check_rows(rows, ["doc_id", "text"], ["doc_id", "text"])
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("Repartition")[0].count("InArrow") == 1
    assert "CoGroups" not in plan
    assert checked.where("folded_root = root").count() == 1_100
