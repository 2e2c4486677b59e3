"""The dataset manifest against a tree built in plain Python, on documents made up here."""

import hashlib
import zlib

import pytest

from counterline.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place string, root int"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][i: i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _siblings(levels, i):
    for level in levels[:-1]:
        run = i - i % 3
        yield "".join(level[run:i]), "".join(level[i + 1: run + 3])
        i //= 3


def _leaf(row, text):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(r for r in rows if r[1] == s) for s in sources}
    trees = {s: _tree([_leaf(r, r[4]) for r in members[s]]) for s in sources}
    top = _tree([trees[s][-1][0] for s in sources])
    root, out = top[-1][0], {}
    for at, source in enumerate(sources):
        for i, row in enumerate(members[source]):
            path = [*_siblings(trees[source], i), *_siblings(top, at)]
            changed = row[4] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0
            node = _leaf(row, row[4].replace("\n", "") if changed else row[4])
            for left, right in path:
                node = _h(left, node, right)
            out[row[0]] = (trees[source][0][i], trees[source][-1][0], root, _h(*[a + b for a, b in path]), node, node == root)
    return out


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "RUN", 3**levels)
    sources = [None, "", "é", "z", "Z", "one"]
    rows = [(i, "big" if i % 3 else sources[i // 3 % 5], None if i % 7 == 0 else "en", None if i % 11 == 0 else i,
             [None, "", "line\nbreak", "plain é"][i % 4], "own", 1) for i in range(100)]
    rows.append((1000, "one", None, None, "a\nb", "own", 1))
    found = merkle.tamper_check(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _expected(rows)


def test_own_columns_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "s", "a" * 64, "x"), (1, "s", "a" * 64, "x"), (None, None, "b" * 64, "y")],
                                 "doc_id long, source string, leaf string, path string")
    found = merkle.prove(rows.withColumn("group", rows.path)).collect()
    pair = _h("a" * 64, "a" * 64)
    assert sorted((r.doc_id or 0, r.group, r.subroot, r.root) for r in found) == [
        (0, "y", "b" * 64, _h("b" * 64, pair)), (1, "x", pair, _h("b" * 64, pair)), (1, "x", pair, _h("b" * 64, pair))]
    assert merkle.prove(rows.drop("path").limit(0)).collect() == []
    lone = merkle.prove(rows.drop("path").where("doc_id is null")).first()
    assert lone.root == lone.subroot == lone.leaf and lone.path == []
