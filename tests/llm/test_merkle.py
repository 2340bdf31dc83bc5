"""The Merkle manifest against one built node by node. All rows are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import merkle, queries


def sha(text):
    return sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf_of(row, text):
    return sha("".join(map(field, (row["doc_id"], row["source"], row["lang"], row["n_chars"], text))))


def tree(nodes):
    """Root, and for every leaf the siblings left and right on its way there."""
    at, ways = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            run = i // 8 * 8
            way.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 8])))
        at = [i // 8 for i in at]
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def expected(rows):
    from zlib import crc32

    langs = sorted({r["lang"] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = {lang: sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"]) for lang in langs}
    trees = {lang: tree([leaf_of(r, r["text"]) for r in members[lang]]) for lang in langs}
    root, tops = tree([trees[lang][0] for lang in langs])
    out = {}
    for lang, top in zip(langs, tops):
        for row, way in zip(members[lang], trees[lang][1]):
            text = row["text"]
            if text is not None and crc32(str(row["doc_id"]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf_of(row, text)
            for left, right in way + top:
                node = sha(left + node + right)
            out[row["doc_id"]] = (leaf_of(row, row["text"]), trees[lang][0], root,
                                  sha("".join(left + right for left, right in way + top)), node, node == root)
    return out


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, at long, node string"


@pytest.mark.parametrize("levels", [1, 4])
@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 150, None: 9, "é": 8, "de": 1, "fr": 65},
                                   {f"l{i}": 1 + i % 3 for i in range(20)}])
def test_manifest_equals_one_built_node_by_node(spark, workdir, sizes, levels):
    texts = ["Some Text", "lower", None, "", "É Ü"]
    rows, langs = [], [lang for lang, n in sizes.items() for _ in range(n)]
    for i, lang in enumerate(langs):
        rows.append({"doc_id": i * 7919 % 1009, "text": texts[i % 5], "lang": lang,
                     "source": None if i % 4 else "s:1", "n_chars": None if i % 6 == 0 else i})
    data = [(*r.values(), "x", 1, "y") for r in rows]
    spark.createDataFrame(data, SCHEMA).repartition(3).write.parquet(f"{workdir}/documents.parquet")
    got = queries.dataset_manifest(spark, workdir, levels).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows) and len(got) == len(rows)


def test_versions_copy_only_the_way_to_the_root(spark):
    leaves = [(None, i, sha(str(i)), sha("new") if i == 5 else None) for i in range(64)]
    found = merkle.merkle_versions(spark.createDataFrame(leaves, "tree string, id long, leaf string, changed string"))
    first, changed = {r.id: r.version for r in found.collect() if r.id != 5}, found.where("id = 5").first()
    assert len(changed.version) == 3 and changed.version[-1] != changed.root
    assert not set(changed.version) & {node for nodes in first.values() for node in nodes}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "tree string, id long, leaf string, changed string"
    rows = [("a", None, sha("x"), None), ("a", 1, sha("y"), None), ("a", 1, sha("y"), None)]
    found = merkle.merkle_versions(spark.createDataFrame(rows, schema)).orderBy("id").collect()
    assert [r.id for r in found] == [None, 1, 1]
    assert {r.root for r in found} == {sha(sha("x") + sha("y") + sha("y"))}
    assert merkle.merkle_versions(spark.createDataFrame([], schema)).where(F.lit(True)).count() == 0
