import hashlib

import pytest

from tagpulse.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, slot):
    out = []
    for nodes in levels[:-1]:
        run = slot // 8 * 8
        out += [n for i, n in enumerate(nodes[run:run + 8], run) if i != slot]
        slot //= 8
    return out


def plain_check(rows):
    """The same results from whole trees in memory."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for lang in langs]
    levels = [plain_levels([r[2] for r in tree]) for tree in trees]
    top = plain_levels([x[-1][0] for x in levels])
    out = []
    for k, (tree, own) in enumerate(zip(trees, levels)):
        for slot, (doc_id, _, leaf, claimed) in enumerate(tree):
            root = top[-1][0]
            proof = sha(*siblings(own, slot), *siblings(top, k))
            nodes = [r[2] for r in tree]
            nodes[slot] = claimed or leaf
            roots = [x[-1][0] for x in levels]
            roots[k] = plain_levels(nodes)[-1][0]
            folded = plain_levels(roots)[-1][0]
            out.append((doc_id, leaf, own[-1][0], root, proof, folded, folded == root))
    return out


@pytest.mark.parametrize("levels", [4, 1])
def test_trees_equal_whole_ones_in_memory(spark, tmp_path, levels):
    sizes = {"en": 150, None: 9, "fr": 8, "é": 1, "": 65, "z": 64} | {f"l{i}": 1 for i in range(5)}
    rows, doc_id = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            doc_id += 7
            rows.append((doc_id % 1009, lang, sha(str(doc_id)), sha("other") if doc_id % 3 == 0 else None))
    rows += [(None, "fr", sha("x"), None), (None, "fr", sha("x"), None), (5, "en", sha("b"), None), (5, "en", sha("a"), sha("a"))]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, claimed string").repartition(5)
    got = [tuple(r) for r in merkle.check_against_manifest(frame, f"{tmp_path}/m", tier_levels=levels).collect()]
    assert sorted(got, key=repr) == sorted(plain_check(rows), key=repr)
    assert any(not r[-1] for r in got)


def test_one_row_is_its_own_root_and_no_rows_have_none(spark, tmp_path):
    frame = spark.createDataFrame([(1, "en", sha("x"), None)], "doc_id long, lang string, leaf string, claimed string")
    assert tuple(merkle.check_against_manifest(frame, f"{tmp_path}/one").first()) == (1, sha("x"), sha("x"), sha("x"), sha(""), sha("x"), True)
    assert merkle.check_against_manifest(frame.limit(0), f"{tmp_path}/none").count() == 0


def test_digest_of_a_record(spark):
    frame = spark.createDataFrame([(-7, "é", None), (None, "", 5)], "a long, b string, c int")
    got = [r[0] for r in frame.select(merkle.record_digest(frame.a, frame.b, frame.c)).collect()]
    assert got == [sha("2:-7", "2:é", "-"), sha("-", "0:", "1:5")]
