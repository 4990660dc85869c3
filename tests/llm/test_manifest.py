"""Manifest roots and proofs against a plain version that builds every tree level by level."""

from hashlib import sha256

from pyspark.sql import functions as F

from tessera.llm import manifest

ROWS = "doc_id long, lang string, text string, tree string, place string, digest int, found_text string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_siblings(levels, i):
    found = []
    for level in levels[:-1]:
        run = level[i // 8 * 8:i // 8 * 8 + 8]
        found += run[:i % 8] + run[i % 8 + 1:]
        i //= 8
    return found


def value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def sealed(spark, rows):
    table = spark.createDataFrame([(*r[:3], "x", None, 1, r[3]) for r in rows], ROWS).repartition(5)
    leaves = table.select("*", manifest.text_leaf("doc_id", "lang", "text").alias("leaf"),
                          manifest.text_leaf("doc_id", "lang", "found_text").alias("found"))
    return manifest.build_manifest(leaves)


def check(spark, rows):
    """Rows are (doc_id, lang, text, text found later)."""
    made = sealed(spark, rows)
    trees = {}
    for i, lang, text, later in rows:
        leaf = digest(map(value, (i, lang, text)))
        trees.setdefault(lang, []).append(((i is not None, i or 0), leaf, i, text, digest(map(value, (i, lang, later)))))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    levels = {t: plain_levels([r[1] for r in sorted(trees[t])]) for t in names}
    top = plain_levels([levels[t][-1][0] for t in names])
    assert made.root.hex() == top[-1][0]
    want = []
    for k, t in enumerate(names):
        for place, (_, leaf, i, text, later) in enumerate(sorted(trees[t])):
            proof = digest(plain_siblings(levels[t], place) + plain_siblings(top, k))
            want.append((i, t, text, leaf, levels[t][-1][0], proof, later == leaf))
    shown = [F.lower(F.hex(c)).alias(c) for c in ("row.leaf", "subroot", "proof")]
    folded = manifest.fold_leaves(made, "found")
    got = folded.select("row.doc_id", "row.lang", "row.text", *shown, "verified").collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    return folded, levels, top


def test_proofs_of_every_row(spark):
    """Trees of one leaf, of whole and broken runs, of several blocks, and without a name."""
    sizes = {"en": 1300, "fr": 64, "de": 9, "es": 1, None: 520, "": 8, "é": 2, "z": 3, "a": 1, "b": 1}
    rows = [(i * 7 % n if n > 1 else i, t, f"Text {i} of {t}" if i % 5 else None, f"text {i} of {t}" if i % 15 == 1 else (f"Text {i} of {t}" if i % 5 else None))
            for t, n in sizes.items() for i in range(n)]
    folded, levels, top = check(spark, rows)
    # A changed row folds to the root of a dataset that holds the change.
    changed = next(r for r in rows if r[1] == "fr" and r[2] != r[3])
    root = folded.where((F.col("row.lang") == "fr") & (F.col("row.doc_id") == changed[0])).head().folded
    assert sealed(spark, [(*r[:2], r[3] if r is changed else r[2], None) for r in rows]).root == bytes(root)


def test_repeated_ids_and_few_rows(spark):
    check(spark, [(None, "en", "a", "a")] * 3 + [(None, "en", "b", "a"), (4, "en", "", ""), (4, "en", None, "")])
    check(spark, [(1, None, None, None)])


def test_no_rows(spark):
    made = sealed(spark, [])
    assert made.root is None and manifest.fold_leaves(made, "found").isEmpty()
