import hashlib

from tidewater.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, received string, tree int, steps int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def climbed(nodes):
    """The root over all nodes and each one's siblings, one run at a time."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 3 * 3:place // 3 * 3 + 3]
            paths[i].append((run[:place % 3], run[place % 3 + 1:]))
            at[i] = place // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def slow(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        trees[source] = own, *climbed([leaf(*r[:5]) for r in own])
    root, above = climbed([trees[s][1] for s in sources])
    out = []
    for source, higher in zip(sources, above, strict=True):
        own, subroot, paths = trees[source]
        for row, path in zip(own, paths, strict=True):
            folded = leaf(*row[:4], row[5])
            for left, right in path + higher:
                folded = digest(*left, folded, *right)
            steps = [("".join(left), "".join(right)) for left, right in path + higher]
            out.append((row[0], leaf(*row[:5]), subroot, root, steps, folded, folded == root))
    return sorted(out, key=str)


def answered(docs):
    return sorted(((*r[:4], [tuple(s) for s in r.steps], *r[5:]) for r in manifest.audited(docs, "received").collect()), key=str)


def test_equal_to_a_plain_tree(spark):
    """Made-up tampering: every fifth received text has lost its newlines."""
    rows = []
    for source, n in ((None, 1), ("", 3), ("a", 28), ("b", 730), ("Ω", 2), ("é", 81), *((f"s{i}", 1) for i in range(30))):
        for i in range(n):
            text = [f"word\n{i}", None, "", "é\n" * 9][i % 7 if i % 7 < 4 else 0]
            rows.append((len(rows), source, ["en", None][i % 2], i, text, text and text.replace("\n", "") if i % 5 == 0 else text, 1, 2))
    rows += [rows[40]] * 2 + [(None, "a", None, None, None, None, 1, 2)]
    got = answered(spark.createDataFrame(rows, COLUMNS).repartition(7))
    assert got == slow(rows)
    assert {r[-1] for r in got} == {True, False}


def test_small_tables(spark):
    one = [(5, "x", "en", 1, "a", "b", 0, 0)]
    assert answered(spark.createDataFrame(one, COLUMNS)) == slow(one)
    assert answered(spark.createDataFrame([], COLUMNS)) == []
