import random
import re

import xxhash

from farebox.llm.components import connected_components
from farebox.llm.scratch import Scratch
from farebox.llm.simhash import close_pairs, keep_one_of_each_group, near_duplicate_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, near):
    """Smallest member of each node's component, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            least = min(label[b] for b in nodes if near(a, b))
            if least < label[a]:
                label[a], changed = least, True
    return label


def test_groups_equal_comparison_of_all_documents(spark):
    rng = random.Random(3)
    base = [[rng.choice(["Alpha", "beta", "Ö", "gamma", "x1", "delta,"]) + str(rng.randrange(30)) for _ in range(150)] for _ in range(8)]
    rows = [(1, None), (2, ""), (3, " \t"), (4, "one"), (5, "ONE"), (6, "one two")]
    for i in range(10, 90):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "new"
        rows.append((i, "\n".join(words)))
    rows.append(rows[-1])
    marks = {i: plain_fingerprint(t) for i, t in rows}
    label = plain_groups(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 3)
    out = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, out)) == sorted((i, f"{marks[i]:016x}", label[i]) for i, _ in rows)


def test_one_row_of_each_group_stays(spark):
    rows = [(2, "a b c d", "p"), (1, "a b c d", "q"), (1, "a b c d", "q"), (3, "other words stand here", None), (None, "a b c d", "r")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(kept.collect(), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)
    assert keep_one_of_each_group(kept.limit(0)).count() == 0


def test_close_pairs_lose_no_link(spark):
    rng = random.Random(9)
    marks = set()
    for _ in range(40):
        mark = rng.choice([rng.getrandbits(64), 0, (1 << 64) - 1])
        marks.add(mark)
        for _ in range(6):
            marks.add(mark ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))))
    signed = sorted(m - (1 << 64) if m >> 63 else m for m in marks)
    df = spark.createDataFrame([(m,) for m in signed], "fingerprint long")
    for distance in (1, 2, 3, 5):
        found = {tuple(r) for r in close_pairs(df, distance).collect()}
        assert found == {(a, b) for a in signed for b in signed if a > b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(1, 40)] + [(i, 50) for i in range(51, 80)] + [(101, 100), (102, 101), (102, 100)]
    out = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark)).collect()))
    assert out == {**{i: 1 for i in range(2, 41)}, **{i: 50 for i in range(51, 80)}, 101: 100, 102: 100}
