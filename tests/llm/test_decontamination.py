import random
import re

from farebox.llm.decontamination import find_benchmark_items, remove_contaminated


def split(text):
    return re.findall(r"[a-z0-9\u0080-\U0010ffff]+", (text or "").lower())


def shingles(text, width):
    words = split(text)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)) if words}


def test_equals_exact_containment(spark):
    rng = random.Random(2)
    words = [f"{x}{i}" for i in range(40) for x in ("Ab", "é", "zu")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 5, 12, 30, 90]))) for i in range(30)] + [(30, None), (31, " "), (32, "a b"), (3, "again x y z u v")]
    docs = [(900, None), (901, ""), (902, "A, b!"), (903, "a b c")]
    for i in range(150):
        item = rng.choice(items)[1] or ""
        parts = item.split()
        for _ in range(rng.randrange(4)):
            parts and parts.__setitem__(rng.randrange(len(parts)), "changed")
        docs.append((i, f"{text(rng.randrange(60))}\n{', '.join(parts).upper()} {text(rng.randrange(3000))}"))
    docs.append(docs[-1])
    want = set()
    for d, t in docs:
        held = {width: shingles(t, width) for width in range(1, 6)}
        for i, item in items:
            width = min(5, max(1, len(split(item))))
            own = held[width]
            if (s := shingles(item, width)) and len(s & own) >= 0.8 * len(s):
                want.add((d, i))
    df = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_items(df, bench).collect()
    assert len(want) > 20 and {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    kept = remove_contaminated(df, bench)
    assert kept.columns == df.columns
    hit = {d for d, _ in want}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _ in docs if d not in hit)


def test_short_item_inside_a_longer_document(spark):
    docs = spark.createDataFrame([(1, "They asked: who wrote Hamlet? Nobody knew."), (2, "Hamlet wrote who knows what to whom")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Who wrote Hamlet?")], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_items(docs, items).collect()] == [(1, 7, 1.0)]
    assert [r.doc_id for r in remove_contaminated(docs, items).collect()] == [2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(docs, none).collect() == [] and remove_contaminated(docs, none).count() == 1
    assert find_benchmark_items(docs.limit(0), docs.toDF("item_id", "text")).collect() == []
