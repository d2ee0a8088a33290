import random

import numpy as np
import pyarrow as pa

from farebox.llm.toxicity import STEP, WIDTH, Texts, fit_toxicity, gradients, new_model, score_toxicity, train, window_logits, windows


def test_windows_cover_every_word():
    counts = [0, 1, WIDTH, WIDTH + 1, 0, 5 * WIDTH + 3]
    first = np.concatenate([[0], np.cumsum(counts)])
    start, text = windows(first)
    for i, n in enumerate(counts):
        own = start[text == i] - first[i]
        assert {w for s in own for w in range(s, min(s + WIDTH, n))} == set(range(n))
        assert (np.diff(own) <= STEP).all() and len(own) == len(set(own))


def test_gradients_equal_differences():
    texts = Texts(pa.array(["you bad word here", "a fine day é", " ".join(map(str, range(40)))], pa.large_string()))
    labels, chosen = np.array([1, 0, 1, 0], np.float32), np.arange(4)[: len(texts.start)]
    labels = labels[: len(chosen)]
    model = {n: v.astype(np.float64) for n, v in new_model().items()}
    found = gradients(model, texts, chosen, labels)

    def loss():
        logits = window_logits(model, texts)[chosen]
        return np.mean(np.log1p(np.exp(logits)) - labels * logits)

    for name in found:
        at = np.unravel_index(np.abs(found[name]).argmax(), found[name].shape)
        value = model[name][at]
        model[name][at] = value + 1e-2
        above = loss()
        model[name][at] = value - 1e-2
        assert abs((above - loss()) / 2e-2 - found[name][at]) < 2e-3 + 0.03 * abs(found[name][at]), name
        model[name][at] = value


def test_order_of_characters_tells_words_apart():
    # Made-up words: the marked ones hold "drax", the others the same letters in another order.
    rng = random.Random(4)

    def text(part):
        words = ["".join(rng.choice("eioubcfg") for _ in range(5)) for _ in range(30)]
        return " ".join(w[:2] + part + w[2:4] if i % 6 == 0 else w for i, w in enumerate(words))

    def texts(count):
        return [text("drax" if i % 2 else rng.choice(["xard", "rdxa", "axdr"])) for i in range(count)]

    model = train(texts(600), [i % 2 for i in range(600)])
    seen = Texts(pa.array(texts(200), pa.large_string()))
    logits = window_logits(model, seen)
    worst = np.full(200, -np.inf)
    np.maximum.at(worst, seen.text, logits)
    assert np.mean((worst > 0) == (np.arange(200) % 2)) > 0.9


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(8)
    insults = ["zork", "blarg", "fnord"]  # made up for the test
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rng.choice("aeioubcdfg") for _ in range(rng.randrange(2, 7))) for _ in range(rng.randrange(5, 150))]
        if i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(insults)
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    marks = spark.createDataFrame([*labels, (1, None), (3, 0), (5000, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs.where("doc_id < 600"), marks)
    out = score_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in out]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "!? —"), (4, "zork " * 100_000)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(odd, model).collect()}
    assert scores[1] == scores[2] and scores[4] > 0.5 and all(0 <= s <= 1 for s in scores.values())
    none = fit_toxicity(docs.limit(0), marks)
    assert score_toxicity(odd, none).count() == 4 and score_toxicity(odd.limit(0), none).collect() == []
