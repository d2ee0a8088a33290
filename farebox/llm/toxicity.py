"""Score texts for toxicity with a small recurrent network.

A text is read in overlapping windows of words. Each word enters as a learned
vector of its own plus the mean of learned vectors of its runs of characters, so
that unseen spellings and inflections are not blank. A gated recurrent unit reads the window in
either direction, attention pools its states, and a logistic unit scores the
result. A text is as toxic as its worst window.

The network is trained in numpy on a bounded sample of labelled texts. Only
whole texts are labelled, so each training step scores all windows of a text
and learns from the worst one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.columns import map_texts, without
from farebox.llm.words import ALPHANUMERIC, as_texts, split_words, text_slices, word_hashes

WIDTH, STEP = 32, 16
VOCABULARY = 1 << 14
# A run ends at each byte of a word and holds up to this many; it tells apart words of the same letters.
RUN = 4
INPUT, HIDDEN = 16, 8
_SLICE = 1 << 18
Model = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _tanh(x: np.ndarray) -> np.ndarray:
    return 2 * _sigmoid(2 * x) - 1


def new_model(seed: int = 0) -> Model:
    draw = np.random.default_rng(seed)
    shapes = {"attention": (2 * HIDDEN,), "out": (2 * HIDDEN,)}
    for side in ("forward", "backward"):
        shapes |= {f"{side}.in": (INPUT, 3 * HIDDEN), f"{side}.state": (HIDDEN, 3 * HIDDEN), f"{side}.bias": (3 * HIDDEN,)}
    model = {name: (draw.normal(size=shape) * 0.3).astype(np.float32) for name, shape in shapes.items()}
    # Words and runs that training never meets add nothing.
    entries = {name: np.zeros((VOCABULARY, INPUT), np.float32) for name in ("words", "chars")}
    return model | entries | {"bias": np.zeros(1, np.float32)}


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 14)).astype(np.int64)


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window, given the first word of each text.

    Windows start every ``STEP`` words, and the last one ends with the text.
    """
    counts = np.diff(first)
    each = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WIDTH) // STEP)), 0)
    text = np.repeat(np.arange(len(counts)), each)
    place = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    return first[text] + np.minimum(place * STEP, np.maximum(counts[text] - WIDTH, 0)), text


class Texts:
    """The distinct words of some texts, and the windows that hold them."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, ALPHANUMERIC)
        hashes, seen, self.word = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        self.bucket = _bucket(hashes)
        self.length = words.end[seen] - words.start[seen]
        self.first_char = np.cumsum(self.length) - self.length
        inside = np.arange(self.length.sum()) - np.repeat(self.first_char, self.length)
        runs = chars = words.data[np.repeat(words.start[seen], self.length) + inside].astype(np.uint64)
        for back in range(1, RUN):
            runs = runs | np.where(inside >= back, np.roll(chars, back), 0) << np.uint64(8 * back)
        self.chars = _bucket(runs * np.uint64(0x9E3779B97F4A7C15))  # 2^64 over the golden ratio
        self.start, self.text = windows(words.first)
        self.size = np.minimum(WIDTH, words.first[self.text + 1] - self.start)

    def at(self, chosen: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Distinct-word numbers of windows, (step, window), and which steps count."""
        places = self.start[chosen] + np.arange(WIDTH)[:, None]
        return self.word[np.minimum(places, len(self.word) - 1)], np.arange(WIDTH)[:, None] < self.size[chosen]

    def inputs(self, words: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """A row per distinct word: its own entry plus the mean of its runs'."""
        if not len(self.length):
            return np.zeros((0, words.shape[1]), np.float32)
        return words[self.bucket] + np.add.reduceat(chars[self.chars], self.first_char) / self.length[:, None].astype(np.float32)


def _read(entered: np.ndarray, at: np.ndarray, live: np.ndarray, state: np.ndarray, reverse: bool, keep: list | None) -> np.ndarray:
    """States of a gated recurrent unit after each step: (step, window, unit)."""
    now = np.zeros((at.shape[1], HIDDEN), np.float32)
    states = np.empty((len(at), at.shape[1], HIDDEN), np.float32)
    for t in reversed(range(len(at))) if reverse else range(len(at)):
        x, h = entered[at[t]], now @ state
        gates = _sigmoid(x[:, : 2 * HIDDEN] + h[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = _tanh(x[:, 2 * HIDDEN :] + reset * h[:, 2 * HIDDEN :])
        after = np.where(live[t][:, None], fresh + update * (now - fresh), now)
        if keep is not None:
            keep.append((t, now, update, reset, fresh, h[:, 2 * HIDDEN :]))
        states[t] = now = after
    return states


def _pool(model: Model, states: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over the steps: logits of the windows, weights and pooled states."""
    energy = np.where(live, states @ model["attention"], -np.inf)
    weight = np.exp(energy - energy.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weight, states)
    return pooled @ model["out"] + model["bias"], weight, pooled


def window_logits(model: Model, texts: Texts) -> np.ndarray:
    """Logit of every window."""
    if not len(texts.start):
        return np.zeros(0, np.float32)
    at, live = texts.at()
    vectors, sides = texts.inputs(model["words"], model["chars"]), []
    for side in ("forward", "backward"):
        entered = vectors @ model[f"{side}.in"] + model[f"{side}.bias"]
        sides.append(_read(entered, at, live, model[f"{side}.state"], side == "backward", None))
    return _pool(model, np.concatenate(sides, axis=2), live)[0]


def gradients(model: Model, texts: Texts, chosen: np.ndarray, labels: np.ndarray) -> Model:
    """Gradients of the mean logistic loss of the chosen windows."""
    at, live = texts.at(chosen)
    vectors = texts.inputs(model["words"], model["chars"])
    kept, sides = {}, []
    for side in ("forward", "backward"):
        entered = vectors @ model[f"{side}.in"] + model[f"{side}.bias"]
        sides.append(_read(entered, at, live, model[f"{side}.state"], side == "backward", kept.setdefault(side, [])))
    states = np.concatenate(sides, axis=2)
    logits, weight, pooled = _pool(model, states, live)
    error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    out = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * model["out"]
    to_weight = np.einsum("bh,tbh->tb", to_pooled, states)
    to_energy = weight * (to_weight - (weight * to_weight).sum(axis=0))
    out["attention"] = np.einsum("tb,tbh->h", to_energy, states)
    to_states = weight[:, :, None] * to_pooled + to_energy[:, :, None] * model["attention"]
    to_vectors = np.zeros_like(vectors)
    for side, part in (("forward", slice(0, HIDDEN)), ("backward", slice(HIDDEN, None))):
        state, into = model[f"{side}.state"], model[f"{side}.in"]
        to_state, to_entered = np.zeros_like(state), np.zeros((len(vectors), 3 * HIDDEN), np.float32)
        back = np.zeros((at.shape[1], HIDDEN), np.float32)
        for t, before, update, reset, fresh, recalled in reversed(kept[side]):
            total = back + to_states[t][:, part]
            moved = np.where(live[t][:, None], total, 0)
            to_fresh = moved * (1 - update) * (1 - fresh**2)
            to_update = moved * (before - fresh) * update * (1 - update)
            to_reset = to_fresh * recalled * reset * (1 - reset)
            to_x = np.hstack([to_update, to_reset, to_fresh])
            to_h = np.hstack([to_update, to_reset, to_fresh * reset])
            np.add.at(to_entered, at[t], to_x)
            to_state += before.T @ to_h
            back = total - moved + moved * update + to_h @ state.T
        out |= {f"{side}.state": to_state, f"{side}.in": vectors.T @ to_entered, f"{side}.bias": to_entered.sum(axis=0)}
        to_vectors += to_entered @ into.T
    out["words"], out["chars"] = np.zeros_like(model["words"]), np.zeros_like(model["chars"])
    np.add.at(out["words"], texts.bucket, to_vectors)
    np.add.at(out["chars"], texts.chars, np.repeat(to_vectors / texts.length[:, None], texts.length, axis=0))
    return out


def _worst(logits: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Index of the window with the largest logit of each text that has any."""
    order = np.lexsort((-logits, text))
    return order[np.flatnonzero(np.diff(text[order], prepend=-1))]


def train(texts: list[str], labels: list[int], steps: int = 160, batch: int = 64, rate: float = 0.01) -> Model:
    """Fit a network with Adam, in passes over all texts until ``steps`` are done."""
    model, labels = new_model(), np.array(labels, np.float32)
    texts = pc.utf8_lower(pa.array(texts, pa.large_string()))
    mean, square = ({n: np.zeros_like(v) for n, v in model.items()} for _ in range(2))
    draw, step = np.random.default_rng(1), 0
    for _ in range(math.ceil(steps / math.ceil(len(texts) / batch)) if len(texts) else 0):
        order = draw.permutation(len(texts))
        for low in range(0, len(order), batch):
            some = Texts(texts.take(pa.array(order[low : low + batch])))
            if not len(some.start):
                continue
            chosen = _worst(window_logits(model, some), some.text)
            found, step = gradients(model, some, chosen, labels[order[low : low + batch]][some.text[chosen]]), step + 1
            for name, gradient in found.items():
                mean[name] += 0.1 * (gradient - mean[name])
                square[name] += 0.001 * (gradient**2 - square[name])
                scale = np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8
                model[name] -= rate * mean[name] / (1 - 0.9**step) / scale
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1500, longest: int = 10_000, key: str = "doc_id", text: str = "text") -> Model:
    """Train on at most ``per_class`` texts labelled 1 and as many labelled 0, drawn
    by a hash of the id, of up to ``longest`` characters each.

    The classes are drawn alike but are not alike in number, so the network's bias
    is then moved by the odds between their shares in all labels. ``prior`` is the
    share of texts labelled 1.
    """
    known = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").alias(key)).agg(F.max("toxic").alias("toxic"))
    drawn = [known.where(F.col("toxic") == c).orderBy(F.xxhash64(key), key).limit(per_class) for c in (0, 1)]
    short = docs.select(key, F.col(text).alias("text")).where(F.char_length("text") <= longest)
    # The drawn labels are few by construction, so the texts stay where they are.
    rows = sorted(short.join(F.broadcast(drawn[0].unionByName(drawn[1])), key).select("text", "toxic").collect())
    model = train([r.text for r in rows], [r.toxic for r in rows])
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    drawn_toxic = sum(r.toxic for r in rows)
    odds = (toxic + 1) / (total - toxic + 1) * (len(rows) - drawn_toxic + 1) / (drawn_toxic + 1)
    return model | {"bias": model["bias"] + np.float32(np.log(odds)), "prior": np.array([toxic / max(total, 1)])}


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` plus ``score``, from 0 to 1, the highest of all windows of the text.

    A text without words (NULL, empty, only signs) gets the share of toxic texts
    among the training texts. An input column named ``score`` gives way.
    """
    docs = without(docs, "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, scores = pc.utf8_lower(as_texts(batch.column(text))), np.full(len(batch), model["prior"][0], np.float64)
            for low, high in text_slices(column, _SLICE):
                texts = Texts(column[low:high])
                logits = window_logits(model, texts)
                worst = _worst(logits, texts.text)
                scores[low + texts.text[worst]] = _sigmoid(logits[worst])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return map_texts(docs, run, docs.withColumn("score", F.lit(0.0)).schema)
