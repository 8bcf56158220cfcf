"""Score texts for toxicity with a small recurrent network over overlapping windows.

Each word enters the network as a word input, the vector learned for the word, and a character
input, the largest values among the vectors learned for its beginnings and letter groups, so
that unseen forms of a word are recognised by their letters.  A
bidirectional gated recurrent network reads windows of 32 words that overlap by 8, attention
pools its states, and a text scores as high as its worst window.  The network and all vectors are
trained together in numpy from a bounded sample of labelled texts; every window of every text is scored.

Defined cases: a null or empty text is one blank window and scores accordingly low.  Labels that
are null are not learned from.  With only one class among the labels every score is 0.  Rows are
scored one by one, so repeated rows score alike; other columns are passed through.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from florum.llm.workers import kept_in_worker
from florum.sources.tables import read_table

WINDOW, STRIDE = 32, 24
HIDDEN, SIZE = 8, 4        # states per direction; values per word vector and per letter vector
INPUTS = 2 * SIZE
SAMPLE_PER_CLASS = 2000   # labelled texts learned from, per class
CACHE_SIZE = 600_000      # words whose inputs are kept
LONGEST_KEPT = 60         # letters; longer words are worked out each time
NOT_LETTERS = re.compile(r"[\W\d_]+")
CLEAN_WINDOWS = 3         # suspicious windows learned from in each clean text
TABLE_RATE = 0.2          # step size of word and letter vectors
BATCH = 4096              # windows evaluated at once


def plain(word: str) -> str:
    return NOT_LETTERS.sub("", word.lower())


def groups(word: str) -> list[str]:
    """Letter groups of a word: its beginnings of 4 to 6 letters, marked, and all groups of 5."""
    return [f"^{word[:n]}" for n in (4, 5, 6) if len(word) >= n] + [word[i:i + 5] for i in range(len(word) - 4)]


@dataclass
class Lexicon:
    """Vectors of words and letter groups, and the input of each word seen.

    ``words`` and ``groups`` give rows of the two tables; row 0 stands for everything unknown and stays zero.
    """

    words: dict[str, int]
    groups: dict[str, int]
    word_table: np.ndarray
    group_table: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((1, INPUTS), np.float32))

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("words", "groups", "word_table", "group_table")}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Rows of ``vectors`` for the words of each text; row 0 is the blank."""
        if len(self.known) > CACHE_SIZE or len(self.vectors) > CACHE_SIZE:
            self.forget()
        known, new, found = self.known, [], []
        base = len(self.vectors)
        for text in texts:
            words = text.split()
            rows = list(map(known.get, words))
            if None in rows:
                for i, row in enumerate(rows):
                    if row is None:
                        row = known.get(words[i])
                        if row is None:
                            own, letters = self.rows(plain(words[i]))
                            row = base + len(new) if own or letters else 0
                            if len(words[i]) <= LONGEST_KEPT:
                                known[words[i]] = row
                            if row:
                                new.append((own, letters))
                        rows[i] = row
            found.append(np.array(rows, np.int32))
        if new:
            starts = np.cumsum([0, *(1 + len(letters) for _, letters in new[:-1])])
            letters = np.maximum.reduceat(self.group_table[[g for _, letters in new for g in (0, *letters)]], starts)
            self.vectors = np.concatenate([self.vectors, np.concatenate([self.word_table[[own for own, _ in new]], letters], 1)])
        return found

    def forget(self) -> None:
        """Drop the inputs of words seen, as after a change of the tables."""
        self.known, self.vectors = {}, np.zeros((1, INPUTS), np.float32)

    def rows(self, word: str) -> tuple[int, list[int]]:
        """Table rows of a word and of its known letter groups."""
        return self.words.get(word, 0), [self.groups[g] for g in groups(word) if g in self.groups]


def weigh(texts: list[str], toxic: np.ndarray) -> Lexicon:
    """Tables to start training from: small random vectors for words and letter groups in three or more texts.

    The first value is the smoothed log-odds of the word or group, by the number of texts that hold it.
    """
    counts = [(Counter(), Counter()), (Counter(), Counter())]
    for text, y in zip(texts, toxic):
        words = {plain(w) for w in text.split()}
        counts[y][0].update(words)
        counts[y][1].update({g for w in words for g in groups(w)})
    n = [max(1, int((toxic == y).sum())) for y in (0, 1)]
    prior = 2.0  # texts of either class added to each count
    random = np.random.default_rng(3)

    def table(clean: Counter, bad: Counter) -> tuple[dict[str, int], np.ndarray]:
        often = sorted(key for key in clean.keys() | bad.keys() if key and clean[key] + bad[key] >= 3)
        vectors = random.normal(0, 0.02, (len(often) + 1, SIZE)).astype(np.float32)
        vectors[0] = 0
        for row, key in enumerate(often, 1):
            rate = (clean[key] + bad[key]) / (n[0] + n[1])
            w = math.log((bad[key] + 1 + prior * rate) / (n[1] + 1 + prior)) - math.log(
                (clean[key] + 1 + prior * rate) / (n[0] + 1 + prior))
            vectors[row, 0] = w / 4 if abs(w) > 0.5 else 0
        return {key: row for row, key in enumerate(often, 1)}, vectors

    (words, word_table), (letters, group_table) = (table(counts[0][i], counts[1][i]) for i in (0, 1))
    return Lexicon(words, letters, word_table, group_table)


class Inputs:
    """The inputs of training windows, computed from the tables so that these can be learned."""

    def __init__(self, lexicon: Lexicon, words: list[str], windows: np.ndarray):
        """``windows`` holds positions in ``words``; position 0 is the blank."""
        found = [lexicon.rows(w) for w in words]
        self.lexicon, self.windows = lexicon, windows
        self.own = np.array([own for own, _ in found])
        self.letters = np.zeros((len(words), 1 + max(len(g) for _, g in found)), int)  # row 0 is always among them
        for at, (_, g) in enumerate(found):
            self.letters[at, :len(g)] = g

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, Callable]:
        """Inputs of some windows, and a function from their gradient to those of the two tables."""
        used, place = np.unique(self.windows[rows], return_inverse=True)
        letters = self.letters[used]
        values = self.lexicon.group_table[letters]
        largest = values.argmax(1)
        x = np.concatenate([self.lexicon.word_table[self.own[used]], np.take_along_axis(values, largest[:, None], 1)[:, 0]], 1)

        def back(d_x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            d = np.zeros_like(x)
            np.add.at(d, place.ravel(), d_x.reshape(-1, INPUTS))
            tables = np.zeros_like(self.lexicon.word_table), np.zeros_like(self.lexicon.group_table)
            np.add.at(tables[0], self.own[used], d[:, :SIZE])
            np.add.at(tables[1], (np.take_along_axis(letters, largest, 1), np.arange(SIZE)), d[:, SIZE:])
            tables[0][0] = tables[1][0] = 0
            return tables

        return x[place.reshape(self.windows[rows].shape)], back


def windows(ids: np.ndarray) -> np.ndarray:
    """All overlapping windows of a text, the last one filled up with blanks."""
    n = 1 + max(0, -(-(len(ids) - WINDOW) // STRIDE))
    padded = np.zeros((n - 1) * STRIDE + WINDOW, np.int32)
    padded[:len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, one per direction, attention pooling and a logistic output."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        shapes = {"wx": (2, INPUTS, 3 * HIDDEN), "b": (2, 1, 3 * HIDDEN), "wh": (2, HIDDEN, 3 * HIDDEN),
                  "at": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        self.p = {k: (random.normal(0, 0.3, s) if k[0] != "b" else np.zeros(s)).astype(np.float32)
                  for k, s in shapes.items()}

    def forward(self, x: np.ndarray, keep: bool = False):
        """Logits for inputs of shape (windows, words, INPUTS); with ``keep`` also what backward needs."""
        p, n, steps = self.p, len(x), x.shape[1]
        both = np.stack([x, x[:, ::-1]])                                   # direction, window, word, input
        gates = np.einsum("dnti,dij->tdnj", both, p["wx"], optimize=True) + p["b"]
        h, states, saved = np.zeros((2, n, HIDDEN), x.dtype), np.empty((steps, 2, n, HIDDEN), x.dtype), []
        for t in range(steps):
            own = h @ p["wh"]
            zr = sigmoid(gates[t, ..., :2 * HIDDEN] + own[..., :2 * HIDDEN])
            z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
            c = np.tanh(gates[t, ..., 2 * HIDDEN:] + r * own[..., 2 * HIDDEN:])
            if keep:
                saved.append((h, z, r, c, own[..., 2 * HIDDEN:]))
            h = states[t] = c + z * (h - c)
        merged = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)   # word, window, state
        weights = merged @ p["at"]
        weights = np.exp(weights - weights.max(0))
        weights /= weights.sum(0)
        pooled = np.einsum("tn,tnh->nh", weights, merged)
        logits = pooled @ p["out"] + p["bias"]
        return (logits, (both, merged, weights, pooled, saved)) if keep else logits

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean logistic loss for the parameters and for ``x``, by back-propagation through time."""
        p = self.p
        logits, (both, merged, weights, pooled, saved) = self.forward(x, keep=True)
        d = (sigmoid(logits) - y) / len(y)
        g = {k: np.zeros_like(v) for k, v in p.items()}
        g["bias"][0], g["out"] = d.sum(), pooled.T @ d
        d_pooled = d[:, None] * p["out"]
        d_weights = np.einsum("nh,tnh->tn", d_pooled, merged)
        d_scores = weights * (d_weights - (weights * d_weights).sum(0))
        g["at"] = np.einsum("tn,tnh->h", d_scores, merged)
        d_merged = weights[..., None] * d_pooled + d_scores[..., None] * p["at"]
        d_states = np.stack([d_merged[..., :HIDDEN], d_merged[::-1, :, HIDDEN:]], axis=1)
        dh, d_both = np.zeros_like(d_states[0]), np.zeros_like(both)
        for t in reversed(range(len(saved))):
            h, z, r, c, own = saved[t]
            dh = dh + d_states[t]
            dc = dh * (1 - z) * (1 - c * c)
            dz = dh * (h - c) * z * (1 - z)
            dr = dc * own * r * (1 - r)
            d_gates = np.concatenate([dz, dr, dc], axis=-1)
            d_own = np.concatenate([dz, dr, dc * r], axis=-1)
            g["wx"] += both[:, :, t].transpose(0, 2, 1) @ d_gates
            d_both[:, :, t] = d_gates @ p["wx"].transpose(0, 2, 1)
            g["b"] += d_gates.sum(1, keepdims=True)
            g["wh"] += h.transpose(0, 2, 1) @ d_own
            dh = dh * z + d_own @ p["wh"].transpose(0, 2, 1)
        return g, d_both[0] + d_both[1][:, ::-1]

    def fit(self, inputs: Inputs, y: np.ndarray, epochs: int = 12, batch: int = 256, rate: float = 0.01) -> None:
        """Adam over shuffled batches, and plain gradient steps for the tables of its inputs; repeatable."""
        random = np.random.default_rng(11)
        m, v = ({k: np.zeros_like(a) for k, a in self.p.items()} for _ in range(2))
        step = 0
        for _ in range(max(epochs, -(-400 * batch // max(1, len(y))))):
            for rows in np.array_split(random.permutation(len(y)), -(-len(y) // batch)):
                step += 1
                x, back = inputs.of(rows)
                gradients, d_x = self.gradients(x, y[rows])
                for k, g in gradients.items():
                    m[k] += 0.1 * (g - m[k])
                    v[k] += 0.001 * (g * g - v[k])
                    self.p[k] -= (rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
                                  ).astype(np.float32)
                # Plain steps: a word seen once hardly moves, so it is not learned by heart.
                for table, g in zip((inputs.lexicon.word_table, inputs.lexicon.group_table), back(d_x)):
                    table -= TABLE_RATE * g
        inputs.lexicon.forget()


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    network: Network

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The score of each text: that of its worst window."""
        ids = [windows(i) for i in self.lexicon.ids([t or "" for t in texts])]
        every = np.concatenate(ids)
        logits = np.concatenate([self.network.forward(self.lexicon.vectors[every[i:i + BATCH]])
                                 for i in range(0, len(every), BATCH)])
        starts = np.cumsum([0, *map(len, ids[:-1])])
        return sigmoid(np.maximum.reduceat(logits, starts).astype(np.float64))


def fit_toxicity(labelled: DataFrame, key_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel | None:
    """Train on at most ``per_class`` texts of each label, chosen by a hash of their key.

    Returns None where the labels hold one class only.
    """
    known = labelled.filter(F.col(label_col).isin(0, 1)).select(
        F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("y"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = [r for y in (0, 1) for r in known.filter(F.col("y") == y).orderBy(F.xxhash64("key"), "key", "text")
            .limit(per_class).collect()]
    toxic = np.array([r.y for r in rows], np.int64)
    if len(set(toxic.tolist())) < 2:
        return None
    texts = [r.text for r in rows]
    lexicon = weigh(texts, toxic)
    random = np.random.default_rng(5)
    places, chosen, y = {"": 0}, [], []
    for text, ids, label in zip(texts, lexicon.ids(texts), toxic):
        at = windows(np.array([places.setdefault(plain(w), len(places)) for w in text.split()], np.int32))
        weight = lexicon.vectors[windows(ids)][..., [0, SIZE]].sum(axis=2).max(axis=1)
        worst = np.argsort(-weight)[:1 if label else CLEAN_WINDOWS]  # a toxic text may be clean in all other windows
        if not label:
            worst = np.append(worst, random.integers(len(at)))
        chosen.append(at[worst])
        y += [label] * len(worst)
    network = Network()
    network.fit(Inputs(lexicon, list(places), np.concatenate(chosen)), np.array(y, np.float32))
    return ToxicityModel(lexicon, network)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "score"]
    if model is None:
        return docs.select(*others, F.lit(0.0).alias("score"))

    version = uuid.uuid4().hex

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept = kept_in_worker("toxicity", version, lambda: model)  # with the words it has seen
        for batch in texts:
            parts = [batch.iloc[i:i + 500].tolist() for i in range(0, len(batch), 500)]
            yield pd.Series(np.concatenate([kept.scores(p) for p in parts]) if parts else [], dtype="float64")

    return docs.select(*others, F.pandas_udf(run, "double")(F.col(text_col)).alias("score"))


def held_out(key: Column) -> Column:
    """A fifth of all keys, whose labels are never learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel | None:
    """The model learned from the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out(F.col("doc_id")))
    chosen = [labels.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
              for y in (0, 1)]
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_toxicity(texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score and the decision at 0.5."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
