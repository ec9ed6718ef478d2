"""Toxicity scores from a bidirectional gated recurrent network, in numpy.

A text is read in overlapping windows of words.  The input for a word is a
vector for the word, if training found it telling, and vectors for the two most
suspicious groups of letters in it, by which altered spellings are recognised.  One network reads each window forwards and one backwards;
attention pools their states into the window's score.  The highest window
decides the score of the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import stream_rows

#: Labelled rows of each label that the network is fitted on at most.
SAMPLE_ROWS = 2500
WINDOW, STRIDE = 32, 16
WORD_SIZE, LETTER_SIZE, STATE = 3, 2, 8
#: Bytes in a group of letters; the ends of a word count as letters, too.
LETTERS = 4
KNOWN_WORDS, KNOWN_LETTERS = 8192, 8192
EPOCHS, BATCH, RATE = 10, 128, 0.02
#: How far each step draws letter vectors back to what counting found; free, they would learn the words of few texts by heart.
DRAWN_BACK = 0.05
#: Share of words that training shows by their letters alone, as if they were new.
HIDDEN = 0.2
#: Few labelled rows are read more often, for at least so many steps.
LEAST_STEPS = 400
#: Windows scored at a time, and words whose inputs a task remembers.
BLOCK, REMEMBERED_WORDS = 4096, 400_000

#: Bytes of a word whose letters are looked at.
LONGEST = 64

_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MARKS = b".,;:!?\"'()[]*#$%&-_"


def words_of(data: bytes) -> list[bytes]:
    return data.translate(_TO_LOWER).split()


def _bare(word: bytes) -> bytes:
    return word.strip(_MARKS) or word


def _letters(word: bytes) -> set[bytes]:
    """The groups of letters in a word; of a very long one, those at its ends."""
    marked = b"^" + (word if len(word) <= LONGEST else word[: LONGEST // 2] + word[-LONGEST // 2 :]) + b"$"
    return {marked[i : i + LETTERS] for i in range(max(1, len(marked) - LETTERS + 1))}


def _log_odds(clean: Counter, toxic: Counter, ratio: float) -> dict:
    """Log-odds of toxic texts for everything that three texts or more have, drawn to 0 where few have it."""
    return {
        key: float(np.log((toxic[key] + 2) / (clean[key] / ratio + 2)))
        for key in clean.keys() | toxic.keys()
        if clean[key] + toxic[key] >= 3
    }


def _most_telling(odds: dict[bytes, float], count: int) -> dict[bytes, float]:
    return {key: odds[key] for key in sorted(odds, key=lambda key: (-abs(odds[key]), key))[:count]}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters, scores and gradients; windows are arrays (windows, WINDOW, 3) of word and two groups of letters.

    ``words`` and ``letters`` give the evidence that counting found for each known one.
    """

    def __init__(self, words: dict[bytes, float], letters: dict[bytes, float], seed: int = 5):
        random = np.random.default_rng(seed)
        size = WORD_SIZE + 2 * LETTER_SIZE
        small = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.index = {word: i + 2 for i, word in enumerate(words)}  # 0: no word, 1: any other word
        self.letters = {group: i + 2 for i, group in enumerate(sorted(letters, key=lambda group: (-letters[group], group)))}
        self.p = {"words": np.zeros((len(words) + 2, WORD_SIZE), np.float32), "letters": np.zeros((len(letters) + 2, LETTER_SIZE), np.float32)}
        self.p["words"][2:, 0] = list(words.values())
        self.p["letters"][2:, 0] = sorted(letters.values(), reverse=True)
        for side in "fb":
            self.p |= {f"w{side}": small(size, 3 * STATE), f"u{side}": small(STATE, 3 * STATE), f"c{side}": np.zeros(3 * STATE, np.float32)}
        self.p |= {"attend": small(2 * STATE), "out": small(2 * STATE), "bias": np.zeros(1, np.float32)}
        self.weights = np.array([1.0, 0.0, 0.0])  # of the highest window, the log of their number, and 1

    def inputs(self, word: bytes) -> tuple[int, int, int]:
        bare = _bare(word)
        known = sorted(self.letters[group] for group in _letters(bare) if group in self.letters)  # the most suspicious come first
        return self.index.get(bare, 1), *(known + [1, 1])[:2]

    def embed(self, ids: np.ndarray) -> np.ndarray:
        letters = self.p["letters"]
        return np.concatenate([self.p["words"][ids[..., 0]], letters[ids[..., 1]], letters[ids[..., 2]]], axis=-1)

    def _read(self, x: np.ndarray, side: str, keep: bool) -> tuple[np.ndarray, list]:
        w, u, c = (self.p[k + side] for k in "wuc")
        state, states, steps = np.zeros((len(x), STATE), np.float32), np.empty((len(x), x.shape[1], STATE), np.float32), []
        for t in range(x.shape[1]) if side == "f" else reversed(range(x.shape[1])):
            given = x[:, t] @ w + c
            gates = sigmoid(given[:, : 2 * STATE] + state @ u[:, : 2 * STATE])
            reset, update = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(given[:, 2 * STATE :] + (reset * state) @ u[:, 2 * STATE :])
            if keep:
                steps.append((t, state, reset, update, new))
            state = new + update * (state - new)
            states[:, t] = state
        return states, steps

    def forward(self, ids: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Score (log-odds) of each window."""
        x = self.embed(ids)
        (ahead, f), (back, b) = self._read(x, "f", keep), self._read(x, "b", keep)
        states = np.concatenate([ahead, back], axis=2)
        weights = states @ self.p["attend"]
        weights[ids[..., 1] == 0] = -1e9
        weights = np.exp(weights - weights.max(axis=1, keepdims=True))
        weights /= weights.sum(axis=1, keepdims=True)
        pooled = (weights[..., None] * states).sum(axis=1)
        return pooled @ self.p["out"] + self.p["bias"][0], (x, states, weights, pooled, {"f": f, "b": b})

    def text_scores(self, highest: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability that a text is toxic, from its highest window and its number of windows."""
        return sigmoid(np.stack([highest, np.log(counts), np.ones(len(counts))], axis=1) @ self.weights)

    def gradients(self, ids: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        score, (x, states, weights, pooled, steps) = self.forward(ids, keep=True)
        error = ((sigmoid(score) - labels) / len(labels)).astype(np.float32)
        made = {name: np.zeros_like(value) for name, value in self.p.items()}
        made["out"], made["bias"][0] = pooled.T @ error, error.sum()
        to_pooled = error[:, None] * self.p["out"]
        to_weights = (states * to_pooled[:, None]).sum(axis=2)
        to_scores = weights * (to_weights - (weights * to_weights).sum(axis=1, keepdims=True))
        made["attend"] = np.einsum("nt,nts->s", to_scores, states)
        to_states = weights[..., None] * to_pooled[:, None] + to_scores[..., None] * self.p["attend"]
        to_x = np.zeros_like(x)
        for side, part in (("f", to_states[..., :STATE]), ("b", to_states[..., STATE:])):
            w, u = self.p["w" + side], self.p["u" + side]
            carried = np.zeros_like(part[:, 0])
            for t, before, reset, update, new in reversed(steps[side]):
                carried = carried + part[:, t]
                to_new = carried * (1 - update) * (1 - new**2)
                to_product = to_new @ u[:, 2 * STATE :].T
                to_gates = np.concatenate([to_product * before * reset * (1 - reset), carried * (before - new) * update * (1 - update)], axis=1)
                to_given = np.concatenate([to_gates, to_new], axis=1)
                made["u" + side][:, : 2 * STATE] += before.T @ to_gates
                made["u" + side][:, 2 * STATE :] += (reset * before).T @ to_new
                made["w" + side] += x[:, t].T @ to_given
                made["c" + side] += to_given.sum(axis=0)
                to_x[:, t] += to_given @ w.T
                carried = carried * update + to_product * reset + to_gates @ u[:, : 2 * STATE].T
        np.add.at(made["words"], ids[..., 0], to_x[..., :WORD_SIZE])
        np.add.at(made["letters"], ids[..., 1], to_x[..., WORD_SIZE : WORD_SIZE + LETTER_SIZE])
        np.add.at(made["letters"], ids[..., 2], to_x[..., WORD_SIZE + LETTER_SIZE :])
        made["words"][0] = made["letters"][0] = 0
        return made

    def train(self, ids: np.ndarray, labels: np.ndarray, seed: int = 6) -> None:
        """Adam over shuffled batches."""
        random, moved, spread, step = np.random.default_rng(seed), {}, {}, 0
        counted = self.p["letters"].copy()
        for _ in range(max(EPOCHS, -(-LEAST_STEPS * BATCH // len(ids)))):
            order = random.permutation(len(ids))
            for start in range(0, len(ids), BATCH):
                part = order[start : start + BATCH]
                step += 1
                shown = ids[part]
                shown[..., 0] = np.where(random.random(shown.shape[:2]) < HIDDEN, np.minimum(shown[..., 0], 1), shown[..., 0])
                for name, g in self.gradients(shown, labels[part]).items():
                    moved[name] = 0.9 * moved.get(name, 0) + 0.1 * g
                    spread[name] = 0.99 * spread.get(name, 0) + 0.01 * g * g
                    change = moved[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-6)
                    self.p[name] -= (RATE / (1 + step / 400) * change).astype(np.float32)
                self.p["letters"] += DRAWN_BACK * (counted - self.p["letters"])


def window_starts(n_words: int) -> range:
    """Starts of the overlapping windows that cover ``n_words`` words."""
    return range(0, max(1, n_words - WINDOW + STRIDE), STRIDE)


def windows(ids: np.ndarray) -> np.ndarray:
    """All windows of a text, filled up with zeros at its end."""
    starts = window_starts(len(ids))
    filled = np.zeros((starts[-1] + WINDOW, 3), np.int32)
    filled[: len(ids)] = ids
    return filled[np.array(starts)[:, None] + np.arange(WINDOW)]


class Reader(dict):
    """Inputs of words, each worked out once."""

    def __init__(self, network: Network):
        super().__init__()
        self.network = network

    def __missing__(self, word: bytes) -> tuple[int, int, int]:
        made = self[word] = self.network.inputs(word)
        return made

    def read(self, data: bytes) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.array(list(map(self.__getitem__, words_of(data))), np.int32).reshape(-1, 3)


def fit(texts: Sequence[bytes], labels: list[int], weights: tuple[float, float] = (1.0, 1.0)) -> Network:
    """Train on texts with labels 0 and 1, of which each stands for ``weights[label]`` rows.

    Only few windows of a toxic text are toxic.  Words found more often in
    texts of one label are weighed first; each text then gives its most
    suspicious window, and a clean text a second one for contrast.
    """
    words, letters = (Counter(), Counter()), (Counter(), Counter())
    for data, label in zip(texts, labels):
        found = {_bare(word) for word in words_of(data)}
        words[label].update(found)
        letters[label].update(set().union(*map(_letters, found)))
    ratio = max(1, labels.count(0)) / max(1, labels.count(1))
    network = Network(_most_telling(_log_odds(*words, ratio), KNOWN_WORDS), _most_telling(_log_odds(*letters, ratio), KNOWN_LETTERS))
    reader, random = Reader(network), np.random.default_rng(7)
    chosen, known = [], []
    for data, label in zip(texts, labels):
        found = windows(reader.read(data))
        suspicion = network.p["words"][found[..., 0], 0] + network.p["letters"][found[..., 1], 0]
        suspicion = np.sort(suspicion, axis=1)[:, -3:].sum(axis=1)
        chosen.append(found[int(suspicion.argmax())])
        known.append(label)
        if not label:
            chosen.append(found[random.integers(len(found))])
            known.append(0)
    if len(set(known)) == 2:
        network.train(np.array(chosen), np.array(known, np.float32))
        calibrate(network, [highest_window(network, reader.read(data)) for data in texts], labels, weights)
    return network


def highest_window(network: Network, ids: np.ndarray) -> tuple[float, int]:
    """The highest log-odds among a text's windows, and their number."""
    found = windows(ids)
    return max(float(network.forward(found[i : i + BLOCK])[0].max()) for i in range(0, len(found), BLOCK)), len(found)


def calibrate(network: Network, scores: Sequence[tuple[float, int]], labels: list[int], weights: tuple[float, float]) -> None:
    """Fit how the highest window and the number of windows tell of a text: logistic regression by Newton steps.

    A long text has more windows of which one may look toxic by chance.
    """
    x = np.array([(highest, np.log(count), 1.0) for highest, count in scores])
    y, w, found = np.array(labels, float), np.array(weights)[np.array(labels)], network.weights
    for _ in range(40):
        p = sigmoid(x @ found)
        slope = x.T @ (w * (p - y)) + 0.1 * (found - (1, 0, 0))
        curve = (x * (w * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        found = found - np.clip(np.linalg.solve(curve, slope), -1, 1)
    network.weights = found


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """(id, ``score``) of every document, learned from labelled rows for which ``learn_from`` holds.

    At most ``sample_rows`` rows of each label, chosen by a hash of the id,
    reach the caller with their texts.  NULL texts count as empty; every text
    has a score.
    """
    known = labels.where(learn_from & F.col(label).isin(0, 1)).select(F.col(id_column), F.col(label).cast("int").alias("y"))
    totals = {row.y: row["count"] for row in known.groupBy("y").count().collect()}
    order = (F.xxhash64(id_column), F.col(id_column))
    chosen = known.where("y = 0").orderBy(*order).limit(sample_rows).unionByName(known.where("y = 1").orderBy(*order).limit(sample_rows))
    texts = docs.select(F.col(id_column), F.col(text).cast("binary").alias("t")).join(F.broadcast(chosen), id_column)
    rows = texts.select("y", "t").orderBy(F.xxhash64(id_column), id_column).limit(2 * sample_rows).collect()
    given = Counter(row.y for row in rows)
    network = fit([bytes(row.t or b"") for row in rows], [row.y for row in rows], tuple(totals.get(y, 0) / max(1, given[y]) for y in (0, 1)))

    def score(found: Iterator[tuple]) -> Iterator[tuple]:
        reader, keys, parts, waiting = Reader(network), [], [], 0

        def scored() -> Iterator[tuple]:
            if keys:
                joined = np.concatenate(parts)
                each = np.concatenate([network.forward(joined[i : i + BLOCK])[0] for i in range(0, len(joined), BLOCK)])
                highest = np.maximum.reduceat(each, np.cumsum([0, *map(len, parts[:-1])]))
                yield from zip(keys, network.text_scores(highest, np.array(list(map(len, parts)))).tolist())

        for key, value in found:
            keys.append(key)
            parts.append(windows(reader.read(bytes(value or b""))))
            waiting += len(parts[-1])
            if waiting >= BLOCK:
                yield from scored()
                keys, parts, waiting = [], [], 0
        yield from scored()

    kind = docs.schema[id_column].dataType.simpleString()
    return stream_rows(docs.select(F.col(id_column), F.col(text).cast("binary")), score, f"{id_column} {kind}, score double")
