"""Quality classifier: an additive model with pairwise interactions.

Each feature of a text has a lookup table over value bins, and so have a few
pairs of features.  The tables are learned by cyclic boosting: in every round
each feature in turn fits a shallow tree to what is still unexplained.
A score is the sum of the table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.quality_rules import CLASSES, histograms, repeated_words
from orderlens.llm.rows import stored, stream_rows

FEATURES = (
    "log words", "bytes a word", "repeated words", "repeated lines", "distinct words", "common words", "words a line",
    *(f"share of {name}" for name in CLASSES),
)
#: Labelled rows that the model is fitted on at most.
SAMPLE_ROWS = 50_000
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 120, 40, 6
RATE, SMOOTHING = 0.1, 5.0


def features(data: bytes) -> list[float]:
    """The values named in ``FEATURES``; an empty text has zeros."""
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    chars, common = histograms(data, words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    n = len(words)
    return [
        float(np.log(n)), len(data) / n, repeated_words(words) / n, 1 - len(set(lines)) / len(lines), len(set(words)) / n,
        1 - float(common[-1]) / n, n / len(lines), *(chars / len(data)).tolist(),
    ]


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step for each bin from a tree of ``depth`` splits over ordered bins."""
    made = np.full(len(gradient), -gradient.sum() / (weight.sum() + SMOOTHING))
    if depth == 0 or len(gradient) < 2:
        return made
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = g**2 / (w + SMOOTHING) + (gradient.sum() - g) ** 2 / (weight.sum() - w + SMOOTHING)
    cut = int(gain.argmax()) + 1
    return np.concatenate([shallow_tree(gradient[:cut], weight[:cut], depth - 1), shallow_tree(gradient[cut:], weight[cut:], depth - 1)])


def grid_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Step for each cell from a split of the rows and one of the columns on each side, and its gain."""
    best, steps = -1.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        made = np.empty_like(gradient)
        for side in (slice(0, cut), slice(cut, None)):
            made[side] = shallow_tree(gradient[side].sum(axis=0), weight[side].sum(axis=0), 1)
        gain = -float((gradient * made).sum())
        if gain > best:
            best, steps = gain, made
    return steps, best


@dataclass
class AdditiveModel:
    borders: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    grids: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        total = np.full(len(values), self.base)
        for i, borders in enumerate(self.borders):
            total += self.tables[i][np.searchsorted(borders, values[:, i])]
        for (a, b), grid in zip(self.pairs, self.grids):
            total += grid[np.searchsorted(self.coarse[a], values[:, a]), np.searchsorted(self.coarse[b], values[:, b])]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables to labels 0 and 1; without rows every score is 0.5."""
    n_features = values.shape[1]
    if not len(values):
        empty = [np.empty(0)] * n_features
        return AdditiveModel(empty, empty, 0.0, np.zeros((n_features, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    cuts = lambda count: [np.unique(np.quantile(values[:, i], np.arange(1, count) / count)) for i in range(n_features)]
    borders, coarse = cuts(BINS), cuts(PAIR_BINS)
    fine_bins = [np.searchsorted(b, values[:, i]) for i, b in enumerate(borders)]
    coarse_bins = [np.searchsorted(b, values[:, i]) for i, b in enumerate(coarse)]
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    total, tables = np.full(len(values), base), np.zeros((n_features, BINS))

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return p - labels, p * (1 - p)

    for _ in range(ROUNDS):
        for i, bins in enumerate(fine_bins):
            gradient, weight = slopes()
            step = RATE * shallow_tree(np.bincount(bins, gradient, BINS), np.bincount(bins, weight, BINS))
            tables[i] += step
            total += step[bins]

    def grid(pair: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, float]:
        cells = coarse_bins[pair[0]] * PAIR_BINS + coarse_bins[pair[1]]
        sums = [np.bincount(cells, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in slopes()]
        return cells, *grid_tree(*sums)

    pairs = sorted(combinations(range(n_features), 2), key=lambda pair: -grid(pair)[2])[:PAIRS]
    grids = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(pairs):
            cells, step, _ = grid(pair)
            grids[k] += RATE * step
            total += RATE * step.ravel()[cells]
    return AdditiveModel(borders, coarse, base, tables, pairs, grids)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """(id, ``score``) of every document, learned from labelled rows for which ``learn_from`` holds.

    ``labels`` has the id and 0 or 1 in ``label``; other values are left out.
    At most ``sample_rows`` labelled rows, chosen by a hash of the id, reach
    the caller as feature values.  NULL texts count as empty.
    """

    def describe(found: Iterator[tuple]) -> Iterator[tuple]:
        for key, value in found:
            yield key, features(bytes(value or b""))

    kind = docs.schema[id_column].dataType.simpleString()
    described = stored(stream_rows(docs.select(F.col(id_column), F.col(text).cast("binary")), describe, f"{id_column} {kind}, x array<double>"))
    known = labels.where(learn_from & F.col(label).isin(0, 1)).select(F.col(id_column), F.col(label).cast("double").alias("y"))
    known = known.orderBy(F.xxhash64(id_column), id_column, "y").limit(sample_rows)
    rows = described.join(known, id_column).orderBy(id_column, "y", "x").select("x", "y").limit(sample_rows).toPandas()
    model = fit(np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES)), rows["y"].to_numpy(float))

    def score(found: Iterator[tuple]) -> Iterator[tuple]:
        block: list[tuple] = []

        def scored() -> Iterator[tuple]:
            if block:
                yield from zip([key for key, _ in block], model.score(np.array([x for _, x in block])).tolist())

        for row in found:
            block.append(row)
            if len(block) >= 4096:
                yield from scored()
                block = []
        yield from scored()

    return stream_rows(described, score, f"{id_column} {kind}, score double")


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """A model of at most ``sample_rows`` labelled documents, for texts of another table."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_column), F.col(label).cast("double").alias("y"))
    known = known.orderBy(F.xxhash64(id_column), id_column, "y").limit(sample_rows)
    texts = docs.join(F.broadcast(known), id_column).select("y", F.col(text).cast("binary"))
    described = stream_rows(texts, lambda found: ((y, features(bytes(value or b""))) for y, value in found), "y double, x array<double>")
    rows = described.orderBy("y", "x").limit(sample_rows).toPandas()
    return fit(np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES)), rows["y"].to_numpy(float))


def quality_of(text: Column, model: AdditiveModel) -> Column:
    """Score of each text (0 to 1) by a learned model; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values = [features((value or "").encode()) for value in texts]
        return pd.Series(model.score(np.array(values, float).reshape(-1, len(FEATURES))))

    return score(text)
