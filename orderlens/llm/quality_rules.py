"""Quality rules by distribution divergence.

A document is described by two histograms: its characters by class, and its
words by the most common function words of each language (all others
together).  Reference histograms are measured per language over the whole
collection.  The Jensen-Shannon distance between a document and the closest
language tells ordinary prose from tables, symbol runs and word lists.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import release_memory, stream_rows

#: The most common function words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an".split(),
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il".split(),
}
WORDS = sorted({word.encode() for words in COMMON_WORDS.values() for word in words})
CLASSES = ("lower", "upper", "digit", "space", "sentence mark", "symbol", "control", "other letter")

_SPACES = "\t\n\v\f\r "
_SYMBOLS = "#*$%&|<>"
_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _byte_class(b: int) -> int:
    if 97 <= b <= 122:
        return 0
    if 65 <= b <= 90:
        return 1
    if 48 <= b <= 57:
        return 2
    if chr(b) in _SPACES:
        return 3
    if b >= 128:
        return 7
    if chr(b) in ".,;:!?'\"()-":
        return 4
    return 5 if b > 32 and b != 127 else 6


_CLASS_OF = np.array([_byte_class(b) for b in range(256)])


@dataclass(frozen=True)
class Limits:
    """When a document is rejected.

    Texts under ``min_words`` are rejected outright, and those with more than
    ``max_repeated`` of their words in repeated three-word windows too.
    The mean of the character and the word distance is judged only from
    ``min_chars`` characters on.  Short texts have unsteady histograms: chance
    adds to the square of a distance what falls with the number of words, so
    ``unsteadiness`` over that number is added to the square of the limit.
    """

    min_words: int = 50
    max_repeated: float = 0.5
    min_chars: int = 200
    max_distance: float = 0.23
    unsteadiness: float = 1.0

    def strange(self, distance: float, characters: int, words: int) -> bool:
        return characters >= self.min_chars and distance**2 > self.max_distance**2 + self.unsteadiness / max(words, 1)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered, reach = 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered += i + 3 - max(i, reach)
            reach = i + 3
    return covered


def histograms(data: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of bytes by character class, and of words by common word (the last: all others)."""
    chars = np.bincount(_CLASS_OF, weights=np.bincount(np.frombuffer(data, np.uint8), minlength=256), minlength=len(CLASSES))
    found = Counter(data.translate(_TO_LOWER).split())
    common = np.array([found.get(word, 0) for word in WORDS] + [0], float)
    common[-1] = len(words) - common.sum()
    return chars, common


def distances(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of a histogram to each row of shares; 1 if it is empty."""
    total = counts.sum()
    if not total:
        return np.ones(len(references))
    p = counts / total
    m = (p + references) / 2
    seen = np.maximum(m, 1e-300)
    parts = p * np.log2(np.maximum(p, 1e-300) / seen) + references * np.log2(np.maximum(references, 1e-300) / seen)
    return np.sqrt(np.clip(parts.sum(axis=1) / 2, 0, 1))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[list, list]]:
    """Histograms of all texts by language: one row per language reaches the caller.

    Rows without a language are left out unless no row has one.
    """

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        sums: dict[str | None, list] = {}
        for language, value in rows:
            data = bytes(value or b"")
            chars, words = histograms(data, data.split())
            if language in sums:
                sums[language][0] += chars
                sums[language][1] += words
            else:
                sums[language] = [chars, words]
        for language, (chars, words) in sums.items():
            for kind, counts in enumerate((chars, words)):
                for slot, n in enumerate(counts.tolist()):
                    yield language, kind, slot, n

    counted = stream_rows(
        docs.select(F.col(lang), F.col(text).cast("binary")), count, "lang string, kind int, slot int, n double"
    )
    made: dict[str | None, tuple[list, list]] = {}
    for row in counted.groupBy("lang", "kind", "slot").agg(F.sum("n").alias("n")).collect():
        pair = made.setdefault(row.lang, ([0.0] * len(CLASSES), [0.0] * (len(WORDS) + 1)))
        pair[row.kind][row.slot] = row.n
    named = {language: pair for language, pair in made.items() if language is not None}
    return named or {"": pair for pair in made.values()}


class Judge:
    """Counts, distances and verdict of one text after another."""

    def __init__(self, references: Mapping[str, tuple[list, list]], limits: Limits):
        pairs = [pair for pair in references.values() if sum(pair[0]) and sum(pair[1])]
        self.chars, self.words = (np.array([np.array(pair[k]) / sum(pair[k]) for pair in pairs]) for k in (0, 1))
        self.limits = limits

    def __call__(self, data: bytes) -> tuple:
        words = data.split()
        n = len(words)
        lines = [line for line in data.split(b"\n") if line.strip()]
        characters = len(data.decode("utf-8", "replace"))
        repeated = repeated_words(words)
        failed = n < self.limits.min_words or repeated > self.limits.max_repeated * n
        chars, common = histograms(data, words)
        char_distance = float(distances(chars, self.chars).min(initial=1.0))
        word_distance = float(distances(common, self.words).min(initial=1.0))
        strange = self.limits.strange((char_distance + word_distance) / 2, characters, n)
        return (
            n,
            characters - sum(data.count(c.encode()) for c in _SPACES),
            sum(data.count(c.encode()) for c in _SYMBOLS),
            len(lines) - len(set(lines)),
            repeated,
            failed,
            not failed and not strange,
            char_distance,
            word_distance,
        )


KEPT = 6


def judge(
    docs: DataFrame,
    references: Mapping[str, tuple[list, list]],
    limits: Limits = Limits(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document with its counts, its distances and the verdict ``kept``.

    Words are runs without ASCII white space.  A NULL or empty text has no
    words, distance 1 and is rejected.  Repeated rows are judged one by one.
    Only the two named columns are read, so others may have any name.
    """
    judged = Judge(references, limits)
    kind = docs.schema[id_column].dataType.simpleString()
    return stream_rows(
        docs.select(F.col(id_column), F.col(text).cast("binary")),
        lambda found: ((key, *judged(bytes(value or b""))) for key, value in found),
        f"{id_column} {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, char_distance double, word_distance double",
    )


def keep_good(docs: DataFrame, references: Mapping[str, tuple[list, list]], limits: Limits = Limits(), text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept, unchanged and without a shuffle."""
    judged, place = Judge(references, limits), docs.columns.index(text)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([judged((value.as_py() or "").encode())[KEPT] for value in batch.column(place)], pa.bool_()))
        release_memory()

    return docs.mapInArrow(rows, docs.schema)
