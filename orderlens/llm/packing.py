"""Pack tokenized documents into fixed windows by deficit round robin over sources.

Each source has a queue of documents.  In every round a source earns its share
of a window in tokens, and its next document goes into the open window as far
as this credit reaches; the rest of the document follows in the next round.
What is too little for a piece of its own is carried to later windows, so every
window holds the target proportions closely.  Documents are dealt
out at random first, so every partition has all sources at hand even if the
collection is stored by source.  What does not
fill a window at the end of a partition moves on, with its sources' credits,
to a second round in which the remainders of many partitions are packed.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from itertools import islice
from unicodedata import is_normalized

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import stored, stream_rows

WINDOW = 4096
END_OF_DOCUMENT = 2
#: Documents are not cut into pieces smaller than this for the sake of the proportions.
LEAST_PIECE = 64
#: Tokens that a task keeps in its queues so that every source has some at hand.
QUEUED_TOKENS = 1 << 20
#: Words whose ids a worker process remembers, also between tasks (about 160 bytes each); then the first half stays.
REMEMBERED_WORDS = 250_000
#: Partitions whose remainders meet in one task.
REMAINDERS = 64

_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MARKS = (b".", b",")
#: The parts of a lower-case ASCII word that are tokenized on their own.
_PARTS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


def _byte_characters() -> str:
    """The characters by which a byte-level vocabulary writes bytes: printable ones as such, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    shown = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
    return "".join(shown[b] for b in range(256))


_BYTE_CHARACTERS = _byte_characters()


class WordIds(dict):
    """Token ids (as little-endian uint32 bytes) of words, for a tokenizer that never joins words.

    A word is tokenized when it is first met and then looked up.  Its parts
    (letters, digits, other signs) are remembered as words too.  Added tokens
    such as an end mark are found in the text as it is written, before words are
    lower-cased, so a text that holds one goes to the tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # in single words, which are lower-cased
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        head = word[:-1]
        if word.isalpha():  # ASCII letters
            ids = self.tokenize(word.decode())
        elif word[-1:] in _MARKS and head.isalpha():
            ids = self[head] + self[word[-1:]]
        else:
            ids = self.ids_of_parts(word, word.decode())
        self[word] = ids
        return ids

    def tokenize(self, characters: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(characters)]).tobytes()

    def ids_of_parts(self, word: bytes, text: str) -> bytes:
        if text.isascii() and text.isprintable():
            parts = _PARTS.findall(word)
        elif word[-1:] in _MARKS and text[:-1].isalpha():
            parts = [word[:-1], word[-1:]]
        else:
            parts = [word]
        if len(parts) > 1:
            return b"".join([self[part] for part in parts])
        if text.isascii() and text.isprintable() or text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            return self.tokenize(word.decode("latin-1").translate(_BYTE_CHARACTERS))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            self.tokenizer.encode_special_tokens = False
            try:
                return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            finally:
                self.tokenizer.encode_special_tokens = True
        if len(self) > REMEMBERED_WORDS:  # the words met first are the frequent ones
            first = dict(islice(self.items(), REMEMBERED_WORDS // 2))
            self.clear()
            self.update(first)
        return b"".join(map(self.__getitem__, text.encode().translate(_TO_LOWER).split()))


@cache
def word_ids(path: str) -> WordIds:
    """One table of words for all tasks that a worker process runs."""
    return WordIds(path)


class Windows:
    """Deficit round robin over source queues; finished windows come as lists of pieces.

    A piece is (document, start, ids, document's tokens, source).  Its ids are
    a view into those of the document, so cutting copies nothing.
    """

    def __init__(self, shares: Mapping[str | None, float]):
        self.shares = shares
        self.queues: dict[str | None, deque] = {}
        self.credit: dict[str | None, float] = {}
        self.open: list[tuple] = []
        self.room = WINDOW
        self.queued = 0

    def add(self, source: str | None, piece: tuple) -> None:
        self.queues.setdefault(source, deque()).append(piece)
        self.queued += len(piece[2]) // 4

    def round(self) -> Iterator[list[tuple]]:
        """Give every source its share of a window and pack while it has credit."""
        waiting = [source for source, queue in self.queues.items() if queue]
        total = sum(self.shares.get(source, 0.0) for source in waiting)
        for source in waiting:
            share = self.shares.get(source, 0.0) / total if total else 1 / len(waiting)
            credit = self.credit.get(source, 0.0) + max(1.0, WINDOW * share)
            queue = self.queues[source]
            while queue:
                document, start, ids, tokens, _ = queue[0]
                left = len(ids) >> 2
                if credit < LEAST_PIECE and credit < left:
                    break
                take = min(self.room, left, int(credit))
                if take < left:
                    queue[0] = (document, start + take, ids[4 * take :], tokens, source)
                    ids = ids[: 4 * take]
                else:
                    queue.popleft()
                self.open.append((document, start, ids, tokens, source))
                credit -= take
                self.room -= take
                self.queued -= take
                if not self.room:
                    yield self.open
                    self.open, self.room = [], WINDOW
            self.credit[source] = credit

    def until(self, queued: int) -> Iterator[list[tuple]]:
        while self.queued > queued:
            yield from self.round()


def in_powers_of_two(pieces: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Cut the last pieces into sequences whose lengths are powers of two, which need no padding."""
    left = deque(pieces)
    total = sum(len(piece[2]) // 4 for piece in left)
    while total:
        room = size = 1 << (total.bit_length() - 1)
        made = []
        while room:
            document, start, ids, tokens, source = left.popleft()
            take = min(room, len(ids) // 4)
            made.append((document, start, ids[: 4 * take], tokens, source))
            if 4 * take < len(ids):
                left.appendleft((document, start + take, ids[4 * take :], tokens, source))
            room -= take
        yield made
        total -= size


def source_shares(docs: DataFrame, text: str = "text", source: str = "source") -> dict[str | None, float]:
    """Each source's share of all text bytes: one row per source reaches the caller."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("n")).collect()
    total = sum(row.n for row in sizes)
    return {row.source: row.n / total for row in sizes}


def pack(
    docs: DataFrame,
    tokenizer: str,
    shares: Mapping[str | None, float] | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    in_order: bool = False,
) -> DataFrame:
    """One row per piece: which tokens of which document lie where in which sequence.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Every document is its text's ids and an end mark; NULL and empty texts are
    the mark alone.  ``shares`` are the target proportions of the sources, by
    default those of the collection.  Full sequences have ``WINDOW`` tokens;
    the last ones have lengths that are powers of two.  With ``in_order``
    documents are packed where they lie, which keeps the order of a collection
    whose sources are mixed already.
    """
    shares = source_shares(docs, text, source) if shares is None else dict(shares)
    kind = docs.schema[id_column].dataType.simpleString()
    place = f"{id_column} {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def write(sequence: int, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for document, start, ids, tokens, _ in pieces:
            length = len(ids) >> 2
            yield document, start, length, zlib.crc32(ids), tokens, sequence, offset, None, None, None
            offset += length

    def first(found: Iterator[tuple]) -> Iterator[tuple]:
        words, windows, sequence = word_ids(tokenizer), Windows(shares), -1
        for part, document, origin, value in found:
            if sequence < 0:
                sequence = part << 33
            ids = words.encode(value or "") + END_OF_DOCUMENT.to_bytes(4, "little")
            windows.add(origin, (document, 0, memoryview(ids), len(ids) // 4, origin))
            for made in windows.until(QUEUED_TOKENS) if windows.queued > 2 * QUEUED_TOKENS else ():
                yield from write(sequence, made)
                sequence += 1
        for made in windows.until(0):
            yield from write(sequence, made)
            sequence += 1
        for document, start, ids, tokens, origin in windows.open:
            yield document, start, len(ids) // 4, None, tokens, part, None, bytes(ids), origin, None
        if windows.open:
            for origin, credit in windows.credit.items():
                yield None, None, None, None, None, part, None, None, origin, credit

    def second(found: Iterator[tuple]) -> Iterator[tuple]:
        group, windows, sequence = None, Windows({}), 0

        def rest() -> Iterator[tuple]:
            nonlocal sequence
            for made in [*windows.until(0), *in_powers_of_two(windows.open)]:
                yield from write(sequence, made)
                sequence += 1

        for new, origin, credit, document, start, tokens, ids in found:
            if new != group:
                yield from rest()
                group, windows, sequence = new, Windows(shares), (1 << 62) | new << 33
            if ids is None:
                windows.credit[origin] = windows.credit.get(origin, 0.0) + credit
            else:
                windows.add(origin, (document, start, memoryview(ids), tokens, origin))
        yield from rest()

    if not in_order:
        # Sorting by the same hash mixes the sources within a partition, too, and makes the result repeatable.
        dealt = docs.select(F.xxhash64(id_column, source, text).alias("_dealt"), F.col(id_column), F.col(source), F.col(text))
        docs = dealt.repartition("_dealt").sortWithinPartitions("_dealt")
    rows = docs.select(F.spark_partition_id().alias("part"), F.col(id_column), F.col(source), F.col(text))
    packed = stored(stream_rows(rows, first, f"{place}, ids binary, origin string, credit double"))
    columns = [c.split()[0] for c in place.split(", ")]
    remainders = packed.where(F.col("ids_crc32").isNull()).select(
        F.floor(F.col("sequence_id") / REMAINDERS).alias("group"), "origin", "credit", id_column, "start", "doc_tokens", "ids"
    )
    remainders = remainders.repartition("group").sortWithinPartitions("group", F.col("ids").isNotNull(), id_column, "start", "ids")
    ended = stream_rows(remainders, second, f"{place}, ids binary, origin string, credit double")
    return packed.where(F.col("ids_crc32").isNotNull()).select(columns).unionByName(ended.select(columns))


def default_tokenizer(folder: str | None = None) -> str:
    """The word tokenizer in ``folder``, by default in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
