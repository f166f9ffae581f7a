"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

The transducer reads the bytes of one word. For every prefix of a word, the
last token of the prefix's encoding is unique, and it follows from the last
tokens of the shorter prefixes within reach of one vocabulary token. That
bounded history is the state. Each transition carries the change in the
number of tokens, so the sum along a path is the word's token count, without
encoding it. States are made when first reached and dropped together once
there are too many, which bounds memory on any corpus.

A text is cut into chunks of fixed length. What a chunk does to the count
depends on the characters before it only up to its first certain word
boundary (white space after a non-space character), so it is kept as a map:
the part before that boundary, the count between its first and last certain
boundary, and the part after the last. Such maps compose associatively; a
document's maps are combined pairwise, level by level.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from lesionkit.llm.vocabulary import load_vocabulary, word_splitter
from lesionkit.session import ship_package

# Characters per chunk.
CHUNK_CHARS = 16_384
# States, and counted words, kept by one Python worker.
MAX_STATES = 400_000
MAX_WORDS = 400_000

_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
_LAST_BOUNDARY = re.compile(r".*(?<=\S)(?=[ \n])", re.DOTALL)
_START = -1


class CountingTransducer:
    """Counts the BPE tokens of a word by walking states, one byte at a time."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.prefixes = {t[:k] for t in ranks for k in range(len(t))}
        self.max_states = max_states
        self.adjacent: dict[tuple[int, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states but the start."""
        # A state is (reach, history, transitions): the longest suffix read that starts some
        # token, and for each position in it the last token there and the count since.
        self.start = (b"", ((_START, 0),), {})
        self.states = {self.start[:2]: self.start}

    def encode(self, text: bytes) -> list[int]:
        """Ids by merging the adjacent pair of lowest id until none merges."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            found = [(self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(found)
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together."""
        key = (left, right)
        known = self.adjacent.get(key)
        if known is None:
            if len(self.adjacent) > 4 * self.max_states:
                self.adjacent.clear()
            known = self.adjacent[key] = self.encode(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def step(self, state: tuple, byte: int) -> tuple:
        """The transition from ``state`` on ``byte``: (next state, change in the count)."""
        reach, history, moves = state
        seen = reach + bytes((byte,))
        for size in range(len(seen), 0, -1):
            token = self.ranks.get(seen[-size:])
            if token is not None:
                before, since = history[size - 1]
                if before == _START or self.may_follow(before, token):
                    break
        change = 1 - since
        while seen not in self.prefixes:
            seen = seen[1:]
        key = (seen, ((token, 0), *((t, n + change) for t, n in history[: len(seen)])))
        target = self.states.get(key)
        if target is None:
            target = self.states[key] = (*key, {})
        moves[byte] = move = (target, change)
        return move

    def count(self, word: bytes) -> int:
        """Tokens of one word."""
        if len(self.states) > self.max_states:
            self.reset()
        state, total = self.start, 0
        for byte in word:
            move = state[2].get(byte) or self.step(state, byte)
            state = move[0]
            total += move[1]
        return total


class WordCounts(dict):
    """Tokens by word, counted when first looked up."""

    def __init__(self, transducer: CountingTransducer):
        self.transducer = transducer

    def __missing__(self, word: str) -> int:
        n = self.transducer.count(word.encode("utf-8"))
        if len(word) <= 32:
            self[word] = n
        return n


class TokenCounter:
    """Counts the tokens of whole texts for one vocabulary file."""

    def __init__(self, path: str, chunk_chars: int = CHUNK_CHARS):
        ranks, special = load_vocabulary(path)
        self.known = WordCounts(CountingTransducer(ranks))
        self.words = word_splitter()
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.chunk_chars = chunk_chars

    def count_span(self, text: str) -> int:
        """Tokens of a stretch of text that starts and ends at certain boundaries."""
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.known.__getitem__, self.words(part))) for part in parts)

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """(part before the first certain boundary, count up to the last, part after it).

        Without a certain boundary the count is None and the first part holds the chunk.
        """
        first = _BOUNDARY.search(chunk)
        if first is None:
            return chunk, None, ""
        last = _LAST_BOUNDARY.match(chunk).end()
        return chunk[: first.start()], self.count_span(chunk[first.start() : last]), chunk[last:]

    def compose(self, left: tuple, right: tuple) -> tuple[str, int | None, str]:
        """The map of two neighbouring stretches of text."""
        if left[1] is None:
            return left[0] + right[0], right[1], right[2]
        if right[1] is None:
            return left[0], left[1], left[2] + right[0]
        return left[0], left[1] + self.count_span(left[2] + right[0]) + right[1], right[2]

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        size = self.chunk_chars
        if len(text) <= size:
            return self.count_span(text)
        maps = [self.chunk_map(text[i : i + size]) for i in range(0, len(text), size)]
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[2 * len(pairs) :]
        head, count, tail = maps[0]
        return self.count_span(head) + (count or 0) + self.count_span(tail)


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    """The worker's counter for a vocabulary file; its states serve all tasks that follow."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in column ``out``.

    Null and empty texts have 0 tokens. Strings of special tokens inside a
    text count as one token each. Every row stays, repeated ones too; a
    column already named ``out`` is replaced.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c != out]
    schema = docs.select(*kept).schema.add(out, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(vocabulary).count
        for batch in batches:
            counts = [count(t.as_py() or "") for t in batch.column(text)]
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names=[*kept, out])

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)
