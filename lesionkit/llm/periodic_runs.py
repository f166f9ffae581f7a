"""Periodic runs of words: stretches that repeat their first words over and over.

Every run holds a Lyndon word that is its period long, for the alphabetical or
for the reverse order of words. The first phase of a grouping suffix sorter gives
the longest Lyndon word at each position; common extensions to both sides then
turn these candidates into runs. Lengths of common extensions come from numbers
given to all stretches of 1, 2, 4, ... words, equal where the words are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lesionkit.session import ship_package

# Bytes of text searched at a time; longer texts are searched alone.
PIECE_BYTES = 4 << 20
RUN = StructType([StructField(name, LongType(), False) for name in ("start", "length", "period")])


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word at each position of texts whose words have ``ranks``.

    Rank 0 stands between texts, and before the first. Suffixes are grouped by
    their first word, and groups are taken from the highest down. Each suffix of
    a group extends the nearest suffix before it that still waits: the words known
    to belong together at that one's start grow by those of the group. Suffixes
    that grow alike form a new group just above their old one.
    """
    top = max(ranks)
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    group, size = list(ranks), [1] * (top + 1)
    below, above = list(range(-1, top)), list(range(1, top + 2))
    before = list(range(-1, len(ranks) - 1))  # where to look on for a waiting suffix
    lengths = [0] * len(ranks)
    while top > 0:
        taken = [i for i in members[top] if group[i] == top]
        members[top], length = [], size[top]
        for i in taken:
            group[i], lengths[i] = -1, length
        times: dict[int, int] = {}
        for i in taken:
            j = before[i]
            while group[j] < 0:
                k = before[j]
                if group[k] < 0:
                    before[j] = k = before[k]
                j = k
            before[i] = j
            if ranks[j]:
                times[j] = times.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, n in times.items():
            moved.setdefault((n, group[j]), []).append(j)
        for n, old in sorted(moved, reverse=True):
            new, upper = len(size), above[old]
            size.append(size[old] + n * length)
            members.append(moved[n, old])
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            for j in moved[n, old]:
                group[j] = new
        top = below[top]
    return lengths


def repeated_words(words: np.ndarray, span: int) -> np.ndarray:
    """Whether each word lies in a stretch of ``span`` words that its text holds at least twice.

    Equal hashes of different stretches can only add words.
    """
    if len(words) < span:
        return np.zeros(len(words), bool)
    count = len(words) - span + 1
    code = np.cumsum(words == 0)[:count].astype(np.uint64)
    inside = np.ones(count, bool)
    for k in range(span):
        part = words[k : k + count]
        inside &= part > 0
        code = (code ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    places = np.flatnonzero(inside)
    ordered = np.sort(code[places])
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    steps = np.zeros(len(words) + 1, np.int64)
    found = places[np.isin(code[places], twice)] if len(twice) else places[:0]
    np.add.at(steps, found, 1)
    np.add.at(steps, found + span, -1)
    return np.cumsum(steps[:-1]) > 0


def stretch_numbers(words: np.ndarray) -> list[np.ndarray]:
    """For stretches of 1, 2, 4, ... words, a number per start, equal for equal stretches.

    Ends with the last length of which any stretch occurs twice. No stretch
    across the end of a text equals another.
    """
    apart = np.where(words == 0, -1 - np.arange(len(words)), words)
    levels, numbers, width = [], np.unique(apart, return_inverse=True)[1].astype(np.int64), 1
    while len(numbers) and numbers.max() + 1 < len(numbers):
        levels.append(numbers)
        if len(numbers) <= width:
            break
        pairs = numbers[:-width] * len(words) + numbers[width:]
        numbers, width = np.unique(pairs, return_inverse=True)[1].astype(np.int64), 2 * width
    return levels


def common_words(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``left`` on equal those from ``right`` on, or those just before them going back."""
    total = np.zeros(len(left), np.int64)
    for k in reversed(range(len(levels))):
        numbers, width = levels[k], 1 << k
        a, b = (left + total, right + total) if forward else (left - total - width, right - total - width)
        inside = (a >= 0) & (b < len(numbers))
        total += width * (inside & (numbers[np.where(inside, a, 0)] == numbers[np.where(inside, b, 0)]))
    return total


def word_runs(words: np.ndarray, shortest: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, lengths, periods) of all runs of ``shortest`` or more words, by start, then period.

    ``words`` are positive numbers, with 0 before, between and after texts. Half of
    such a run, or more, equals the words one period on. So only words in stretches
    of half that length that occur twice in a text can belong to one.
    """
    inside = repeated_words(words, (shortest + 1) // 2)
    kept = np.flatnonzero(inside | np.r_[True, inside[:-1]])
    few = np.where(inside, words, 0)[kept]
    if not inside.any():
        return kept[:0], kept[:0], kept[:0]
    few, kept = np.r_[few, 0], np.r_[kept, len(words)]
    ranks = np.unique(few, return_inverse=True)[1]
    levels, found = stretch_numbers(few), []
    for order in (ranks, np.where(ranks > 0, ranks.max() + 1 - ranks, 0)):
        period = np.array(lyndon_lengths(order.tolist()))
        root = np.flatnonzero(few[:-1])
        # The first such word of a run ends before the run does.
        root = root[few[root] == few[root + period[root]]]
        period = period[root]
        start = root - common_words(levels, root, root + period, forward=False)
        length = root + period + common_words(levels, root, root + period, forward=True) - start
        long = length >= np.maximum(shortest, 2 * period)
        found.append(np.stack([start[long], period[long], length[long]], axis=1))
    start, period, length = np.unique(np.concatenate(found), axis=0).T
    return kept[start], length, period


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and their number in each text."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    words = parts.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    counts = np.bincount(row[filled.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return words.filter(filled), counts


def as_lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """``values`` dealt to lists of ``counts`` members."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), values)


def collapse_texts(texts: pa.Array, shortest: int = 12) -> tuple[pa.Array, pa.Array]:
    """(collapsed texts, lists of their runs)."""
    words, counts = split_words(texts)
    first = np.r_[0, np.cumsum(counts)]
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    start, length, period = word_runs(np.insert(numbers, first, 0), shortest)
    text = np.searchsorted(first + np.arange(len(first)), start, side="right") - 1
    start = start - text - 1  # without the marks between texts
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    keep = np.cumsum(steps[:-1]) == 0
    row = np.repeat(np.arange(len(texts)), counts)
    kept = as_lists(words.filter(pa.array(keep)), np.bincount(row[keep], minlength=len(texts)))
    collapsed = pc.if_else(texts.is_null(), None, pc.binary_join(kept, " "))
    fields = {"start": start - first[text], "length": length, "period": period}
    runs = pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], names=list(fields))
    return collapsed, as_lists(runs, np.bincount(text, minlength=len(texts)))


def pieces(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Stretches of a batch with at most ``PIECE_BYTES`` of text, or with a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    low, held = 0, 0
    for i, size in enumerate(sizes):
        if i > low and held + size > PIECE_BYTES:
            yield batch.slice(low, i - low)
            low, held = i, 0
        held += size
    if batch.num_rows:
        yield batch.slice(low)


def collapse_runs(docs: DataFrame, text: str = "text", shortest: int = 12) -> DataFrame:
    """``docs`` with every run in their texts cut down to its first period, and column ``runs``.

    Words are the runs of characters other than ASCII white space, numbered from
    0. ``runs`` lists (start, length, period) of each longest stretch of
    ``shortest`` or more words in which words ``period`` apart are equal, at least
    two periods long, by start, then period. The text keeps the words that lie in
    no run after its first period, joined by single spaces. Null texts stay null
    and have no runs. A column named ``runs`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("runs")
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                collapsed, runs = collapse_texts(piece.column(text), shortest)
                columns = [collapsed if i == place else c for i, c in enumerate(piece.columns)]
                yield pa.RecordBatch.from_arrays([*columns, runs], names=[*piece.schema.names, "runs"])

    schema = StructType([*docs.schema.fields, StructField("runs", ArrayType(RUN, False))])
    schema[text].dataType = StringType()
    return docs.mapInArrow(run, schema)
