"""Packing tokenised documents into sequences of fixed length.

How pieces share sequences depends on their lengths alone. A histogram of the
lengths, one row per length up to the capacity, is therefore all that the
packing plan needs, whatever the size of the corpus. The plan lists fillings
(lengths that share a sequence) with how often each is used. Pieces are then
numbered within their length and look up their place in the plan.

The plan comes from bin completion: take the largest remaining length,
enumerate the fillings around it that no other filling dominates, and branch
on them, cutting branches whose waste exceeds what a better packing could
afford. Best-fit decreasing gives the first incumbent and completes each
branch. The search ends when an incumbent meets the lower bound.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lesionkit.llm.memory import give_back
from lesionkit.llm.vocabulary import load_encoder
from lesionkit.session import ship_package, work_dir

# A filling: (length, copies) pairs; a plan: fillings with how many sequences use each.
Filling = tuple[tuple[int, int], ...]
Plan = list[tuple[Filling, int]]


def best_fit(counts: Counter, capacity: int) -> Plan:
    """Best-fit decreasing, placing all pieces of a length at once."""
    open_bins: dict[int, list[tuple[Filling, int]]] = {}
    spaces: list[int] = []

    def put(space: int, filling: Filling, n: int) -> None:
        if space not in open_bins:
            open_bins[space] = []
            spaces.insert(bisect_right(spaces, space), space)
        open_bins[space].append((filling, n))

    for size in sorted((s for s in counts if counts[s]), reverse=True):
        left = counts[size]
        while left:
            at = bisect_right(spaces, size - 1)
            if at == len(spaces):
                copies = min(capacity // size, left)
                n = left // copies
                put(capacity - copies * size, ((size, copies),), n)
                left -= n * copies
                continue
            space = spaces[at]
            filling, n = open_bins[space].pop()
            if not open_bins[space]:
                del open_bins[space], spaces[at]
            copies = min(space // size, left)
            used = min(n, left // copies)
            if used < n:
                put(space, filling, n - used)
            put(space - copies * size, (*filling, (size, copies)), used)
            left -= used * copies
    return [group for groups in open_bins.values() for group in groups]


def fewest_sequences(counts: Counter, capacity: int) -> int:
    """A lower bound: large pieces need a sequence each, the rest at least its share of the total."""
    sizes = sorted(s for s in counts if counts[s])
    best = -(-sum(s * counts[s] for s in sizes) // capacity)
    for k in [0, *(s for s in sizes if 2 * s <= capacity)]:
        alone = sum(counts[s] for s in sizes if s > capacity - k)
        large = [s for s in sizes if capacity < 2 * s and s <= capacity - k]
        middle = sum(s * counts[s] for s in sizes if k <= s and 2 * s <= capacity)
        room = sum((capacity - s) * counts[s] for s in large)
        best = max(best, alone + sum(counts[s] for s in large) + max(0, -(-(middle - room) // capacity)))
    return best


def fillings(space: int, counts: Counter, tried: int) -> Iterator[Filling]:
    """Undominated ways to fill ``space`` among the first ``tried`` ones, larger pieces first.

    A filling is dominated when a free piece fits beside its pieces, or could
    replace up to three of them, being longer than them together (or as long as
    several).
    """
    sizes = sorted(s for s in counts if counts[s])

    def extend(chosen: Filling, space: int, below: int) -> Iterator[tuple[Filling, int]]:
        for at in range(min(below, bisect_right(sizes, space)), 0, -1):
            size = sizes[at - 1]
            for copies in range(min(counts[size], space // size), 0, -1):
                more, left = (*chosen, (size, copies)), space - copies * size
                yield from extend(more, left, at - 1)
                yield more, left

    def dominated(chosen: Filling, left: int) -> bool:
        used = dict(chosen)
        pieces = [size for size, copies in chosen for _ in range(min(copies, 3))]
        for k in range(4):
            for total in {sum(part) for part in combinations(pieces[:12], k)}:
                at = bisect_right(sizes, total + left)
                while at and sizes[at - 1] >= total + (k < 2):
                    if used.get(sizes[at - 1], 0) < counts[sizes[at - 1]]:
                        return True
                    at -= 1
        return False

    yield from (f for f, left in islice(extend((), space, len(sizes)), tried) if not dominated(f, left))


def plan_sequences(
    lengths: dict[int, int], capacity: int, max_nodes: int = 60, branches: int = 4, tried: int = 100
) -> Plan:
    """Fillings that pack ``lengths`` (length -> pieces) into few sequences.

    ``max_nodes``, ``branches`` and ``tried`` bound the search effort, never what is packed.
    """
    counts = Counter({s: n for s, n in lengths.items() if n})
    incumbent = best_fit(counts, capacity)
    best, fewest = sum(n for _, n in incumbent), fewest_sequences(counts, capacity)
    total = sum(s * n for s, n in counts.items())
    stack: list[tuple[Counter, Plan, int]] = [(counts, [], 0)]
    while stack and best > fewest and max_nodes:
        rest, done, waste = stack.pop()
        max_nodes -= 1
        if not rest:
            continue
        largest, children = max(rest), []
        around = fillings(capacity - largest, rest - Counter({largest: 1}), tried)
        fullest = sorted(around, key=lambda f: -sum(s * n for s, n in f))
        for more in fullest[:branches] or [()]:
            filling = Counter({largest: 1}) + Counter(dict(more))
            times = min(rest[s] // n for s, n in filling.items())
            wasted = waste + times * (capacity - sum(s * n for s, n in filling.items()))
            if total + wasted > (best - 1) * capacity:
                continue
            left = rest - Counter({s: n * times for s, n in filling.items()})
            plan = [*done, (tuple(sorted(filling.items(), reverse=True)), times)]
            finished = plan + best_fit(left, capacity)
            if (n := sum(n for _, n in finished)) < best:
                incumbent, best = finished, n
            children.append((left, plan, wasted))
        stack += sorted(children, key=lambda child: -child[2])
    return incumbent


def place_table(plan: Plan) -> np.ndarray:
    """The plan by piece: rows (length, first number, copies, first sequence, offset), sorted.

    Pieces of a length numbered from the row's first number on take ``copies``
    places in each of consecutive sequences, starting at the row's offset.
    """
    rows, numbered, sequence = [], Counter(), 0
    for filling, times in plan:
        offset = 0
        for size, copies in filling:
            rows.append((size, numbered[size], copies, sequence, offset))
            numbered[size] += copies * times
            offset += copies * size
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, text: str = "text"
) -> DataFrame:
    """Each document's token ids, followed by ``end_id``, in pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the remainder. A null
    text counts as empty and gives one piece of one id. Returns the other
    columns of ``docs`` with piece (from 0), start (the document's ids before
    it), length, and ids (little-endian unsigned 32-bit).
    """
    ship_package(docs.sparkSession)
    added = {"piece": "integer", "start": "long", "length": "long", "ids": "binary"}
    kept = [c for c in docs.columns if c != text and c not in added]
    schema = docs.select(*kept).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary).encode_to_numpy
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows: list[tuple[int, int, int, int, bytes]] = []
                for i, value in enumerate(batch.column(text)):
                    ids = np.append(encode(value.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or min(capacity, len(ids)), len(ids) + 1, capacity)]
                    rows += [(i, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                source, piece, start, length, data = zip(*rows)
                columns = [batch.column(c).take(pa.array(source)) for c in kept]
                columns += [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(data, pa.binary())], names=[*kept, *added])
        give_back()

    return docs.select(*kept, text).mapInArrow(run, schema)


def number_in_task(pieces: DataFrame, length: str) -> DataFrame:
    """``pieces`` with _part (the task that read the row) and _turn (earlier rows of its length in that task)."""
    ship_package(pieces.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            size = batch.column(length).to_numpy()
            order = np.argsort(size, kind="stable")
            sizes, first, count = np.unique(size[order], return_index=True, return_counts=True)
            turn = np.empty(len(size), np.int64)
            turn[order] = np.arange(len(size)) + np.repeat([seen[s] for s in sizes.tolist()] - first, count)
            seen.update(dict(zip(sizes.tolist(), count.tolist())))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(turn)], names=[*batch.schema.names, "_turn"])

    schema = pieces.select("*").schema.add("_turn", "long")
    return pieces.mapInArrow(run, schema).withColumn("_part", F.spark_partition_id())


def pack_pieces(pieces: DataFrame, capacity: int = 2048, length: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset: their place in sequences of ``capacity`` tokens.

    Sequences are filled without gaps from offset 0. Every row gets a place of
    its own, repeated rows too. Lengths must lie in 1 .. capacity. The input is
    written once, as Parquet in a working folder, so that numbering and places
    agree after a task is rerun.
    """
    spark = pieces.sparkSession
    path = f"{work_dir(spark, 'packing')}/pieces"
    number_in_task(pieces, length).write.parquet(path)
    fixed = spark.read.parquet(path)
    # One row per length, so at most ``capacity`` of them.
    totals = fixed.groupBy(length, "_part").agg(F.count(F.lit(1)).alias("_n"))
    lengths = {r[0]: r[1] for r in totals.groupBy(length).agg(F.sum("_n")).collect()}
    places = place_table(plan_sequences(lengths, capacity))
    starts = (places[:, 0] << 44) + places[:, 1]
    before = Window.partitionBy(length).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(length, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = fixed.join(offsets, [length, "_part"]).withColumn("_number", F.col("_before") + F.col("_turn"))
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = pieces.select(*kept).schema.add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = (batch.column(c).to_numpy() for c in (length, "_number"))
            row = places[np.searchsorted(starts, (size << 44) + number, side="right") - 1]
            turn, place = np.divmod(number - row[:, 1], row[:, 2])
            columns = [*(batch.column(c) for c in kept), pa.array(row[:, 3] + turn), pa.array(row[:, 4] + place * size)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        give_back()

    return numbered.select(*kept, "_number").mapInArrow(run, schema)
