"""What each filter removes in every order of application, without running any order.

Every document falls into one cell: the part of the corpus it belongs to and
the set of filters it fails. Cells are counted once over all documents. The
survivors of each set of active filters then come from a Gray-code walk over
all sets, which switches one filter at a time; a step of an order is the
difference between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionkit.session import ship_package

# Parts whose steps one task turns into rows at a time.
PARTS_AT_ONCE = 64


def failed_filters(docs: DataFrame, failures: list[Column], same: Column) -> DataFrame:
    """``docs`` with ``mask``, whose bit k tells that ``failures[k]`` holds, and a digest of ``same``, ``content``.

    A null condition counts as passed, and a null ``same`` as empty. Columns of these names are replaced.
    """
    mask = sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(failures)), F.lit(0))
    return docs.withColumns({"mask": mask, "content": F.unhex(F.sha2(F.coalesce(same, F.lit("")), 256))})


def failure_cells(facts: DataFrame, filters: int, part: Column, marks: dict[str, Column], key: str = "doc_id") -> DataFrame:
    """(part, mask, n, one count per mark): documents by part and by the filters they fail.

    ``facts`` come from ``failed_filters`` with that many ``filters``. One more
    bit stands for copies: every document has it whose ``content`` another
    document with a smaller key has. Of rows that share key and content one counts
    as the first, and null keys come last. A null part is the empty string.
    ``marks`` are conditions whose documents are counted apart.

    One aggregation counts cells and finds the first document of each content,
    so that neither texts nor the copies of one content meet in a task.
    """
    copy_bit = 1 << filters
    tallies = {"n": F.lit(1).cast("long")} | {name: F.when(m, 1).otherwise(0).cast("long") for name, m in marks.items()}
    me = F.struct(
        F.col(key).isNull().alias("late"),
        F.col(key).alias("key"),
        F.coalesce(part, F.lit("")).alias("part"),
        F.col("mask").alias("mask"),
        *[c.alias(name) for name, c in tallies.items()],
    )
    rows = facts.select("content", me.alias("me")).select("content", "me", "me.part", "me.mask", *[f"me.{t}" for t in tallies])
    counted = rows.groupingSets([["content"], ["part", "mask"]], "content", "part", "mask").agg(
        F.min("me").alias("first"), *[F.sum(name).alias(name) for name in tallies]
    )

    def cell(part: Column, mask: Column, counts: dict[str, Column]) -> Column:
        return F.struct(part.alias("part"), mask.alias("mask"), *[c.alias(name) for name, c in counts.items()])

    # All documents count as copies, but for the first one of each content.
    first = F.col("first")
    whole = F.array(cell(F.col("part"), F.col("mask") + copy_bit, {t: F.col(t) for t in tallies}))
    moved = F.array(
        cell(first["part"], first["mask"], {t: first[t] for t in tallies}),
        cell(first["part"], first["mask"] + copy_bit, {t: -first[t] for t in tallies}),
    )
    cells = counted.select(F.inline(F.when(F.col("content").isNotNull(), moved).otherwise(whole)))
    return cells.groupBy("part", "mask").agg(*[F.sum(name).alias(name) for name in tallies])


def survivors(cells: np.ndarray) -> np.ndarray:
    """Documents left by each set of active filters, given those that fail exactly each set.

    ``cells`` and the result have the axes (part, set of filters, tally).
    """
    states = cells.shape[1]
    left = np.empty_like(cells)
    left[:, 0] = running = cells.sum(axis=1)
    failing = np.zeros(states, int)  # how many active filters the documents of a cell fail
    active = 0
    for step in range(1, states):
        toggled = step & -step
        active ^= toggled
        fails = (np.arange(states) & toggled) > 0
        if active & toggled:
            running = running - cells[:, fails & (failing == 0)].sum(axis=1)
            failing[fails] += 1
        else:
            failing[fails] -= 1
            running = running + cells[:, fails & (failing == 0)].sum(axis=1)
        left[:, active] = running
    return left


def order_steps(parts: list[str], cells: np.ndarray, filters: str, marks: list[str]) -> pa.RecordBatch:
    """One row per part, order of the filters and step."""
    orders = np.array(list(permutations(range(len(filters)))))
    bits = 1 << orders
    after = np.cumsum(bits, axis=1)
    left = survivors(cells)
    removed = left[:, after - bits] - left[:, after]
    gone = removed[..., 0]
    sets = np.arange(cells.shape[1])
    fails = np.stack([cells[:, (sets >> k & 1) == 1, 0].sum(axis=1) for k in range(len(filters))], axis=1)
    total = np.stack([(gone * (orders == k)).sum(axis=(1, 2)) for k in range(len(filters))], axis=1)
    names = ["".join(filters[k] for k in order) for order in orders]
    size = orders.size
    columns = {
        "part": pa.array(parts).take(pa.array(np.repeat(np.arange(len(parts)), size))),
        "filter_order": pa.array(names).take(pa.array(np.tile(np.repeat(np.arange(len(names)), len(filters)), len(parts)))),
        "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(parts) * len(orders)),
        "kept": left[:, after, 0].ravel(),
        "removed": gone.ravel(),
        "redundant": (fails[:, orders] - gone).ravel(),
        "unique_fails": cells[:, bits, 0].ravel(),
        **{f"{mark}_lost": removed[..., 1 + k].ravel() for k, mark in enumerate(marks)},
        "shapley": total[:, orders].ravel(),
    }
    return pa.RecordBatch.from_pydict(columns)


def audit_orders(cells: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """What each filter does at each step of each order, by part.

    ``cells`` come from ``failure_cells``; ``filters`` has one letter per bit
    of their mask. Per (part, filter_order, step), the filter at that place of
    the order has: ``kept`` documents after it, ``removed`` by it, ``redundant``
    that fail it but were gone before, ``unique_fails`` that fail no other
    filter, a ``_lost`` count per mark, and ``shapley``, what it removes in all
    orders together. Orders grow with the factorial of the filters.
    """
    ship_package(cells.sparkSession)
    tallies = ["n", *marks]
    # A part has one row per set of filters at most.
    grouped = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *tallies)).alias("cells"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, PARTS_AT_ONCE):
                some = batch.slice(low, PARTS_AT_ONCE)
                lists = some.column("cells")
                row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                flat = lists.flatten()
                table = np.zeros((len(lists), 1 << len(filters), len(tallies)), np.int64)
                table[row, flat.field("mask").to_numpy()] = np.stack([flat.field(t).to_numpy() for t in tallies], axis=1)
                yield order_steps(some.column("part").to_pylist(), table, filters, marks)

    counts = ["kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts)
    return grouped.mapInArrow(run, schema)
