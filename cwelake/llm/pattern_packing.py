"""Packing whole documents into few sequences, by patterns of document lengths.

How well documents pack depends only on how many there are of each length.
That histogram has at most one entry for each length up to the capacity, so
the plan is made from it alone: patterns of few documents that fill a sequence
exactly are enumerated, non-negative least squares finds how often to repeat
each, and what rounding leaves is packed by best fit.  Every piece then finds
its place in the plan from its length and its rank among pieces of that
length, without sorting or moving texts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cwelake.llm.common import written
from cwelake.llm.packing import WordEncoder

#: Second lengths tried for each first one when patterns of three and four documents are enumerated.
PARTNERS = 5
#: Passes over the patterns when their repeats are fitted.
SWEEPS = 8

Pattern = tuple[int, ...]


def exact_patterns(counts: np.ndarray) -> list[Pattern]:
    """Patterns of two to four present lengths, longest first, that fill ``len(counts) - 1`` tokens exactly."""
    capacity, present = len(counts) - 1, counts > 0
    found = []

    def spread(low: int, high: int) -> list[int]:
        """Present lengths from ``low`` to ``high``, at most PARTNERS of them, evenly chosen."""
        inside = low + np.flatnonzero(present[low:high + 1])
        return inside[np.unique(np.linspace(0, len(inside) - 1, PARTNERS).astype(int))].tolist() if len(inside) else []

    for a in np.flatnonzero(present[:capacity])[::-1].tolist():
        left = capacity - a
        if left <= a and present[left]:
            found.append((a, left))
        for b in spread(max(1, -(-left // 3)), min(a, left - 1)):
            c = left - b
            if c <= b and present[c]:
                found.append((a, b, c))
            for c in spread(max(1, -(-(left - b) // 2)), min(b, left - b - 1)):
                if present[left - b - c]:
                    found.append((a, b, c, left - b - c))
    return found


def fit_repeats(patterns: list[Pattern], counts: np.ndarray) -> list[float]:
    """Non-negative repeats whose documents come closest to ``counts`` in squares, by coordinate descent."""
    left = counts.astype(float).tolist()
    uses = [tuple(Counter(p).items()) for p in patterns]
    norms = [sum(m * m for _, m in use) for use in uses]
    repeats = [0.0] * len(patterns)
    for _ in range(SWEEPS):
        for j, use in enumerate(uses):
            step = 0.0
            for length, m in use:
                step += m * left[length]
            step = max(step / norms[j], -repeats[j])
            if step:
                repeats[j] += step
                for length, m in use:
                    left[length] -= m * step
    return repeats


def best_fill(space: int, left: np.ndarray, depth: int = 3) -> Pattern:
    """Lengths still ``left`` that fill ``space`` exactly if up to ``depth`` can, else the longest that fit, in turn."""
    fill: list[int] = []
    left = left.copy()
    while space:
        fitting = np.flatnonzero(left[:space + 1])
        if not len(fitting):
            break
        exact = _exact_fill(space, left, fitting, depth)
        if exact:
            return (*fill, *exact)
        longest = int(fitting[-1])
        fill.append(longest)
        left[longest] -= 1
        space -= longest
    return tuple(fill)


def _exact_fill(space: int, left: np.ndarray, fitting: np.ndarray, depth: int) -> Pattern:
    if fitting[-1] == space:
        return (space,)
    if depth < 2 or depth * fitting[-1] < space:
        return ()
    partner = left[space - fitting] > (2 * fitting == space)
    if partner.any():
        first = int(fitting[partner][-1])
        return first, space - first
    if depth > 2:
        for first in fitting[::-1][:64].tolist():
            left[first] -= 1
            rest = np.flatnonzero(left[:space - first + 1])
            pair = _exact_fill(space - first, left, rest, depth - 1) if len(rest) else ()
            left[first] += 1
            if pair:
                return first, *pair
    return ()


def plan_sequences(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """Patterns and how often to repeat each, holding exactly ``counts[n]`` pieces of each length n."""
    left, plan = counts.astype(np.int64), []
    capacity = len(left) - 1

    def take(pattern: Pattern, times: int | None = None) -> None:
        lengths, m = np.unique(pattern, return_counts=True)
        most = int((left[lengths] // m).min())
        times = most if times is None else min(times, most)
        if times:
            left[lengths] -= m * times
            plan.append((pattern, times))

    if left[capacity]:
        take((capacity,))
    patterns = exact_patterns(left)
    for pattern, repeats in sorted(zip(patterns, fit_repeats(patterns, left)), key=lambda p: -p[1]):
        take(pattern, int(repeats + 1e-9))
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        rest = best_fill(capacity - longest, left)
        left[longest] += 1
        take((longest, *rest))
    return plan


class Places:
    """Where the n-th piece of a length goes in a plan: sorted runs of (length, first rank)."""

    def __init__(self, plan: list[tuple[Pattern, int]]):
        ranks: Counter = Counter()
        rows, first = [], 0
        for pattern, times in plan:
            offset = 0
            for length, m in Counter(pattern).items():
                rows.append((length << 44 | ranks[length], m, first, offset))
                ranks[length] += m * times
                offset += m * length
            first += times
        self.runs = np.array(sorted(rows), np.int64).reshape(-1, 4)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence numbers and offsets."""
        key = length << 44 | rank
        start, m, first, offset = self.runs[np.searchsorted(self.runs[:, 0], key, "right") - 1].T
        return first + (key - start) // m, offset + (key - start) % m * length


_ENCODERS: dict[str, WordEncoder] = {}


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str, text_col: str,
                     with_ids: bool) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids; ``nth`` counts a task's earlier pieces of the same length."""
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
              + (", ids array<int>" if with_ids else ""))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer_path) or _ENCODERS.setdefault(tokenizer_path, WordEncoder(tokenizer_path))
        task, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        seen = [0] * (capacity + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some, rows, ids = batch.slice(at, 1024), [], []
                for key, text in zip(some.column(0).to_pylist(), some.column(1)):
                    raw = encoder.encode(text.as_py()).astype("<u4", copy=False).tobytes() + end
                    for piece, start in enumerate(range(0, len(raw), 4 * capacity)):
                        own = raw[start:start + 4 * capacity]
                        length = len(own) // 4
                        rows.append((key, piece, start // 4, length, zlib.crc32(own), task, seen[length]))
                        seen[length] += 1
                        if with_ids:
                            ids.append(own)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
                if with_ids:
                    places = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(places, np.frombuffer(b"".join(ids), "<i4")))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if texts.rdd.getNumPartitions() < cores:  # a few large files would leave cores idle
        texts = texts.repartition(cores)
    return texts.mapInArrow(pieces, schema)


def pack_by_patterns(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                     id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Documents in as few sequences of at most ``capacity`` tokens as their lengths allow.

    Rows: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and,
    with ``with_ids``, ``ids``.  Only documents longer than ``capacity`` are
    cut, into pieces of that length and a rest.  A null or empty text is its
    end token alone; rows that repeat an id are separate documents; rows
    without id are packed too; an empty table gives no rows; other columns are
    not read.  The file at ``tokenizer_path`` must be readable where tasks run.
    """
    pieces = written(tokenised_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col, with_ids),
                     "tokenised-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    places = Places(plan_sequences(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["length", "task"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset",
                         *(["ids"] if with_ids else []))
