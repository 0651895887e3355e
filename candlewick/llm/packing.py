"""Pack tokenized documents into sequences of a fixed capacity, as few as can be.

Only the lengths matter for packing, and there are at most as many different ones as a sequence
has tokens. So the search works on the number of pieces of each length, however many there are,
and Spark then gives every piece the next free slot for its length.

The search is bin completion: take the longest piece left, list the fillings of the room beside
it that no other filling dominates, go on with the one that wastes least, and come back for the
others. Branches that have wasted too much to beat the best packing so far are cut. The first
packing to beat is that of best fit, longest piece first.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

from candlewick.llm.tables import numbered

CAPACITY = 1024
#: How the tokenizer cuts texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Fillings with up to so many pieces are searched for; more pieces only join by best fit.
SEARCHED_PIECES = 3
#: So many fillings are tried beside a piece, and so many in all, before the best packing so far is taken.
BRANCHES = 4
STEPS = 4_000

Packing = list[tuple[tuple[int, ...], int]]


def read_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from its JSON file, whose ids rank the merges."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(byte): byte for byte in plain}
    shown |= {chr(256 + i): byte for i, byte in enumerate(sorted(set(range(256)) - set(plain)))}
    ranks = {bytes(shown[c] for c in token): rank for token, rank in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and cut it into pieces of ``capacity`` tokens, of
    which the first may be shorter.

    Returns ``id_column``, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null text is empty and has one piece, its end.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = read_tokenizer(tokenizer_file)
        special, end = tokenizer.special_tokens_set, np.array([end_id], np.uint32)
        for batch in batches:
            held, first, size = [], 0, 0
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                if any(token in text for token in special):
                    ids = np.array(tokenizer.encode(text, allowed_special="all"), np.uint32)
                else:
                    ids = tokenizer.encode_to_numpy(text)
                held.append(np.concatenate((ids, end)))
                size += len(held[-1])
                if size > 1 << 20 or row == batch.num_rows - 1:
                    yield pieces(batch.column(0).slice(first, len(held)), held)
                    held, first, size = [], row + 1, 0

    def pieces(ids: pa.Array, tokens: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(one) for one in tokens])
        count, head = (sizes - 1) // capacity + 1, (sizes - 1) % capacity + 1
        row = np.repeat(np.arange(len(sizes)), count)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        start = np.where(piece > 0, head[row] + (piece - 1) * capacity, 0)
        length = np.where(piece > 0, capacity, head[row])
        bounds = np.concatenate(([0], np.cumsum(length) * 4)).astype(np.int32)
        data = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(np.concatenate(tokens).astype("<u4"))])
        return pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), data],
                                          ["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string"))
            .mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column))


class Lengths:
    """How many pieces of each length are left."""

    def __init__(self, counts: dict[int, int]):
        self.left = dict(counts)
        self.present = sum(1 << length for length, n in counts.items() if n)

    def longest(self, room: int) -> int:
        """The longest length up to ``room`` of which a piece is left, or 0."""
        return (self.present & (2 << room) - 1).bit_length() - 1 if room > 0 and self.present & (2 << room) - 1 else 0

    def shortest(self, least: int) -> int:
        """The shortest length from ``least`` on of which a piece is left, or 0."""
        longer = self.present >> least
        return least + (longer & -longer).bit_length() - 1 if longer else 0

    def take(self, lengths: tuple[int, ...] | list[int], times: int = 1) -> None:
        for length in lengths:
            self.left[length] -= times
            self.present = self.present | 1 << length if self.left[length] else self.present & ~(1 << length)

    def put_back(self, lengths: tuple[int, ...] | list[int], times: int = 1) -> None:
        self.take(lengths, -times)


def best_fit(counts: dict[int, int], capacity: int) -> Packing:
    """Longest pieces first, each into the fullest sequence that has room for it."""
    by_room: dict[int, Counter] = {}
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            room = min((room for room in by_room if room >= length), default=capacity)
            filled, have = by_room[room].popitem() if room in by_room else ((), -(-n // (capacity // length)))
            if room in by_room and not by_room[room]:
                del by_room[room]
            times = min(n, have)
            if have > times and filled:
                by_room.setdefault(room, Counter())[filled] += have - times
            by_room.setdefault(room - length, Counter())[(*filled, length)] += times
            n -= times
    return [pattern for patterns in by_room.values() for pattern in patterns.items()]


def fillings(room: int, lengths: Lengths) -> list[tuple[int, tuple[int, ...]]]:
    """Undominated fillings of ``room`` with what each wastes, the least first.

    A filling is dominated if some of its pieces could give way to one other piece that is at
    least as long as they are together.
    """
    found: dict[tuple[int, ...], int] = {}
    base: list[int] = []
    while (top := lengths.longest(room)) and room > SEARCHED_PIECES * top:
        base.append(top)
        lengths.take([top])
        room -= top

    def search(chosen: tuple[int, ...], room: int, top: int, more: int) -> bool:
        """Add fillings with ``more`` pieces of at most ``top``, the most even first, as they leave
        the short pieces for later; true once one wastes nothing."""
        if more == 1:
            done = chosen
            while last := lengths.longest(min(room, top)):
                done += (last,)
                lengths.take([last])
                room -= last
            lengths.put_back(done[len(chosen):])
            found.setdefault(tuple(sorted(done, reverse=True)), room)
            return room == 0
        length = lengths.shortest(max(1, -(-room // more)))
        while length and length <= min(room, top):
            lengths.take([length])
            perfect = search((*chosen, length), room - length, length, more - 1)
            lengths.put_back([length])
            if perfect:
                return True
            length = lengths.shortest(length + 1)
        return False

    any(search((), room, room, pieces) for pieces in range(1, SEARCHED_PIECES + 1))

    def dominated(filling: tuple[int, ...], waste: int) -> bool:
        lengths.take(filling)
        sums = {0: 0}
        for length in filling[:6]:
            sums |= {total + length: n + 1 for total, n in sums.items()}
        better = any(n and (other := lengths.longest(total + waste)) >= total + (n == 1) and other for total, n in sums.items())
        lengths.put_back(filling)
        return better

    ranked = sorted((waste, len(filling), filling) for filling, waste in found.items())
    kept: list[tuple[int, tuple[int, ...]]] = []
    for waste, _, filling in ranked:
        if len(kept) < BRANCHES and (not kept or not dominated(filling, waste)):
            kept.append((waste, filling))
    lengths.put_back(base)
    return [(waste, (*base, *filling)) for waste, filling in kept]


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY, steps: int = STEPS) -> Packing:
    """Sequences for ``counts[length]`` pieces of each length: the lengths in each kind of
    sequence and how many there are of it. After ``steps`` fillings the best packing so far is taken."""
    best = best_fit(counts, capacity)
    total, fewest = sum(length * n for length, n in counts.items()), sum(n for _, n in best)
    bound = max(-(-total // capacity), sum(n for length, n in counts.items() if 2 * length > capacity))
    lengths, path, wasted = Lengths(counts), [], 0
    todo: list[Iterator] = []

    def branches() -> Iterator[tuple[int, tuple[int, ...]]]:
        top = lengths.longest(capacity)
        lengths.take([top])
        found = fillings(capacity - top, lengths)
        lengths.put_back([top])
        return iter([(waste, (top, *filling)) for waste, filling in found])

    if total:
        todo.append(branches())
    while todo and fewest > bound and steps:
        step = next(todo[-1], None)
        if step is None:
            todo.pop()
            if path:
                filling, times, waste = path.pop()
                lengths.put_back(filling, times)
                wasted -= waste * times
            continue
        steps -= 1
        waste, filling = step
        times = min(lengths.left[length] // n for length, n in Counter(filling).items())
        if wasted + waste * times > (fewest - 1) * capacity - total:
            times = ((fewest - 1) * capacity - total - wasted) // waste
            if times < 1:
                continue
        lengths.take(filling, times)
        path.append((filling, times, waste))
        wasted += waste * times
        if lengths.present:
            todo.append(branches())
        else:
            best = [(filling, times) for filling, times, _ in path]
            fewest = sum(times for _, times in best)
            todo.append(iter(()))
    return best


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each is given. ``length`` must lie
    between 1 and ``capacity``. Sequences are numbered from 0 and have no gaps before their end.

    Equal lengths take their slots by ``order``, so a rerun gives the same sequences. Only the
    number of pieces per length reaches the driver: at most ``capacity`` rows.
    """
    spark = pieces.sparkSession
    placed = numbered(pieces, ["length"], list(order), "pieces-by-length")
    counts = {row.length: row.n for row in placed.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    taken, sequence, slots = Counter(), 0, []
    for filling, times in sorted(pack_lengths(counts, capacity), reverse=True):
        offset = 0
        for length in filling:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast((table[:, 0] << 48 | table[:, 1], table[:, 1:]))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, position: pd.Series) -> pd.DataFrame:
        starts, values = shared.value
        first, sequence, offset = values[np.searchsorted(starts, length.to_numpy() << 48 | position.to_numpy(), "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + position.to_numpy() - first, "offset": offset})

    kept = [name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")]
    return placed.withColumn("_slot", slot("length", "position")).select(*kept, "_slot.sequence_id", "_slot.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and its ``ids``, joined in order, of pieces that still have theirs."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
