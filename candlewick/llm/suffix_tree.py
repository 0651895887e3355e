"""Score texts with a probabilistic suffix tree over their words.

A text is its words, A-Z in lower case, and one end. A context is the run of words before a
token, up to ``DEPTH`` of them. It becomes a state of the tree if the tokens after it diverge
enough from those after the next shorter state. A state's distribution is smoothed with that
of the shorter one, and a token is scored by the longest state that ends where it begins.

The tree's symbols are the end and the most frequent words. Any other word is the symbol
``RARE`` in the tree, times the word's share of all such words (one added to each count, and
one more for words never seen), so every text has a probability.

All training texts are counted, and every context of ``LEAST_COUNT`` tokens is tested, so the
tree grows with the corpus. It is never held in one place: contexts that end in the same word
(the same two after a very frequent word) form a subtree, which one task grows and applies.
Each place in a text goes to the task of its subtree, packed with others into few rows. The
task returns one sum for each text, packed likewise, to where the text's sums are added up.
Words too rare for a shared list are counted the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from candlewick.llm.tables import stored
from candlewick.llm.token_hashes import byte_blocks, mixed, word_hashes

DEPTH = 3
LEAST_COUNT = 4
#: Symbols have 16 bits, so a context and the token after it fit in one 64-bit key.
BITS = 16
END, RARE, FIRST_WORD = 0, 1, 2
#: Words with at least this share of all tokens are looked up inside the tasks (at most
#: 1 / FREQUENT_SHARE of them); each rarer one is counted in the task it is sent to.
FREQUENT_SHARE = 1e-6
#: Subtrees of words with at least this share of all tokens are split by the word before.
HOT_SHARE = 1 / 256
#: Places in texts that one task takes on average, and that are packed together.
TASK_PLACES = 3_000_000
PACKED_PLACES = 2_000_000
#: Bytes of text for one place, as a guide to the number of tasks.
BYTES_PER_PLACE = 6


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``table`` holds each key, and whether it does."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class Vocabulary:
    """The frequent words of ``tokens`` in ``texts`` training texts: sorted ``hashes``, ``counts`` and
    ``symbols``, and the ``chance`` of each symbol without a context. ``different`` counts all words."""

    def __init__(self, words: pa.Table, texts: int, tokens: int, different: int):
        hashes = words.column(0).to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], words.column(1).to_numpy()[order].astype(np.int64)
        chosen = np.lexsort((self.hashes, -self.counts))[:(1 << BITS) - FIRST_WORD]
        used = FIRST_WORD + len(chosen)
        self.symbols = np.full(len(hashes), RARE, np.uint64)
        self.symbols[chosen] = np.arange(FIRST_WORD, used, dtype=np.uint64)
        seen = np.zeros(1 << BITS, np.int64)
        seen[FIRST_WORD:used] = self.counts[chosen]
        seen[END], seen[RARE] = texts, tokens - texts - self.counts[chosen].sum()
        self.chance = np.where(np.arange(1 << BITS) < used, (seen + 1) / (tokens + used), 0.0)
        self.hot = seen >= max(1, tokens * HOT_SHARE)
        self.logs = np.log10(self.counts + 1.0)
        #: What turns log10 of a word's count and one into that of its chance as a rare word.
        self.rare_total = float(np.log10(seen[RARE] + different - len(chosen) + 1))


def symbols(hashes: np.ndarray, starts: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of a block's texts, each with its end, and each text's bounds in them."""
    at, known = find(words.hashes, hashes)
    bounds = starts + np.arange(len(starts))
    out, is_word = np.full(bounds[-1], END, np.uint64), np.ones(bounds[-1], bool)
    is_word[bounds[1:] - 1] = False
    found = np.full(len(hashes), RARE, np.uint64)
    found[known] = words.symbols[at[known]]
    out[is_word] = found
    return out, bounds


def grams(text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each symbol, the ``DEPTH`` symbols before it, the nearest one in the highest bits,
    and itself in the lowest. Ends stand before a text's first symbol."""
    keys = text.copy()
    place = np.arange(len(text)) - np.repeat(bounds[:-1], np.diff(bounds))
    for back in range(1, DEPTH + 1):
        before = np.concatenate((np.full(back, END, np.uint64), text))[:len(text)]
        keys |= np.where(place < back, np.uint64(END), before) << np.uint64(BITS * (DEPTH + 1 - back))
    return keys


def refined(context: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The chance of each pair of a context (numbered from 0) and a symbol seen ``n`` times after
    it, given the chances under the next shorter state.

    A context becomes a state if its symbols are likelier under their own frequencies than under
    the shorter state by more than one nat per different symbol and 3 in all.
    """
    sums, kinds = np.bincount(context, n), np.bincount(context, n > 0)
    seen = np.flatnonzero(n)
    of = context[seen]
    gain = np.bincount(of, n[seen] * np.log(n[seen] / sums[of] / shorter[seen]), len(sums))
    state = (sums >= LEAST_COUNT) & (gain > kinds + 3)
    own = (n + kinds[context] * shorter) / np.maximum(sums + kinds, 1)[context]
    return np.where(state[context], own, shorter)


def gram_chances(keys: np.ndarray, n: np.ndarray, words: Vocabulary, after_hot: dict[int, np.ndarray]) -> np.ndarray:
    """The chance of each gram's last symbol under the longest state before it. ``keys`` are the
    sorted different grams of whole subtrees and ``n`` their counts in training texts."""
    symbol = (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)
    chance = words.chance[symbol]
    for depth in range(1, DEPTH + 1):
        pairs, first, back = np.unique(keys >> np.uint64(BITS * (DEPTH - depth + 1)) << np.uint64(BITS) | symbol.astype(np.uint64),
                                       return_index=True, return_inverse=True)
        context = pairs >> np.uint64(BITS)
        numbers = np.concatenate(([0], np.cumsum(context[1:] != context[:-1])))
        chance = refined(numbers, np.bincount(back, n), chance[first])[back]
        if depth == 1:  # a subtree of a hot word sees a part of what follows the word
            nearest = keys >> np.uint64(BITS * DEPTH)
            for word, shared in after_hot.items():
                own = slice(*np.searchsorted(nearest, np.array([word, word + 1], np.uint64)))
                chance[own] = shared[symbol[own]]
    return chance


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the bytes of equal weight together."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    plain = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(plain.reshape(size, n).T).view(kind).ravel()


def runs(part: np.ndarray) -> Iterator[tuple[int, int]]:
    """The bounds of each run of equal numbers (0 or more) in ``part``."""
    cuts = np.flatnonzero(np.concatenate((part[:1] >= 0, part[1:] != part[:-1], part[:1] >= 0)))
    return zip(cuts[:-1].tolist(), cuts[1:].tolist())


def completed(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """``table`` with the columns of ``schema``, null where it lacks one."""
    have = set(table.column_names)
    return pa.Table.from_arrays([table.column(f.name).cast(f.type) if f.name in have else pa.nulls(len(table), f.type)
                                 for f in schema], schema=schema)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` of all words in column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def merged() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            for _, data, bounds in byte_blocks(batch.column(0)):
                held.append(word_hashes(data, bounds)[0])
                rows += len(held[-1])
                if rows > TASK_PLACES:
                    yield merged()
                    held, rows = [], 0
        if rows:
            yield merged()

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def chances_after_hot(texts: DataFrame, words: Vocabulary) -> dict[int, np.ndarray]:
    """For each hot word's symbol, the chance of every symbol after it: at most 1 / HOT_SHARE arrays."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        hot = np.flatnonzero(words.hot)
        place = np.full(1 << BITS, -1)
        place[hot] = np.arange(len(hot))
        seen = np.zeros(len(hot) << BITS, np.int64)
        for batch in batches:
            for _, data, bounds in byte_blocks(batch.column(0)):
                text, _ = symbols(*word_hashes(data, bounds), words)
                text = text.astype(np.int64)
                before = place[np.concatenate(([END], text[:-1]))]
                pairs, n = np.unique((before << BITS | text)[before >= 0], return_counts=True)
                seen[pairs] += n
        pairs = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(hot[pairs >> BITS] << BITS | pairs & (1 << BITS) - 1), pa.array(seen[pairs])], ["pair", "n"])

    table = (texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))).toArrow()
    pair, n = (table.column(i).to_numpy().astype(np.int64) for i in range(2))
    out = {}
    for word in np.flatnonzero(words.hot).tolist():
        seen = np.zeros(1 << BITS, np.int64)
        own = pair >> BITS == word
        seen[pair[own] & (1 << BITS) - 1] = n[own]
        out[word] = refined(np.zeros(1 << BITS, np.int64), seen, words.chance)
    return out


PLACES = "part int, is_word boolean, n int, keys binary, rows binary, first long"
SUMS = "n_tokens long, found long, logs double, score double"
OF_TEXT = ["row", "id", "n_tokens", "found", "logs", "score"]


def places(texts: DataFrame, words: Vocabulary, parts: int) -> DataFrame:
    """Every gram of ``texts`` and every word that ``words`` lacks, packed by the ``part`` that scores
    it, and a row for each text with its ``id``, number of tokens and the sums over frequent words."""
    shared = texts.sparkSession.sparkContext.broadcast(words)
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"{PLACES}, row long, id {id_type}, {SUMS}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        held: dict[bool, list] = {False: [], True: []}

        def emptied(is_word: bool) -> Iterator[pa.RecordBatch]:
            if not held[is_word]:
                return
            keys, rows = map(np.concatenate, zip(*held[is_word]))
            held[is_word] = []
            subtree = keys
            if not is_word:
                nearest = keys >> np.uint64(BITS * DEPTH)
                subtree = np.where(words.hot[nearest.astype(np.int64)], keys >> np.uint64(BITS * (DEPTH - 1)), nearest << np.uint64(BITS))
            part = (mixed(subtree) % np.uint64(parts)).astype(np.int32)
            order = np.lexsort((keys, part))
            keys, rows, part = keys[order], rows[order], part[order]
            first = rows.min() >> 1 << 1 if len(rows) else 0
            packs = [{"part": int(part[a]), "is_word": is_word, "n": int(b - a), "keys": packed(np.diff(keys[a:b], prepend=np.uint64(0))),
                      "rows": packed((rows[a:b] - first).astype(np.int32)), "first": int(first)} for a, b in runs(part)]
            if packs:
                yield from completed(pa.Table.from_pylist(packs), target).to_batches()

        target = None
        for batch in batches:
            target = target or pa.schema([("part", pa.int32()), ("is_word", pa.bool_()), ("n", pa.int32()), ("keys", pa.binary()),
                                          ("rows", pa.binary()), ("first", pa.int64()), ("row", pa.int64()), ("id", batch.column(1).type),
                                          ("n_tokens", pa.int64()), ("found", pa.int64()), ("logs", pa.float64()), ("score", pa.float64())])
            all_rows, trained = batch.column(0).to_numpy(), batch.column(3).to_numpy(zero_copy_only=False)
            for at, data, bounds in byte_blocks(batch.column(2)):
                hashes, starts = word_hashes(data, bounds)
                n = len(bounds) - 1
                row = all_rows[at:at + n]
                marked = row << 1 | trained[at:at + n]
                text, ends = symbols(hashes, starts, words)
                held[False].append((grams(text, ends), np.repeat(marked, np.diff(ends))))
                place, known = find(words.hashes, hashes)
                of = np.repeat(np.arange(n), np.diff(starts))
                held[True].append((hashes[~known], marked[of[~known]]))
                logs, rare = np.zeros(len(hashes)), text[text != END] == RARE
                logs[known] = words.logs[place[known]]
                yield from completed(pa.table({"part": (row % parts).astype(np.int32), "row": row, "id": batch.column(1).slice(at, n),
                                            "n_tokens": np.diff(ends), "found": np.bincount(of[known], minlength=n), "logs": np.bincount(of, logs, n),
                                            "score": np.bincount(of[rare], logs[rare] - words.rare_total, n)}), target).to_batches()
                for is_word, blocks in held.items():
                    if sum(len(keys) for keys, _ in blocks) > PACKED_PLACES:
                        yield from emptied(is_word)
        yield from emptied(False)
        yield from emptied(True)

    return texts.select(F.monotonically_increasing_id().alias("row"), "id", "text", "trained").mapInArrow(pack, schema)


def text_sums(packs: DataFrame, words: Vocabulary, after_hot: dict[int, np.ndarray], parts: int) -> DataFrame:
    """The packs of ``places`` turned into one row per text, with its ``id`` and sums."""
    shared = packs.sparkSession.sparkContext.broadcast((words, after_hot))
    id_type = packs.schema["id"].dataType.simpleString()

    def score(group: pa.Table) -> pa.Table:
        words, after_hot = shared.value
        target = pa.schema([("part", pa.int32()), ("is_word", pa.bool_()), ("n", pa.int32()), ("rows", pa.binary()), ("sums", pa.binary()),
                            ("known", pa.binary()), *(group.schema.field(name) for name in OF_TEXT)])
        out = [completed(group.filter(group.column("row").is_valid()).select(["part", *OF_TEXT]), target)]
        for is_word in (False, True):
            packs = group.select(["is_word", "n", "keys", "rows", "first"]).filter(pc.equal(group.column("is_word"), is_word)).to_pylist()
            if not packs:
                continue
            size = sum(p["n"] for p in packs)
            keys, rows, at = np.empty(size, np.uint64), np.empty(size, np.int64), 0
            while packs:  # each pack is freed once it is unpacked
                p = packs.pop()
                own = slice(at, at + p["n"])
                np.cumsum(unpacked(p["keys"], p["n"], np.uint64), out=keys[own])
                np.add(unpacked(p["rows"], p["n"], np.int32), np.int64(p["first"]), out=rows[own])
                at = own.stop
            order = np.argsort(keys)
            keys, rows = keys[order], rows[order]
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            times, keys, order = np.diff(np.append(starts, size)), keys[starts], None
            n = np.add.reduceat(rows & 1, starts)
            values = np.log10(n + 1.0) if is_word else np.log10(gram_chances(keys, n, words, after_hot))
            rows >>= 1
            order = np.argsort(rows)
            rows = rows[order]
            starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
            rows = rows[starts]
            sums = np.add.reduceat(np.repeat(values, times)[order], starts)
            known = np.add.reduceat(np.repeat(n > 0, times)[order], starts, dtype=np.int32)
            part = (rows % parts).astype(np.int32)
            order = np.argsort(part, kind="stable")
            rows, sums, known, part = rows[order], sums[order], known[order], part[order]
            out.append(completed(pa.Table.from_pylist([
                {"part": int(part[a]), "is_word": is_word, "n": b - a, "rows": packed(np.diff(rows[a:b], prepend=0)),
                 "sums": packed(sums[a:b]), "known": packed(known[a:b])} for a, b in runs(part)]), target))
        return pa.concat_tables(out)

    def add_up(group: pa.Table) -> pa.Table:
        texts = group.filter(group.column("row").is_valid()).select(OF_TEXT).sort_by("row")
        row = texts.column("row").to_numpy()
        found, logs, total = (texts.column(name).to_numpy().copy() for name in ("found", "logs", "score"))
        for pack in group.select(["is_word", "n", "rows", "sums", "known"]).filter(group.column("is_word").is_valid()).to_pylist():
            at = np.searchsorted(row, np.cumsum(unpacked(pack["rows"], pack["n"], np.int64)))
            sums = unpacked(pack["sums"], pack["n"], np.float64)
            total[at] += sums  # a pack holds each text once
            if pack["is_word"]:
                logs[at] += sums
                found[at] += unpacked(pack["known"], pack["n"], np.int32)
        return pa.table([texts.column("id"), texts.column("n_tokens"), pa.array(found), pa.array(logs), pa.array(total)],
                        names=["id", "n_tokens", "found", "logs", "score"])

    scored = packs.groupBy("part").applyInArrow(
        score, f"part int, is_word boolean, n int, rows binary, sums binary, known binary, row long, id {id_type}, {SUMS}")
    return scored.groupBy("part").applyInArrow(add_up, f"id {id_type}, {SUMS}")


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every row of ``docs``, learning from the rows where ``training`` is true.

    Returns ``id_column``, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (log10 probability by single tokens with
    one added to each count) and ``score`` (by the suffix tree). Null texts are empty.
    Rows that repeat an id are scored each. Without training texts, no word is known.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                        F.coalesce(training, F.lit(False)).alias("trained"))
    learned = texts.where("trained")
    counted = stored(word_counts(learned), "word-counts")
    n_texts, size = texts.agg(F.count_if("trained"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) + F.count("*")).first()
    n_words, different = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = n_words + n_texts
    frequent = counted.where(F.col("n") >= max(1, tokens * FREQUENT_SHARE)).toArrow()
    words = Vocabulary(frequent, n_texts, tokens, different)
    parts = 1 + size // (BYTES_PER_PLACE * TASK_PLACES)
    sums = text_sums(places(texts, words, parts), words, chances_after_hot(learned, words), parts)
    base_total = float(np.log10(tokens + different + (n_texts > 0) + 1))
    return sums.select(
        F.col("id").alias(id_column), "n_tokens", (F.col("found") + F.lit(int(n_texts > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.lit(float(np.log10(n_texts + 1))) - F.col("n_tokens") * base_total).alias("base_score"), "score")
