"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Two such words agree in the whole first or the whole second half of either, so the search matches
one half exactly and goes on across the other, allowing one error. It runs on an FM-index over the
words, each ended by a delimiter: the words that end in a given text are an interval of the sorted
suffixes, and one more character in front narrows it. For errors in the second half, the same is
done with all words reversed. An error that could stand at several places, as in ``ballon`` for
``balloon``, counts only at the last of them, so each near word is found once.

Words meet by the half that is matched exactly: each is searched among those that share its own, and
is indexed also for words one character shorter or longer, whose halves may differ in length. A task
indexes a bounded number of words at a time, each search starting from the words of its own meeting.
A large meeting is split into blocks of indexed words, through which all its words are passed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from candlewick.llm.tables import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A word's form is at least so many times as frequent.
FORM_RATIO = 10
#: Shorter words have no near words.
SHORTEST = 6
BLOCK_WORDS = 20_000
#: Meetings are indexed together until they have so many words.
INDEX_WORDS = 40_000
#: So many words are searched at a time; each may have dozens of open matches.
SEARCH_WORDS = 4_000
#: Tasks hand on their counts when they hold so many different words.
HELD_WORDS = 500_000


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences, of all words of Latin letters with at least ``LEAST_LENGTH``
    characters, A-Z taken as a-z. Null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> Iterator[pa.RecordBatch]:
            words = [word.translate(LOWER) for word in seen]
            for at in range(0, len(words), 1 << 16):
                part = slice(at, at + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array(words[part]), pa.array(list(seen.values())[part], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(word for word in RUN.findall(text.as_py() or "") if len(word) >= LEAST_LENGTH)
                if len(seen) > HELD_WORDS:
                    yield from rows()
                    seen.clear()
        yield from rows()

    return docs.select(F.col(text_column).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """Distinct words as numbered characters from 1 on, in one array."""

    def __init__(self, words: list[str], backwards: bool):
        joined = "".join(word[::-1] if backwards else word for word in words)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.lengths = np.array([len(word) for word in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        known, numbers = np.unique(points, return_inverse=True)
        self.text, self.kinds = numbers.astype(np.int64) + 1, len(known) + 1


class SuffixIndex:
    """An FM-index over some of ``words``. Its first rows are the words' ends, in the order given.
    ``narrow`` puts a character before the text that the rows of an interval start with."""

    def __init__(self, words: Words, chosen: np.ndarray):
        lengths = words.lengths[chosen] + 1
        ends = np.cumsum(lengths)
        self.size = int(ends[-1])
        text, word = np.zeros(self.size, np.int64), np.repeat(np.arange(len(chosen)), lengths)
        inside = np.ones(self.size, bool)
        inside[ends - 1] = False
        text[inside] = words.text[np.repeat(words.starts[chosen] - (ends - lengths) + np.arange(len(chosen)), lengths - 1)
                                  + np.flatnonzero(inside) - np.repeat(np.arange(len(chosen)), lengths - 1)]
        rank, reach, left = text, 1, ends[word] - np.arange(self.size)
        while reach < lengths.max():
            after = np.concatenate((rank[reach:], np.zeros(reach, np.int64))) + 1
            rank = np.unique(rank * (self.size + words.kinds) + np.where(left > reach, after, 0), return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank, kind="stable")
        self.word, self.before = chosen[word[order]], text[order - 1]
        self.keys = np.sort(self.before * self.size + np.arange(self.size))

    def narrow(self, character: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = character * self.size
        return np.searchsorted(self.keys, first + low), np.searchsorted(self.keys, first + high)

    def characters_before(self, low: np.ndarray, high: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray]:
        """The number of an interval and a character, for every one that may stand before it."""
        wide = high - low > kinds
        some, every = np.flatnonzero(~wide), np.flatnonzero(wide)
        width = (high - low)[some]
        rows = np.repeat(low[some] - np.cumsum(width) + width, width) + np.arange(width.sum())
        pairs = np.unique(np.repeat(some, width) * kinds + self.before[rows])
        pairs = np.concatenate((pairs, (every[:, None] * kinds + np.arange(kinds)).ravel()))
        pairs = pairs[pairs % kinds > 0]
        return pairs // kinds, pairs % kinds


def near_words(words: Words, index: SuffixIndex, searched: np.ndarray, low: np.ndarray, high: np.ndarray,
               backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a ``searched`` word and one of those indexed from number ``low`` to ``high``, with one error
    before the half that is matched exactly.

    The first half is the shorter one. ``words`` are written ``backwards`` to match it and to find
    errors in the second.
    """
    text, kinds = words.text, words.kinds
    half = words.lengths // 2
    open_part = words.lengths - half if backwards else half
    found: list[tuple[np.ndarray, np.ndarray]] = []
    # Rows of each state: word, characters still to match, interval.
    exact = np.stack((searched, words.lengths[searched], low, high))
    erred = np.zeros((4, 0), np.int64)

    def matched(states: np.ndarray) -> np.ndarray:
        word, left, low, high = states
        low, high = index.narrow(text[words.starts[word] + left - 1], low, high)
        return np.stack((word, left - 1, low, high))[:, high > low]

    while exact.size or erred.size:
        word, left, low, high = exact[:, exact[1] <= open_part[exact[0]]]
        at = words.starts[word] + left
        following, ahead = text[np.minimum(at, len(text) - 1)], np.where(left > 0, text[at - 1], 0)
        beside = np.where(left > 1, text[at - 2], 0) if backwards else following
        dropped = np.stack((word, left - 1, low, high))[:, (left > 0) & (ahead != beside)]
        of, character = index.characters_before(low, high, kinds)
        new_low, new_high = index.narrow(character, low[of], high[of])
        states = np.stack((word[of], left[of], new_low, new_high))
        real = new_high > new_low
        replaced = states[:, real & (left[of] > 0) & (character != ahead[of])] - np.array([[0], [1], [0], [0]])
        allowed = character != ahead[of] if backwards else (left[of] < open_part[word[of]]) & (character != following[of])
        erred = np.concatenate((erred, dropped, replaced, states[:, real & allowed]), axis=1)
        done = erred[1] == 0
        word, _, low, high = erred[:, done]
        low, high = index.narrow(np.zeros_like(low), low, high)
        whole = high > low
        found.append((word[whole], index.word[index.keys[low[whole]] % index.size]))
        erred, exact = matched(erred[:, ~done]), matched(exact[:, exact[1] > 0])
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def near_counts(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``form_n`` negated and ``form``) of words with near words, in parts."""
    length = F.char_length("word")
    half, odd = F.floor(length / 2).cast("int"), length % 2

    def meeting(backwards: bool, searching: bool, size: Column) -> Column:
        key = F.substring("word", F.lit(1) if backwards else -size, size)
        return F.struct(F.lit(backwards).alias("backwards"), key.alias("key"), F.lit(searching).alias("searching"))

    # A word one character shorter or longer has a half of the same length or of the second one here.
    meetings = F.array(meeting(True, True, half), meeting(True, False, half - 1 + 2 * odd),
                       meeting(False, True, length - half), meeting(False, False, length - half + 1 - 2 * odd))
    met = words.where(length >= SHORTEST).select("word", "n", F.explode(meetings).alias("meeting")).select("word", "n", "meeting.*")
    # Each large meeting has over BLOCK_WORDS rows, so there are few.
    large = met.groupBy("backwards", "key").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("word"), F.coalesce("blocks", F.lit(1))).cast("int")
    placed = (met.join(F.broadcast(large), ["backwards", "key"], "left").withColumn("own", own)
              .withColumn("block", F.explode(F.when(F.col("searching") & F.col("blocks").isNotNull(), F.sequence(F.lit(0), F.col("blocks") - 1))
                                             .otherwise(F.array("own"))))
              .withColumn("indexed", F.col("own") == F.col("block")))
    place = ["backwards", "key", "block"]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= INDEX_WORDS:
                frame = pd.concat(held, ignore_index=True)
                last = (frame[place] == frame[place].iloc[-1]).all(axis=1).to_numpy()
                held = [frame[last]]
                if not last.all():
                    yield from by_side(frame[~last])
                elif not frame.indexed.iloc[-1]:
                    # All indexed words of a block come first. They stay for the words that follow.
                    yield from by_side(frame)
                    held = [frame[frame.indexed].assign(searching=False)]
        if held:
            yield from by_side(pd.concat(held, ignore_index=True))

    def by_side(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for backwards, rows in frame.groupby("backwards"):
            number = rows.groupby(place, sort=False).ngroup().to_numpy()
            rows = rows[(np.bincount(number) > 1)[number] & (np.bincount(number, rows.searching) > 0)[number]]
            if not rows.indexed.any():
                continue
            number = rows.groupby(place, sort=False).ngroup().to_numpy()
            indexed = np.bincount(number, rows.indexed).astype(np.int64)
            ends = np.cumsum(indexed)
            words, searching = Words(rows.word.tolist(), bool(backwards)), np.flatnonzero(rows.searching)
            index = SuffixIndex(words, np.flatnonzero(rows.indexed))
            for at in range(0, len(searching), SEARCH_WORDS):
                some = searching[at:at + SEARCH_WORDS]
                word, near = near_words(words, index, some, (ends - indexed)[number[some]], ends[number[some]], bool(backwards))
                # The indexed words of a meeting are in order, the best first.
                order = np.lexsort((near, word))
                some, first, times = np.unique(word[order], return_index=True, return_counts=True)
                best = rows.iloc[near[order][first]]
                yield pd.DataFrame({"word": rows.word.to_numpy()[some], "n_near": times, "less": -best.n.to_numpy(), "form": best.word.to_numpy()})

    parts = (placed.repartition(*place).sortWithinPartitions(*place, F.desc("indexed"), F.desc("n"), "word")
             .select(*place, "word", "n", "indexed", "searching").mapInPandas(search, "word string, n_near long, less long, form string"))
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms lead to, for every row of ``word`` and ``form``. Each round doubles
    the steps taken; forms must not lead in circles."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame) -> DataFrame:
    """The spelling variants among distinct words with their counts ``n``.

    Returns ``word``, ``form`` (its most frequent near word, the first in code-point order among equals, if
    at least ``FORM_RATIO`` times as frequent, else null), ``root`` (where forms lead to, or itself), ``n``,
    ``n_near`` (number of near words) and ``form_n``. Words of under ``SHORTEST`` characters have no near words.
    """
    near = words.join(near_counts(words), "word", "left").withColumn("form_n", -F.col("best.less"))
    near = near.withColumn("is_form", F.col("form_n") >= FORM_RATIO * F.col("n"))
    near = stored(near.select("word", F.when(F.col("is_form"), F.col("best.form")).alias("form"), "n",
                              F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("is_form"), F.col("form_n")).alias("form_n")), "near-words")
    roots = last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
