"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: case, full-width and look-alike letters, and digits or signs that
stand for letters inside a word. Aho-Corasick finds all lexicon entries in one pass;
exception phrases shield the entries inside them. The summed weights, normalised by the
text's length, give the score.

Entries are words or beginnings of words. Their weights are learned from labelled texts:
how much more often toxic texts hold an entry than clean ones.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from candlewick.llm.jaccard_join import signatures
from candlewick.llm.tables import stored

#: Cyrillic and Greek letters that look like Latin ones, then signs and digits read as letters.
LOOKALIKES = str.maketrans("авекмнорстухіјѕԁԛԝαβεικνορτυχ", "abekmhopctyxijsdqwabeikvoptux")
LEET = str.maketrans("013457@$!|", "oieastasil")
SIGNS = frozenset("013457@$!|")
BETWEEN = re.compile(r"[\W\d_]+")

#: Plain insults with a weight each; labelled texts add to them and reweigh them.
SEED = {" idiot": 2.5, " moron": 2.5, " scum ": 2.5, " worthless ": 2.0, " pathetic ": 2.0, " stupid": 2.0,
        " disgusting ": 2.0, " loser": 2.0, " clown": 1.5, " trash ": 1.5}
#: Phrases in which an entry insults nobody.
EXCEPTIONS = (" trash can ", " trash bin ", " trash bag ", " sore loser rule ", " clown fish ", " clown school ",
              " stupid question ", " scum line ", " pond scum ")

#: Labelled texts to learn from, about; which ones is fixed by a hash of their ids.
SAMPLE_ROWS = 20_000
LEAST_TEXTS = 4
LEAST_RATIO = 10.0
COPY_HASHES = 4
LONGEST_ENTRY = 12


def folded(text: str) -> str:
    """Lower-case words between single spaces, with look-alikes, digits and signs replaced
    in words that they turn into plain letters."""
    words = unicodedata.normalize("NFKC", text).lower().split()
    for i, word in enumerate(words):
        if not word.isascii():
            latin = word.translate(LOOKALIKES)
            word = words[i] = latin if latin.isascii() else word
        if not word.isalpha():
            word = word.strip(".,;:?!|\"'()[]")
            if not SIGNS.isdisjoint(word) and any(map(str.isalpha, word)):
                word = word.translate(LEET)
            words[i] = BETWEEN.sub(" ", word).strip()
    return f" {' '.join(filter(None, words))} "


@dataclass
class Lexicon:
    """Entries with weights; an entry starts with a space and, as a whole word, ends with one."""
    weights: dict[str, float] = field(default_factory=lambda: dict(SEED))
    exceptions: tuple[str, ...] = EXCEPTIONS
    bias: float = -2.0

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), None))
        automaton.make_automaton()
        return automaton


def toxicity(text: str, automaton: ahocorasick.Automaton, bias: float) -> float:
    """From 0 to 1. A word counts with its heaviest entry. Words add up over a text, less so
    the longer it is: a text of n words divides their sum by 1 + ln(1 + n / 2000)."""
    text = folded(text)
    shielded, hits = [], {}
    if len(automaton):
        for end, (length, weight) in automaton.iter(text):
            start = end - length + 1
            if weight is None:
                shielded.append((start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0.0))
    total = sum(weight for at, weight in hits.items() if not any(start <= at < end for start, end in shielded))
    value = bias + total / (1 + log(1 + text.count(" ") / 2000))
    return 1 / (1 + exp(-value)) if value > -500 else 0.0


def learn_lexicon(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Fit a lexicon to texts labelled 1 (toxic) or 0; rows without a label are left out.

    About ``sample_rows`` rows are read at most, chosen by a hash of the id. An entry needs
    ``LEAST_TEXTS`` toxic texts, must be ``LEAST_RATIO`` times as frequent in toxic texts as in
    clean ones, and by more than chance brings about among so many entries. All such entries are taken. Plain
    insults keep at most the weight that the labels give them, and go if clean texts have them as often. Unless
    there are labelled texts of both kinds, the lexicon is the plain one. Rows that repeat an id count once.
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = {""}
                for word in set(folded(text or "").split()):
                    found.update(f" {word[:n]}" for n in range(3, min(len(word), LONGEST_ENTRY) + 1))
                    found.add(f" {word} ")
                counts[label].update(found)
            if len(counts[0]) + len(counts[1]) > 1_000_000:
                yield from rows(counts)
        yield from rows(counts)

    def rows(counts: dict[int, Counter]) -> Iterator[pa.RecordBatch]:
        for label, counter in counts.items():
            yield pa.RecordBatch.from_arrays([
                pa.array(list(counter), pa.string()), pa.array([label] * len(counter), pa.int32()),
                pa.array(list(counter.values()), pa.int64())], ["entry", "label", "texts"])
            counter.clear()

    labelled = labelled.where(F.col(label_column).isin(0, 1))
    share = min(1.0, sample_rows / max(labelled.count(), 1))
    sample = labelled.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The words of a much copied text would look like evidence. Near copies agree on most
    # MinHash values, so one text for each value of several stays.
    kept = signatures(sample, id_column, text_column).select(
        "id", *[F.substring("signature", 4 * i + 1, 4).alias(f"hash{i}") for i in range(COPY_HASHES)])
    for i in range(COPY_HASHES):
        kept = kept.groupBy(f"hash{i}").agg(F.min(F.struct("id", *[f"hash{j}" for j in range(i + 1, COPY_HASHES)]))
                                            .alias("first")).select("first.*")
    counted = (sample.join(kept.select(F.col("id").alias(id_column)), id_column, "left_semi")
               .select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
               .mapInArrow(entries, "entry string, label int, texts long")
               .groupBy("entry")
               .agg(F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("texts"))), F.lit(0)).alias("toxic"),
                    F.coalesce(F.sum(F.when(F.col("label") == 0, F.col("texts"))), F.lit(0)).alias("clean")))
    counted = stored(counted, "lexicon-entries")
    n_entries, totals = counted.count(), counted.where("entry = ''").first()
    if not totals or not totals.toxic or not totals.clean:
        return Lexicon()
    texts, toxic_share = F.col("toxic") + F.col("clean"), totals.toxic / (totals.toxic + totals.clean)
    ratio = (F.col("toxic") + 0.1) / (totals.toxic + 1) / ((F.col("clean") + 0.1) / (totals.clean + 1))
    evidence = (F.when(F.col("toxic") > 0, F.col("toxic") * F.log(F.col("toxic") / texts / toxic_share)).otherwise(0.0)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / texts / (1 - toxic_share))).otherwise(0.0))
    weighed = counted.where("entry != ''").select("entry", "toxic", texts.alias("texts"), F.log(ratio).alias("weight"), evidence.alias("evidence"))
    plain = dict(SEED)
    for row in weighed.where(F.col("entry").isin(list(SEED)) & (F.col("texts") >= LEAST_TEXTS)).collect():
        plain[row.entry] = min(plain[row.entry], row.weight)
    found = weighed.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("weight") >= log(LEAST_RATIO)) & (F.col("evidence") >= log(n_entries) + 3)).collect()
    # A beginning must be evidence beyond that of each longer entry; else it only matches more clean texts.
    by_entry, coarse = {row.entry: row for row in found}, set()
    for row in found:
        for n in range(4, len(row.entry)):
            shorter = by_entry.get(row.entry[:n])
            if shorter and (shorter.toxic - row.toxic + 0.1) * (totals.clean + 1) < LEAST_RATIO * (
                    shorter.texts - shorter.toxic - row.texts + row.toxic + 0.1) * (totals.toxic + 1):
                coarse.add(shorter.entry)
    found = [row for row in found if row.entry not in coarse]
    weights: dict[str, float] = {}
    for row in sorted(found, key=lambda row: (row.entry.endswith(" "), len(row.entry), row.entry)):
        if not any(weights.get(row.entry[:n], 0) >= row.weight for n in range(4, len(row.entry))):
            weights[row.entry] = row.weight
    plain = {entry: weight for entry, weight in plain.items() if weight > 0}
    return Lexicon(plain | weights, bias=log((totals.toxic + 1) / (totals.clean + 1)) - 1)


def with_toxicity(docs: DataFrame, lexicon: Lexicon, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; null and empty texts get the lowest."""
    bias, weights, exceptions = lexicon.bias, lexicon.weights, lexicon.exceptions

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = Lexicon(weights, exceptions, bias).automaton()
        for texts in batches:
            yield pd.Series([toxicity(text or "", automaton, bias) for text in texts], dtype="float64")

    return docs.withColumn(score_column, score(F.col(text_column)))
