"""Fingerprint texts by consistent weighted sampling of their word counts.

For every term of weight w and every sample, hashes of the term give r and c, both
Gamma(2, 1), and b, uniform on [0, 1). With t = floor(ln(w) / r + b), the sample is the
pair (term, t) with the smallest c * exp(-r * (t - b + 1)). Two texts draw the same pair
with a chance equal to their generalised Jaccard similarity: the sum of the smaller over
the sum of the larger word counts.
"""

from __future__ import annotations

from functools import lru_cache
from math import exp, log, sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

SAMPLES = 64
#: A text's smallest value is above NEVER_LEAST / (its number of words) with a chance of exp(-NEVER_LEAST).
NEVER_LEAST = 16.0
BETWEEN = r"[\x20\x09-\x0D]+"
#: Gamma(2, 1) values are read from a table of so many quantiles, but for its lowest ones,
#: where a long text's samples lie: these are computed.
QUANTILES = 1024
LOWEST = 16


@lru_cache(maxsize=1)
def gamma_quantiles() -> list[float]:
    """The middle quantiles of Gamma(2, 1), whose distribution is 1 - (1 + x) * exp(-x)."""
    found, x = [], 0.0
    for i in range(QUANTILES):
        u = (i + 0.5) / QUANTILES
        x = x or sqrt(2 * u)
        for _ in range(20):
            x -= (1 - (1 + x) * exp(-x) - u) / (x * exp(-x))
        found.append(x)
    return found


def log_gamma_value(bits: Column, logs: Column) -> Column:
    """The log of a Gamma(2, 1) value for 32 random bits."""
    root = F.sqrt((bits + F.lit(0.5)) * F.lit(2.0 ** -31))
    low = F.ln(root * (1 + root * (1 / 3 + root * (11 / 72))))  # inverts the distribution's series near 0
    cell = F.shiftright(bits, 22).cast("int")
    return F.when(cell < LOWEST, low).otherwise(F.get(logs, cell))


def weighted_samples(terms: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``samples``, an array of longs whose lower 24 bits name the sampled pairs.
    ``terms`` has ``keys``, ``term`` (a 64-bit hash), ``weight`` (above 0) and ``total``, the sum
    of the text's weights or less.

    The smallest value of a text is exponential with rate ``total``. Pairs with a value above
    ``NEVER_LEAST / total`` are left out before grouping: one sample in exp(NEVER_LEAST) would have
    taken such a pair, and is 0 instead.
    """
    values = gamma_quantiles()
    plain, logs = F.lit(np.array(values)), F.lit(np.log(values))
    drawn = terms.select(*keys, "term", F.ln("weight").alias("log_weight"),
                         (F.lit(log(NEVER_LEAST)) - F.ln("total")).alias("most"),
                         F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("sample"))
    # Of the 64 bits, 10 give r, 22 give b and 32 give c.
    bits = F.xxhash64("term", "sample")
    r = F.get(plain, bits.bitwiseAND(F.lit(QUANTILES - 1)).cast("int"))
    b = F.shiftright(bits, 10).bitwiseAND(F.lit(0x3FFFFF)) * F.lit(2.0 ** -22)
    t = F.floor(F.col("log_weight") / r + b)
    rank = log_gamma_value(F.shiftrightunsigned(bits, 32), logs) - r * (t - b + 1)
    # Ranks lie between -128 and 128. With the rank in the upper bits, one long carries
    # the minimum and the pair that attains it.
    place = F.shiftleft(((rank + 128.0) * float(1 << 31)).cast("long"), 24)
    pair = place.bitwiseOR(bits.bitwiseXOR(t).bitwiseAND(F.lit(0xFFFFFF)))
    # A rank is at least log(c) - r - log(weight), which is cheap and rules out most pairs.
    low_logs = F.lit(np.array(LOWEST * [-99.0] + np.log(values).tolist()[LOWEST:]))
    bound = F.get(low_logs, F.shiftrightunsigned(bits, 54).cast("int")) - r - F.col("log_weight")
    least = (drawn.where(bound <= F.col("most")).where(rank <= F.col("most"))
             .groupBy(*keys, "sample").agg(F.min(pair).alias("pair")))
    found = least.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("sample", "pair"))).alias("found"))
    every = F.transform(F.sequence(F.lit(0), F.lit(samples - 1)),
                        lambda k: F.coalesce(F.try_element_at("found", k), F.lit(0).cast("long")))
    return found.select(*keys, every.alias("samples"))


def fingerprints(texts: DataFrame, keys: tuple[str, ...] = ("doc_id",), text_column: str = "text",
                 samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``fingerprint``, six hexadecimal digits for each sample.

    Words are runs of characters other than white space. A text without words, null
    included, has the fingerprint of one empty word. Rows with the same keys count as one
    text. Equal texts have equal fingerprints. Deal large tables out by a key beforehand
    (``repartition``): texts are then exchanged once, and their many terms never.
    """
    # Without white space around it, a text splits into its words alone; an empty one into one empty word.
    words = F.split(F.btrim(F.coalesce(text_column, F.lit("")), F.lit(" \t\n\x0b\f\r")), BETWEEN)
    # The total is counted before words are dealt out to rows: later, each row would carry the whole text.
    terms = (texts.select(*keys, words.alias("words"), F.size(words).alias("total"))
             .select(*keys, "total", F.explode("words").alias("word"))
             .groupBy(*keys, F.xxhash64("word").alias("term"))
             .agg(F.count("*").cast("double").alias("weight"), F.max("total").alias("total")))
    digits = F.transform("samples", lambda s: F.lpad(F.lower(F.hex(s.bitwiseAND(F.lit(0xFFFFFF)))), 6, "0"))
    return weighted_samples(terms, list(keys), samples).select(*keys, F.array_join(digits, "").alias("fingerprint"))


def likeness(left: Column, right: Column, samples: int = SAMPLES) -> Column:
    """The share of equal samples of two fingerprints, an estimate of the similarity."""
    equal = [(F.substring(left, 6 * k + 1, 6) == F.substring(right, 6 * k + 1, 6)).cast("int") for k in range(samples)]
    total = equal[0]
    for one in equal[1:]:
        total = total + one
    return total / F.lit(float(samples))
