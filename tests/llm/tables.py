"""Small tables that the tests of the text operators build. All texts are made up."""

import random

WORDS = [a + b for a in "ka lo mi ne ru so ta vi zu pe".split() for b in "dan fer gol hin jam kel lup mar nox pit".split()]
#: Rows that any operator must take: null and empty texts, white space only, repeated rows,
#: other scripts, and a very long text.
ODD_TEXTS = [None, "", " \n\t ", "kadan", "kadan", "Ünïcode ßtraße 日本語 текст", "mifer " * 30_000, "\x00   <p>& \\ ' \""]


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def odd_documents(spark):
    """Documents with odd texts, null sources and columns named like the operators' own."""
    rows = [(i, text, None if i % 2 else "web", "en", 1, "mine") for i, text in enumerate(ODD_TEXTS)]
    rows.append(rows[3])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size long, score string")
