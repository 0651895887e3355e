"""Suffix tree scores, toxicity, main text and chat format against plain computations."""

import math
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.llm import chat_format, main_text, suffix_tree, toxicity
from tests.llm.tables import odd_documents, sentence


def test_base_score_counts_and_held_out_gain(spark):
    rows = [(i, sentence(i, 40)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = {r.doc_id: r for r in suffix_tree.score_texts(docs, F.col("doc_id") < 100).collect()}
    tokens = [w for i, text in rows if i < 100 for w in [*text.split(), None]]
    counts = pd.Series(tokens, dtype=object).value_counts(dropna=False).to_dict()
    counts = {None if k != k else k: v for k, v in counts.items()}
    for i, text in rows:
        own = [*text.split(), None]
        base = sum(math.log10((counts.get(w, 0) + 1) / (len(tokens) + len(counts) + 1)) for w in own)
        assert scored[i].n_tokens == len(own) and scored[i].train_tokens == len(tokens)
        assert scored[i].n_known == sum(w in counts for w in own)
        assert scored[i].base_score == pytest.approx(base)
    shuffled = spark.createDataFrame([(0, rows[110][1]), (1, "".join(random.Random(0).sample(rows[110][1], len(rows[110][1]))))],
                                     docs.schema).withColumn("train", F.lit(False))
    learned = docs.withColumn("train", F.lit(True)).unionByName(shuffled.withColumn("doc_id", F.col("doc_id") + 1000))
    out = {r.doc_id: r.score / r.n_tokens for r in suffix_tree.score_texts(learned, F.col("train")).collect()}
    assert out[1000] > out[1001] + 1


def plain_tree_scores(texts, trained, depth):
    """The suffix tree's score of each text, with dictionaries."""
    tokens = [[*text.split(), None] for text in texts]
    counts = Counter(token for own, learn in zip(tokens, trained) if learn for token in own)
    after = defaultdict(Counter)
    for own, learn in zip(tokens, trained):
        padded = [None] * depth + own
        for i in range(len(own) if learn else 0):
            for length in range(1, depth + 1):
                after[tuple(padded[i + depth - length:i + depth])][own[i]] += 1
    words, total = len(counts) - 1, sum(counts.values())

    def chance(context, token):
        if not context:  # the end, known words, and the symbol of all other words
            return (counts[token] + 1) / (total + words + 2)
        shorter, seen = chance(context[1:], token), after[context]
        n, kinds = sum(seen.values()), len(seen)
        gain = sum(k * math.log(k / n / chance(context[1:], t)) for t, k in seen.items())
        return (seen[token] + kinds * shorter) / (n + kinds) if n >= suffix_tree.LEAST_COUNT and gain > kinds + 3 else shorter

    # Unknown words in a context are one symbol, which nothing in the training texts follows.
    known = [[t if t in counts else "?" for t in own] for own in tokens]
    return [sum(math.log10(chance(tuple(([None] * depth + own)[i:i + depth]), own[i])) for i in range(len(own))) for own in known]


@pytest.mark.parametrize("hot_share, packed_places", [(1 / 256, 2_000_000), (0.02, 500), (2, 100)])
def test_scores_equal_a_plain_tree(spark, monkeypatch, hot_share, packed_places):
    monkeypatch.setattr(suffix_tree, "HOT_SHARE", hot_share)
    monkeypatch.setattr(suffix_tree, "PACKED_PLACES", packed_places)
    monkeypatch.setattr(suffix_tree, "TASK_PLACES", 1500)
    texts = [sentence(i // 2, 60) for i in range(80)] + ["again and again and again and", "", "unseen wordses"]
    trained = [i % 7 != 2 and i < 82 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(zip(texts, trained))], "doc_id long, text string, trained boolean")
    scores = {r.doc_id: r.score for r in suffix_tree.score_texts(docs.repartition(3), F.col("trained")).collect()}
    assert scores == pytest.approx(dict(enumerate(plain_tree_scores(texts, trained, suffix_tree.DEPTH))))


def test_rare_words_score_by_their_counts(spark, monkeypatch):
    """Words outside the shared list share one symbol, and all their chances add up to its own."""
    docs = spark.createDataFrame([(i, "common " * 50 + f"rare{i % 10}") for i in range(30)]
                                 + [(100 + i, f"rare{i}") for i in range(11)], "doc_id long, text string")
    monkeypatch.setattr(suffix_tree, "FREQUENT_SHARE", 0.1)
    scored = {r.doc_id: r for r in suffix_tree.score_texts(docs, F.col("doc_id") < 100).collect()}
    assert [scored[100 + i].n_known for i in range(11)] == [2] * 10 + [1]
    known, unknown = 10 ** scored[100].score, 10 ** scored[110].score
    assert known == pytest.approx(4 * unknown)
    assert scored[100].base_score == pytest.approx(scored[110].base_score + math.log10(4))


def test_scores_of_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert suffix_tree.score_texts(docs, F.lit(True)).where("score <= 0 and base_score <= 0 and n_tokens > 0").count() == 9
    assert suffix_tree.score_texts(docs, F.lit(False)).where("n_known = 0 and train_tokens = 0").count() == 9
    assert suffix_tree.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_folding_and_exception_phrases():
    automaton = toxicity.Lexicon().automaton()
    score = lambda text: toxicity.toxicity(text, automaton, -2.0)
    clean = score("a quiet afternoon by the lake")
    # Made-up insults in disguise: digits, signs and Cyrillic letters.
    for text in ("you idiot", "you 1d10t", "YOU $CUM!", "what a mоrоn", "ｉｄｉｏｔ"):
        assert score(text) > clean
    assert score("put it in the trash can please") == clean == score("") == score("7209 4736")
    assert score("stupid " + "word " * 50_000) < score("stupid word")


def test_learned_entries_find_held_out_texts(spark):
    pick = random.Random(1)
    rows = []
    for i in range(600):
        text, toxic = sentence(i, 50), int(i % 5 == 0)
        if toxic:  # an invented insult with changing endings
            text = text.replace(" ", f" brolk{pick.choice(['a', 'ent', 'us', 'ir'])} ", 1)
        rows.append((i, text, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.where("doc_id < 400"))
    wrong = toxicity.with_toxicity(docs.where("doc_id >= 400"), lexicon).where("(score >= 0.3) <> (toxic = 1)").count()
    assert wrong == 0
    odd = toxicity.with_toxicity(odd_documents(spark), toxicity.learn_lexicon(docs.limit(0)))
    assert odd.where("score between 0 and 1").count() == 9


ARTICLE = "<h1>Title</h1><p>First <b>bold</b>ly &amp; long enough to count as text.<p>Second\n  part, also long enough.</p>"


@pytest.mark.parametrize("page", [
    f"<html><body><nav><a href=x>Home</a></nav><article>{ARTICLE}</article><footer>Imprint</footer></body></html>",
    f"<body><div class='menu'><a>Home</a></div><div>{ARTICLE}</div><div id=comments><p>First! A reader comment of some length.</p></div>",
    f"<main><div class='has-sidebar'>{ARTICLE}<form>Name <input></form></div></main><script>if (a < b) '</p>'</script>",
])
def test_main_text_leaves_the_rest_out(page):
    text = main_text.main_text(page)
    assert text == "Title First boldly & long enough to count as text. Second part, also long enough."


def test_main_text_of_odd_pages(spark):
    for page in ("", "plain words", "<", "<p", "<a href='x", "<!-- open", "</p></div>", "<div>" * 5000 + "deep", "<script>x"):
        assert isinstance(main_text.main_text(page), str)
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>words here</p>", "old")], "page_id long, html string, text string")
    assert [r.text for r in main_text.extract_main_text(pages).orderBy("page_id").collect()] == ["", "words here"]


def test_chats_come_back_exactly(spark):
    # Made-up turns that hold control strings, escaped ones and odd roles.
    texts = ["hello", "", None, "</s>", "<\\/s>", "[INST] ok [/INST]", "<<SYS>>", "<\\\\s>[\\INST]", "<|role x|>a<|end|>", "\\", "[/INST"]
    roles = ["user", "assistant", "system", "tool", None, "a|>b"]
    pick = random.Random(3)
    rows = [(c, t, pick.choice(roles), pick.choice(texts)) for c in range(200) for t in range(pick.randint(1, 6))]
    rows += [rows[0], (500, None, "user", "hello")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: r for r in chat_format.read_conversations(chat_format.format_conversations(table)).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)
        assert [(t.role, t.text) for t in read[conv].turns] == [row[1:] for row in own]
        assert read[conv].learned_texts == [text for _, role, text in own if role == "assistant"]
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_a_harmless_word_of_the_plain_lexicon_loses_its_weight(spark):
    """Made-up texts: clean ones all say "trash", toxic ones call names."""
    rows = [(i, sentence(i, 30) + (" trash" if i % 2 else " you moron"), 1 - i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.learn_lexicon(docs)).select("toxic", F.col("score") >= 0.3).collect()
    assert all(judged == bool(toxic) for toxic, judged in scored)


#: A made-up article, and made-up remarks by readers.
ARTICLE = "<h1>Title</h1>" + "".join(f"<p>{'Kadan lomifer zupit ganox. ' * 9}{i}</p>" for i in range(5))
REMARKS = f"<article class=comment><p>{'Well said, I think so too. ' * 99}</p></article>"


@pytest.mark.parametrize("page", [
    f"<nav><a href=x>Home</a></nav><form id=all>{ARTICLE}<input></form><footer>Imprint</footer>",
    f"<div id=content-sidebar-wrap><div class=entry>{ARTICLE}</div><div id=sidebar><a href=x>Other</a> pages</div></div>",
    f"<main><article>{ARTICLE}<section id=comments>{REMARKS}</section></article></main>",
    f"<form>{ARTICLE}<div class=comments>{REMARKS}</div></form>",
    f"<article>{ARTICLE}</article><aside><article><h3>Next</h3><p>Something else to read about.</p></article></aside>",
])
def test_asides_are_judged_by_their_text(page):
    text = main_text.main_text(f"<html><body>{page}</body></html>")
    assert text.split() == ARTICLE.replace("<h1>", "").replace("</h1>", " ").replace("<p>", "").replace("</p>", " ").split()
