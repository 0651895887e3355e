"""Merkle manifest, sequence packing and spelling variants against plain computations. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm import merkle_manifest, packing, spelling
from tests.llm.tables import odd_documents, sentence

COLUMNS = ("doc_id", "lang", "text")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("sizes", [[1], [8, 1], [9, 64, 65, 1, 3, 2, 2, 2, 2], [600, 70]])
def test_manifest_root_and_proofs(spark, scratch, sizes):
    langs = [None, *"abcdefghij"][:len(sizes)]
    rows = [(1000 * g + i, lang, f"text {i}") for g, (lang, n) in enumerate(zip(langs, sizes)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    merkle_manifest.write_manifest(docs, f"{scratch}/m", COLUMNS)
    root = top([top([leaf(*row) for row in rows if row[1] == lang]) for lang in langs])
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 5 == 2, "other").otherwise(F.col("text"))).where("doc_id % 1000 != 4")
    for row in merkle_manifest.check_rows(changed, f"{scratch}/m", COLUMNS).collect():
        assert row.root == root and row.digest == leaf(*next(r for r in rows if r[0] == row.id))
        assert row.verified == (row.id % 5 != 2 and row.id % 1000 != 4)
        node = row.digest
        for step in row.proof:
            node = sha(*step.siblings[:step.place], node, *step.siblings[step.place:])
        assert node == root
    levels = {name for name in os.listdir(f"{scratch}/m/groups") if name.startswith("level=")}
    assert len(levels) == 1 + (max(sizes) > 1) + (max(sizes) > 64)


def test_manifest_of_odd_rows_and_empty_tables(spark, scratch):
    docs = odd_documents(spark)
    merkle_manifest.write_manifest(docs, f"{scratch}/odd", COLUMNS)
    checked = merkle_manifest.proofs(spark, f"{scratch}/odd").withColumn("top", merkle_manifest.folded(F.col("digest"), F.col("proof")))
    assert checked.where("top = root").count() == docs.count()
    merkle_manifest.write_manifest(docs.limit(0), f"{scratch}/none", COLUMNS)
    assert merkle_manifest.check_rows(docs, f"{scratch}/none", COLUMNS).count() == 0


def fewest(lengths, capacity):
    """The fewest bins, by trying every place for every piece."""
    best = [len(lengths)]

    def place(left, rooms):
        if len(rooms) >= best[0]:
            return
        if not left:
            best[0] = len(rooms)
            return
        for room in {room for room in rooms if room >= left[0]}:
            rest = list(rooms)
            rest.remove(room)
            place(left[1:], [*rest, room - left[0]])
        place(left[1:], [*rooms, capacity - left[0]])

    place(sorted(lengths, reverse=True), [])
    return best[0]


def test_packings_hold_all_pieces_in_as_few_sequences_as_can_be():
    pick = random.Random(5)
    for _ in range(60):
        lengths = [pick.randint(1, 20) for _ in range(pick.randint(0, 9))]
        packed = packing.pack_lengths(Counter(lengths), 20)
        assert sum((Counter(filling * times) for filling, times in packed), Counter()) == Counter(lengths)
        assert all(sum(filling) <= 20 for filling, _ in packed)
        assert sum(times for _, times in packed) == fewest(lengths, 20)


def test_packed_sequences_give_back_all_tokens(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, sentence(i, 7 * i % 90)) for i in range(60)] + [(100, "ends <|endoftext|> here"), (101, "Ünï 日本 \n\n  x" * 50), (102, None), (103, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("offset", F.lit("mine"))
    pieces = packing.token_pieces(docs, file, 2, capacity=64)
    packed = packing.pack(pieces, capacity=64).collect()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packing.pack(pieces, capacity=64)).collect()}
    assert sum(map(len, sequences.values())) == sum(r.length for r in packed) and max(map(len, sequences.values())) <= 64
    tokenizer = Tokenizer.from_file(file)
    for doc_id, text in rows:
        own = sorted((r.piece, r.start, r.length, r.sequence_id, r.offset) for r in packed if r.doc_id == doc_id)
        ids = [int(t) for _, _, length, sequence, offset in own for t in sequences[sequence][offset:offset + length]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [length for _, _, length, _, _ in own[1:]] == [64] * (len(own) - 1)
    assert packing.pack(pieces.limit(0)).count() == 0


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def test_variants_are_all_words_with_one_error(spark, monkeypatch):
    pick = random.Random(1)
    words = {"".join(pick.choice("abé") for _ in range(pick.randint(5, 9))): pick.choice((2, 5, 60, 700)) for _ in range(900)}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 20)
    monkeypatch.setattr(spelling, "INDEX_WORDS", 100)
    got = {r.word: r for r in spelling.group_variants(table).collect()}
    assert got.keys() == words.keys()
    long = [word for word in words if len(word) >= 6]
    for word, n in words.items():
        close = [other for other in long if near(word, other)] if len(word) >= 6 else []
        form = min(close, key=lambda other: (-words[other], other), default=None)
        form = form if form and words[form] >= 10 * n else None
        assert (got[word].n_near, got[word].form, got[word].form_n) == (len(close), form, words.get(form))
        assert got[word].root == (got[form].root if form else word)


def test_words_with_a_common_beginning_are_searched_in_parts(spark, monkeypatch):
    class FewWords(spelling.Words):
        def __init__(self, words, backwards):
            assert len(words) <= 150
            super().__init__(words, backwards)

    monkeypatch.setattr(spelling, "Words", FewWords)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 20)
    monkeypatch.setattr(spelling, "INDEX_WORDS", 100)
    pick = random.Random(2)
    words = sorted({"und" + "".join(pick.choice("abcde") for _ in range(pick.choice((4, 4, 5)))) for _ in range(500)})
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "50")
    try:
        found = spelling.near_counts(spark.createDataFrame([(word, 2) for word in words], "word string, n long")).collect()
    finally:
        spark.conf.set(setting, before)
    close = {word: [other for other in words if near(word, other)] for word in words}
    assert {r.word: (r.n_near, r.best.form) for r in found} == {word: (len(some), some[0]) for word, some in close.items() if some}


def test_words_of_odd_rows_and_empty_tables(spark):
    counts = {r.word: r.n for r in spelling.word_counts(odd_documents(spark)).collect()}
    assert counts == {"Ünïcode": 1}
    texts = spark.createDataFrame([("Größere GRÖßERE größere ÀÉÎÕÜßÿ x1abcdefgh2",), (None,)], "text string")
    assert {r.word: r.n for r in spelling.word_counts(texts).collect()} == {"größere": 2, "grÖßere": 1, "ÀÉÎÕÜßÿ": 1, "abcdefgh": 1}
    assert spelling.group_variants(spelling.word_counts(texts.limit(0))).count() == 0
