import random

import pytest

from cairn.llm import substring_dedup as dedup

SCHEMA = "doc_id bigint, text string"


def brute_force(rows, window):
    first, out = {}, {}
    docs = sorted({(-1 if i is None else i, t) for i, t in rows})
    for i, text in docs:
        words = (text or "").encode().split()
        for s in range(len(words) - window + 1):
            first.setdefault(tuple(words[s:s + window]), (i, s))
    for i, text in docs:
        words = (text or "").encode().split()
        gone = {p for s in range(len(words) - window + 1)
                if first[tuple(words[s:s + window])] < (i, s) for p in range(s, s + window)}
        out[i] = (b" ".join(w for p, w in enumerate(words) if p not in gone).decode(), len(words), len(gone))
    return out


def made_up_documents(rng, n):
    shared = [" ".join(rng.choice("abcdefgh") * 2 for _ in range(rng.randint(6, 60))) for _ in range(6)]
    docs = []
    for i in range(n):
        parts = [rng.choice(shared) if rng.random() < 0.4 else
                 " ".join(str(rng.randint(0, 300)) for _ in range(rng.randint(0, 40)))
                 for _ in range(rng.randint(0, 6))]
        docs.append((i * 3, "\n".join(parts)))
    return docs


@pytest.mark.parametrize("window, block", [(5, 8 << 20), (20, 8 << 20), (20, 900), (7, 300)])
def test_matches_brute_force(spark, monkeypatch, window, block):
    monkeypatch.setattr(dedup, "BLOCK_BYTES", block)
    rng = random.Random(window + block)
    rows = made_up_documents(rng, 120)
    rows += [(1000, None), (1001, ""), (1002, "aa " * 200), (None, rows[5][1]), (1004, rows[7][1])]
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {-1 if r[0] is None else r[0]: tuple(r[1:]) for r in
           dedup.remove_repeated_passages(documents, window).collect()}
    assert got == brute_force(rows, window)


def test_repeated_rows_are_one_document(spark):
    text = " ".join(map(str, range(40)))
    documents = spark.createDataFrame([(1, text, 7), (1, text, 7), (2, text, None)],
                                      "doc_id bigint, text string, _start int").repartition(1)
    got = sorted((r.doc_id, r.n_removed) for r in dedup.remove_repeated_passages(documents).collect())
    assert got == [(1, 0), (1, 0), (2, 40)]


def test_copies_in_other_blocks_and_texts_without_ids(spark, monkeypatch):
    monkeypatch.setattr(dedup, "BLOCK_BYTES", 600)
    rng = random.Random(3)
    rows = made_up_documents(rng, 60)
    repeated = [*rows, *rows, *rows[::2]]
    for seed in range(3):
        random.Random(seed).shuffle(repeated)
        got = dedup.remove_repeated_passages(spark.createDataFrame(repeated, SCHEMA).repartition(7), 6).collect()
        expected = brute_force(rows, 6)
        assert len(got) == len(repeated) and {tuple(r) for r in got} == {(i, *found) for i, found in expected.items()}
    texts = [" ".join(f"{n}-{i}" for i in range(80)) for n in range(3)]
    nameless = spark.createDataFrame([(None, t) for t in texts] + [(5, texts[1])], SCHEMA)
    assert sorted((str(r.doc_id), r.n_removed) for r in dedup.remove_repeated_passages(nameless).collect()) == [
        ("5", 80), ("None", 0), ("None", 0), ("None", 0)]


def test_hot_anchor_spans_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        line = " ".join(f"w{i}" for i in range(25))
        rows = [(i, f"a{i} {line} b{i}") for i in range(40)]
        got = dedup.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(10)).collect()
        assert {r.doc_id: r.n_removed for r in got} == {0: 0} | {i: 25 for i in range(1, 40)}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_unique_texts_around_a_common_phrase_stay(spark):
    rng = random.Random(8)
    word = lambda: f"{rng.getrandbits(40):x}"
    # Of many phrases, the one that is the anchor of nearly every window around it.
    phrases = [[word() for _ in range(dedup.ANCHOR_WORDS)] for _ in range(5000)]
    phrase = min(phrases, key=lambda p: dedup.gram_hashes(dedup.word_hashes([w.encode() for w in p]), len(p))[0])
    rows = [(i, " ".join([*(word() for _ in range(16)), *phrase, *(word() for _ in range(16))])) for i in range(20_000)]
    got = dedup.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert got.filter("n_removed > 0").count() == 0


def test_empty_table(spark):
    assert dedup.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
