import random

import numpy as np

from cairn.llm import near_dedup as nd

SCHEMA = "doc_id bigint, text string, _set string"


def brute_force(rows, size, percent=80):
    sets = {}
    for i, text, _ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def made_up_documents(rng):
    rows = []
    for family in range(12):
        base = [str(rng.randint(0, 5000)) for _ in range(rng.choice([3, 8, 40, 120, 400]))]
        for _ in range(rng.randint(1, 14)):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                text[rng.randrange(len(text))] = str(rng.random())
            rows.append(" ".join(text) if rng.random() < 0.8 else "\t".join(text).upper())
            if rng.random() < 0.4:
                base = text  # copies of copies drift away from the first
    rng.shuffle(rows)
    return [(i * 2 + 1, t, "x") for i, t in enumerate(rows)] + [(900, "", None), (902, None, None), (904, " \n", "y")]


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 4)
    for seed, size in ((1, 4), (2, 5)):
        rows = made_up_documents(random.Random(seed))
        table = spark.createDataFrame(rows, SCHEMA).repartition(5)
        got = {r.doc_id: tuple(r)[1:] for r in nd.near_duplicates(spark, table, size).collect()}
        assert got == brute_force(rows, size)


def test_drifting_chain_is_one_component(spark):
    words = [str(i) for i in range(400)]
    rows = []
    for i in range(30):
        rows.append((i, " ".join(words), None))
        words[i * 13] = "new"
    got = nd.near_duplicates(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_repeated_rows_null_ids_and_none(spark):
    rows = [(4, "a b c d e f", None)] * 2 + [(None, "A b c d e f", None), (9, "q", None)]
    got = nd.near_duplicates(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in got) == [
        ("4", 2, "None", False), ("4", 2, "None", False), ("9", 1, "9", True), ("None", 2, "None", True)]
    assert nd.near_duplicates(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_without_ids_are_documents_of_their_own(spark):
    texts = [" ".join(f"{n}-{i}" for i in range(60)) for n in range(4)]
    rows = [(None, t, "x") for t in texts] + [(3, texts[2] + " end", "x"), (None, texts[0], "x")]
    left = nd.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "_set"]
    assert sorted((r.doc_id, r.text) for r in left.collect()) == sorted((None, t) for t in texts)


def test_signature_rows_agree_as_often_as_the_sets():
    rng = np.random.default_rng(5)
    for n in (10, 100, 2000):
        agree = []
        for _ in range(60):
            s = np.unique(nd.mixed(rng.integers(0, 1 << 62, n + n // 4).astype(np.uint64)))
            a, b = np.sort(rng.permutation(s)[:n]), s
            shared = len(np.intersect1d(a, b)) / len(b)
            agree.append((nd.signature(a) == nd.signature(b)).mean() - shared)
        assert abs(np.mean(agree)) < 0.03
