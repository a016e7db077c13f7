import random

from cairn.llm import decontamination as dc

ITEMS = "item_id bigint, text string"
DOCS = "doc_id bigint, text string, _id string"


def words(rng, n):
    return [f"{rng.choice('abcdefgh')}{rng.randint(0, 400)}" for _ in range(n)]


def brute_force(docs, items, window=13, likeness=0.8):
    found = set()
    for d, text, _ in docs:
        w = (text or "").lower().replace(".", " ").replace("#", " ").split()
        for i, item in items:
            v = (item or "").lower().split()
            n = min(window, len(v))
            for a in range(len(w) - n + 1) if n else ():
                for b in range(len(v) - n + 1):
                    if sum(x == y for x, y in zip(w[a:a + n], v[b:b + n])) >= n * likeness:
                        found.add((d, i))
    return found


def test_finds_passages_with_replaced_words(spark, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_WORDS", 100)
    rng = random.Random(8)
    items = [(i, " ".join(words(rng, rng.randint(16, 40)))) for i in range(12)]
    docs = []
    for d in range(90):
        text = words(rng, rng.randint(0, 80))
        if d % 3 == 0:
            passage = items[d % 12][1].split()
            first = rng.randint(0, len(passage) - 13)
            passage = passage[first:first + rng.randint(13, 40)]
            for at in range(rng.randint(0, 5), len(passage), rng.randint(6, 9)):
                passage[at] = "new"
            passage[0] = passage[0].upper() + "###."
            at = rng.randint(0, len(text))
            text[at:at] = passage
        docs.append((d, " ".join(text), "x"))
    docs += [(200, None, None), (None, items[1][1], None), (201, "", "")]
    items += [(50, None), (51, "only few words"), (None, " ".join(words(rng, 20)))]
    got = dc.benchmark_overlaps(spark, spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    expected = brute_force(docs, items)
    assert len(expected) > 25 and {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)
    kept = dc.drop_contaminated(spark, spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert kept.columns == ["doc_id", "text", "_id"]
    assert {r.doc_id for r in kept.collect()} == {d for d, _, _ in docs} - {d for d, _ in expected}


def test_clean_texts_without_ids_stay(spark):
    rng = random.Random(2)
    item, clean = " ".join(words(rng, 20)), " ".join(words(rng, 30))
    docs = spark.createDataFrame([(None, item, "x"), (None, clean, "x"), (None, None, "x")], DOCS)
    left = dc.drop_contaminated(spark, docs, spark.createDataFrame([(1, item)], ITEMS))
    assert {r.text for r in left.collect()} == {clean, None}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert dc.benchmark_overlaps(spark, docs, items).count() == 0
    assert dc.drop_contaminated(spark, spark.createDataFrame([(1, "a", "b")], DOCS), items).count() == 1


def test_finds_short_items_of_every_length(spark):
    rng = random.Random(4)
    items = [(n, " ".join(words(rng, n))) for n in range(1, 16)]
    docs = []
    for n, item in items:
        for replaced in range(4):
            for _ in range(4):
                passage = item.split()
                for at in rng.sample(range(n), min(replaced, n)):
                    passage[at] = "new"
                docs.append((len(docs), " ".join(words(rng, rng.randint(0, 9)) + passage + words(rng, rng.randint(0, 9))), None))
    got = dc.benchmark_overlaps(spark, spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    expected = brute_force(docs, items)
    assert len(expected) > 120 and {(r.doc_id, r.item_id) for r in got} == expected
