import hashlib

import corpus_pipeline
from cairn.llm import bpe, jobs

# Made-up documents: clean prose, its copy, a leaked benchmark passage, personal data, and odd rows.
WORDS = "river stone light winter garden morning letter silver window paper music forest bridge summer evening".split()


def prose(seed, n=120):
    picked = [WORDS[int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), 16) % len(WORDS)] for i in range(n)]
    return " ".join(w.capitalize() + "," if i % 12 == 0 else w + "." * (i % 12 == 11) for i, w in enumerate(picked))


def test_documents_pass_all_stages(spark, tmp_path):
    item = prose("item", 40)
    texts = {i: prose(i) for i in range(40)}
    texts |= {40: texts[3], 41: prose(41) + " " + item, 42: prose(42) + " Mrs. Anna Smith, a.b@c.example.org, ٠١٢ ٣٤٥ ٦٧٨٩", 43: None, 44: ""}
    junk = {100 + i: "$$ click >> buy 777 !!! ### " * (3 + i) for i in range(30)}
    rows = [(i, t, "en", "src0", len(t or "")) for i, t in (texts | junk).items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in texts | junk if i < 43 or i > 99], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(40)) - {3} <= set(got) and len({3, 40} & set(got)) == 1
    assert 41 not in got and not set(junk) & set(got)
    assert all(r.n_tokens == len(r.token_ids) for r in got.values())
    assert bpe.decoded(jobs.tokenizer_file(), got[5].token_ids) == texts[5]
    person = bpe.decoded(jobs.tokenizer_file(), got[42].token_ids)
    assert person.startswith(prose(42)) and "Smith" not in person and "a.b@c" not in person and "٠١٢ ٣٤٥ ٦٧٨٩" not in person
