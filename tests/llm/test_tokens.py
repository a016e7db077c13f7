import os
import random

import pytest

from cairn.llm.bpe import TrieEncoder, decode_tokens, encode_texts
from cairn.llm.token_counts import TokenCounter, count_tokens
from cairn.llm.tokenizer_files import load_spec, load_tokenizer

TEXTS = [
    "", " ", "a  b", "it's <|endoftext|> ok<|endoftext|>", "x" * 3000, "日本語 テキスト　全角", "a\x1c!\x1fb !\x1c\x1d ?",
    "tabs\t\tand\n\n\nlines \n x", "😀 👩‍👩‍👧 é", "   lead", "trail   ", "don't'll 'rexx", "\u0085  x y", "ab" * 500, "<|endoftext",
    "Thüring. é,è;ñ!! ###&&& 12.5%", "word|word :word: (word)",
]
SCHEMA = "doc_id bigint, text string, token_ids string, `a.b` int"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equal_to_the_library(path):
    rng = random.Random(6)
    texts = TEXTS + ["".join(rng.choice("the anoüéß日 .,'!?\n\t 12<|>") for _ in range(rng.randint(1, 90))) for _ in range(1500)]
    library, trie, counter = load_tokenizer(path), TrieEncoder(path), TokenCounter(path)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert trie.encode(texts) == expected and counter.counts(texts) == list(map(len, expected))
    assert [trie.decode(i) for i in expected] == [library.decode(i, skip_special_tokens=False) for i in expected]


def test_encoder_keeps_no_copy_of_its_file(path):
    encoder = TrieEncoder(path)
    assert encoder.encode(["one word"]) == [load_tokenizer(path).encode("one word", add_special_tokens=False).ids]
    assert load_spec.cache_info().currsize == 0


def test_pairs_of_tokens_are_judged_without_merging_them(path, monkeypatch):
    encoder, merged, rng = TrieEncoder(path), TrieEncoder._merged, random.Random(5)
    tokens = rng.sample(sorted({*encoder.vocab.values()} - {*encoder.added.values()}), 300)
    whole = []
    monkeypatch.setattr(encoder, "_merged", lambda symbols: whole.append("".join(symbols)) or merged(encoder, symbols))
    for left, right in zip(tokens, tokens[1:]):
        both = [encoder.tokens[left], encoder.tokens[right]]
        assert encoder._adjacent(left, right) == (merged(encoder, list("".join(both))) == both)
    assert set(whole) <= {encoder.tokens[t] for t in tokens}


def test_tables(spark, path):
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)] + [(None, None, None, None), (1, " ", "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    encoded = encode_texts(table, path)
    assert encoded.columns == ["doc_id", "a.b", "token_ids"]
    back = decode_tokens(encoded, path).collect()
    assert sorted((str(r.doc_id), r.text) for r in back) == sorted((str(r[0]), r[1] or "") for r in rows)
    sizes = sorted((str(r.doc_id), len(r.token_ids)) for r in back)
    cut = load_tokenizer(path).encode("é", add_special_tokens=False).ids + load_tokenizer(path).encode("😀\U0001f9ff", add_special_tokens=False).ids[:-1]
    lists = spark.createDataFrame([(None,), ([],), (cut,), ([cut[0]],)], "token_ids array<int>").coalesce(1)
    assert [r.text for r in decode_tokens(lists, path).collect()] == [
        None, "", *(load_tokenizer(path).decode(i, skip_special_tokens=False) for i in (cut, cut[:1]))]
    counts = count_tokens(table, path, over=5).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in counts) == sizes
    assert all(r.over_limit == (r.n_tokens > 5) for r in counts)
    assert count_tokens(table.limit(0), path).count() == 0 == encode_texts(table.limit(0), path).count()
