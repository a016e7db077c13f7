"""Documents that contain benchmark passages, found by spaced-seed hashing.

A seed hashes the words that a fixed mask selects and ignores those between, so it still
matches where an ignored word was replaced. Seeds of documents and benchmark are joined;
around each hit the aligned words are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.columns import let
from cairn.llm.tables import document_key, kept, shown_id
from cairn.session import scratch_path

#: Offsets of the selected words. Whichever two of 13 words are replaced, one mask fits.
MASKS = ((0, 1, 2, 5, 6), (0, 1, 3, 7, 8))
#: Items of up to this many words have a mask for their own length.
SHORT_ITEM = 10
#: Benchmark words in one broadcast block.
BLOCK_WORDS = 500_000


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; a null text has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(words, "")


def _short_mask(words: int, likeness: float) -> tuple[int, ...]:
    """Offsets for items of ``words`` words, of which a share of ``likeness`` must agree.

    If n words may differ, every (n + 1)-th word is selected: of the n + 1 places where the mask
    can begin, one meets none of them.
    """
    step = words - math.ceil(words * likeness - 1e-9) + 1
    return tuple(range(0, words // step * step, step))


def _seeds(hashes: Column, short: dict[int, tuple[int, ...]], own_length: bool) -> Column:
    """Seeds at every position as array<struct<seed, place>>. With ``own_length`` the masks of
    ``short`` items apply only to texts of exactly their length."""
    found = [_mask_seeds(hashes, number, mask) for number, mask in enumerate(MASKS)]
    for words, mask in short.items():
        seeds = _mask_seeds(hashes, -words, mask)
        found.append(F.when(F.size(hashes) == words, seeds).otherwise(F.slice(seeds, 1, 0)) if own_length else seeds)
    return F.concat(*found)


def _mask_seeds(hashes: Column, number: int, mask: tuple[int, ...]) -> Column:
    last = F.size(hashes) - 1 - mask[-1]
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(
        F.xxhash64(F.lit(number), *[F.get(hashes, i + o) for o in mask]).alias("seed"), i.alias("place")))


def _word_hashes(text: Column) -> Column:
    return F.transform(normal_words(text), lambda w: F.xxhash64(w))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda s, x: s + x)


def _most(same: Column, window: Column) -> Column:
    """The largest total of ``window`` values in a row; null if there are fewer values."""
    places = F.when(F.size(same) >= window, F.sequence(F.lit(1), F.size(same) - window + 1))
    return F.array_max(F.transform(places, lambda i: _total(F.slice(same, i, window))))


def _overlaps(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, window: int = 13,
              likeness: float = 0.8, id_column: str = "doc_id", text_column: str = "text",
              item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Rows _id, _item, document_word, item_word and n_shared, with keys instead of ids."""
    items = benchmark.select(document_key(item_column, item_text_column).alias("_item"),
                             _word_hashes(F.col(item_text_column)).alias("_item_words"))
    texts = documents.select(document_key(id_column, text_column).alias("_id"), F.col(text_column).alias("_text"))
    hashed = lambda rows: rows.select("_id", _word_hashes(F.col("_text")).alias("_words"))
    n_words = F.size("_item_words")
    size, lengths = items.agg(F.sum(n_words), F.collect_set(F.when(n_words.between(1, SHORT_ITEM), n_words))).first()
    blocks = (size or 0) // BLOCK_WORDS + 1
    short = {n: _short_mask(n, likeness) for n in sorted(lengths)}

    doc_seeds = hashed(texts).select("_id", F.explode_outer(
        let(F.col("_words"), lambda words: _seeds(words, short, False))).alias("_s")).select(
        "_id", F.col("_s.seed").alias("_seed"), F.col("_s.place").alias("_place"))
    folder = scratch_path(spark, "benchmark-hits")
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("_item"), F.lit(blocks)) == block)
        seeds = part.select("_item", F.explode(
            let(F.col("_item_words"), lambda words: _seeds(words, short, True))).alias("_s")).select(
            F.col("_s.seed").alias("_seed"), "_item", F.col("_s.place").alias("_item_place"))
        hits = doc_seeds.join(F.broadcast(seeds), "_seed").select(
            "_id", "_item", (F.col("_place") - F.col("_item_place")).alias("_shift")).distinct()
        hits.write.mode("append").parquet(folder)

    hits = spark.read.parquet(folder)
    # Only texts with a hit are hashed and moved once more.
    docs = hashed(texts.join(hits.select("_id").distinct(), "_id", "left_semi"))
    start = F.greatest(F.col("_shift"), F.lit(0))
    item_start = start - F.col("_shift")
    length = F.least(F.size("_words") - start, F.size("_item_words") - item_start)
    same = F.zip_with(F.slice("_words", start + 1, length), F.slice("_item_words", item_start + 1, length),
                      lambda a, b: (a == b).cast("int"))
    window_words = F.least(F.lit(window), F.size("_item_words"))
    compared = (hits.join(items.distinct(), "_item").join(docs, "_id")
                .select("_id", "_item", start.alias("_start"), item_start.alias("_item_start"),
                        let(same, lambda s: F.struct(_total(s).alias("n"), _most(s, window_words).alias("most"))).alias("_same"),
                        window_words.alias("_window")))
    best = F.max(F.struct(F.col("_same.n"), F.col("_start"), F.col("_item_start"))).alias("_best")
    return compared.filter(F.col("_same.most") >= F.col("_window") * likeness).groupBy("_id", "_item").agg(best).select(
        "_id", "_item", F.col("_best._start").alias("document_word"), F.col("_best._item_start").alias("item_word"),
        F.col("_best.n").alias("n_shared"))


def benchmark_overlaps(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, window: int = 13,
                       likeness: float = 0.8, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Pairs of document and benchmark item that share a passage, replaced words allowed.

    A pair counts if in some ``window`` aligned words (all words of a shorter item) a share
    of ``likeness`` agrees. Returns id, item, document_word and item_word (where the alignment
    starts, from 0) and n_shared (words that agree along it), one row for each pair, the
    alignment with most shared words. Case and punctuation don't count. Items without words
    are never found. Null texts match nothing. Texts without an id are
    documents of their own and come back with null; repeated rows count once. Hits are written below the session's checkpoint folder.
    """
    found = _overlaps(spark, documents, benchmark, window, likeness, id_column, text_column, item_column, item_text_column)
    return found.select(shown_id("_id").alias(id_column), shown_id("_item").alias(item_column), "document_word", "item_word",
                        "n_shared")


def drop_contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame,
                      id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents, all columns, without those that share a passage with the benchmark."""
    found = _overlaps(spark, documents, benchmark, id_column=id_column, text_column=text_column, **options)
    gone = kept(spark, found.select(F.col("_id").alias("_gone")).distinct(), "contaminated")
    return documents.join(gone, document_key(id_column, text_column) == F.col("_gone"), "left_anti")
