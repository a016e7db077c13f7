"""Near-duplicate documents by MinHash with one permutation.

Each set of word shingles is hashed once. The hash range is cut into bins and a bin's least
hash is its row of the signature; an empty bin borrows from a bin that further hashes of
its number choose, so that every row is still an even draw from the set (optimal
densification). Rows are hashed in bands, and documents that share a band fall into one
bucket.

A bucket doesn't give all its pairs. Its least document is the centre of a star, and only
pairs with the centre are compared. Stars that agree are joined into components. Where a
bucket still holds documents of several components, the signatures are compared in blocks
and the pairs that look alike are compared in full, so no link between components is
missed for the sake of the star.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tables import document_key, kept, shown_id
from cairn.llm.words import byte_slices, gram_hashes, mixed, word_hashes

BANDS = 32
ROWS = 4
#: Documents of a bucket that one task compares with as many others.
BLOCK_DOCUMENTS = 1000
#: Equal rows of two signatures that call for a full comparison. Of 128 rows, two sets with
#: likeness 0.8 share fewer than this once in ten million cases.
LEAST_EQUAL_ROWS = 78

SLICE_BYTES = 4 << 20
_HOPS = 2048


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    return np.unique(gram_hashes(word_hashes(words), min(size, len(words)))) if words else np.zeros(0, np.uint64)


@lru_cache(maxsize=1)
def _hops() -> np.ndarray:
    """The bin that each bin borrows from at each attempt."""
    bins = BANDS * ROWS
    return (mixed(np.arange(1, _HOPS * bins + 1, dtype=np.uint64)) % np.uint64(bins)).astype(np.int64).reshape(_HOPS, bins)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One row for each bin of a set that isn't empty."""
    bins = BANDS * ROWS
    first = np.searchsorted(shingles, np.arange(bins, dtype=np.uint64) * np.uint64((1 << 64) // bins))
    full = first < np.append(first[1:], len(shingles))
    source = np.where(full, np.arange(bins), -1)
    empty = np.flatnonzero(~full)
    for hop in _hops():
        if not len(empty):
            break
        chosen = hop[empty]
        found = full[chosen]
        source[empty[found]] = chosen[found]
        empty = empty[~found]
    source[empty] = np.flatnonzero(full)[0]
    return shingles[first[source]]


def band_hashes(rows: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature."""
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in rows.reshape(BANDS, ROWS).T:
        out = mixed(out ^ row) * np.uint64(0x9E3779B97F4A7C15)
    return out


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        for batch in batches:
            for part in byte_slices(batch, "_text", SLICE_BYTES):
                sets = [shingle_set(t, size) for t in part.column("_text").to_pylist()]
                bands = [band_hashes(signature(s)).view(np.int64) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array(map(len, sets), pa.int64()),
                     pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]),
                     pa.array(bands, pa.list_(pa.int64()))], ["_id", "_n", "_set", "_bands"])

    return sign


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Rows ``node, component`` for every node in ``links`` (a, b), the component being its
    least node. Each round points every node's larger neighbours, then its smaller ones, at
    the least of them; rounds follow the logarithm of the longest path."""
    pairs = kept(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a != b").distinct(), "links")
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p"))
        pairs = kept(spark, small.select("p.a", "p.b").filter("a != b").distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(pairs.select("b", "b").distinct())


def _verified(spark: SparkSession, pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        center, center_set = None, None
        for frame in frames:
            alike = []
            for a, text_a, text_b in zip(frame["a"], frame["_text_a"], frame["_text_b"]):
                if a != center:
                    center, center_set = a, shingle_set(text_a, size)
                alike.append(_similar(center_set, shingle_set(text_b, size), percent))
            yield frame.loc[alike, ["a", "b"]]

    texts_of = lambda side: texts.select(F.col("_id").alias(side), F.col("_text").alias(f"_text_{side}"))
    return pairs.join(texts_of("b"), "b").join(texts_of("a"), "a").select(
        "a", "b", "_text_a", "_text_b").mapInPandas(compare, "a bigint, b bigint")


def _missed(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between components that share a bucket, from rows _bucket, _id, _component, _count."""
    blocks = F.ceil(F.col("_count") / BLOCK_DOCUMENTS).cast("int")
    own = F.pmod(F.xxhash64("_id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    dealt = members.select("*", own.alias("_own"), blocks.alias("_blocks")).select("*", other.alias("_other")).select(
        "_bucket", "_id", "_component", "_own", F.least("_own", "_other").alias("_x"), F.greatest("_own", "_other").alias("_y"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("_id")
        sets = [shingle_set(t, size) for t in frame["_text"]]
        rows = np.stack([signature(s) for s in sets])
        ids, group = frame["_id"].to_numpy(), frame["_component"].to_numpy().copy()
        found = []
        for i in range(len(ids) - 1):
            near = np.flatnonzero((rows[i + 1:] == rows[i]).sum(axis=1) >= LEAST_EQUAL_ROWS) + i + 1
            for j in near:
                if group[i] != group[j] and _similar(sets[i], sets[j], percent):
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return dealt.join(texts, "_id").groupBy("_bucket", "_x", "_y").applyInPandas(compare, "a bigint, b bigint")


def _grouped(spark: SparkSession, documents: DataFrame, id_column: str, text_column: str, shingle_words: int = 5,
             percent: int = 80) -> DataFrame:
    """Rows _id, _n (shingles) and _component, with keys instead of ids."""
    rows = documents.select(document_key(id_column, text_column).alias("_id"), F.col(text_column).alias("_text"))
    signed = kept(spark, rows.mapInArrow(
        _sign(shingle_words), "_id bigint, _n bigint, _set binary, _bands array<bigint>"), "signatures")

    sets = signed.filter("_n > 0").groupBy("_set").agg(F.min(F.struct("_id", "_bands")).alias("_first"))
    places = sets.select(F.col("_first._id").alias("_id"), F.explode("_first._bands").alias("_bucket"))
    buckets = places.groupBy("_bucket").agg(F.min("_id").alias("_center"), F.count("*").alias("_count")).filter("_count > 1")
    members = kept(spark, places.join(buckets, "_bucket"), "buckets")

    candidates = members.select("_id").distinct()
    texts = kept(spark, rows.join(candidates, "_id").dropDuplicates(["_id"]), "candidates")
    stars = members.filter("_id != _center").select(F.col("_center").alias("a"), F.col("_id").alias("b")).distinct()
    links = kept(spark, _verified(spark, stars, texts, shingle_words, percent), "links")
    joined = connected_components(spark, links)

    grouped = members.join(joined, members["_id"] == joined["node"], "left").withColumn(
        "_component", F.coalesce("component", "_id"))
    # The centre has been compared with all, so two other components are needed.
    mixed_up = grouped.filter("_id != _center").groupBy("_bucket").agg(
        F.min("_component").alias("_low"), F.max("_component").alias("_high")).filter("_low != _high")
    rest = grouped.join(mixed_up, "_bucket").select("_bucket", "_id", "_component", "_count")
    missed = kept(spark, _missed(rest, texts, shingle_words, percent), "links")
    joined = connected_components(spark, links.union(missed))

    component = F.coalesce("component", "_first._id")
    of_sets = sets.select("_set", "_first._id", "_first").join(
        joined, F.col("_first._id") == F.col("node"), "left").select("_set", component.alias("_component"))
    return signed.join(of_sets, "_set", "left").select("_id", "_n", F.coalesce("_component", "_id").alias("_component"))


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Near-duplicate groups: id, n_shingles, component_id and kept for every document.

    Two documents are linked if their sets of distinct ``shingle_words``-word shingles share
    ``percent`` per cent of their union. A text with fewer words has one shingle, all of it;
    a null or empty text has none and is linked with nothing. component_id is the least id
    that can be reached over links, kept is true where it is the document's own. Rows that
    repeat an id are copies of one document and each gets its result. Texts without an id are
    documents of their own, with less than all ids, and come back with null. Other columns are
    ignored. Intermediate tables are written below the session's checkpoint folder.
    """
    found = _grouped(spark, documents, id_column, text_column, shingle_words, percent)
    return found.select(shown_id("_id").alias(id_column), F.col("_n").alias("n_shingles"),
                        shown_id("_component").alias("component_id"), (F.col("_id") == F.col("_component")).alias("kept"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text", **options) -> DataFrame:
    """The documents, all columns, with one document left of each near-duplicate group.

    Texts without words stay. Of rows that repeat id and text one is left.
    """
    found = _grouped(spark, documents, id_column, text_column, **options)
    gone = kept(spark, found.filter("_id != _component").select(F.col("_id").alias("_gone")).distinct(), "duplicates")
    return documents.join(gone, document_key(id_column, text_column) == F.col("_gone"), "left_anti").dropDuplicates(
        [id_column, text_column])
