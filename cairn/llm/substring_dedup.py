"""Removal of passages that occur earlier in the corpus, by relative Lempel-Ziv parsing.

Documents are parsed into factors, runs of words that also start at an earlier place.
The corpus itself is the reference, held in blocks:

1. Each block of documents is indexed and parsed against itself. Only the first place of
   a window of words leaves its block, so a passage shared by millions of documents is
   sent once for each block and not once for each document.
2. Windows left over are dealt to the index blocks by an anchor, the four words in them
   with the least hash. Equal windows have equal anchors and meet in one index block,
   where later places match the first one.

A factor shorter than the window never counts. Windows that cross the boundary between
two factors have an anchor of their own and are checked like all others, so no repeat
is lost at a boundary. Adjoining matches make up the greedy, longest factors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.tables import document_key, shown_id
from cairn.llm.words import byte_slices, gram_hashes, word_hashes

#: Text in one reference block.
BLOCK_BYTES = 8 << 20
ANCHOR_WORDS = 4

#: The first place of a window.
_PLACE = np.dtype([("window", "<u8"), ("id", "<i8"), ("at", "<i4")])
_FACTORS = "_key bigint, _id bigint, _start int, _length int, _windows binary"


def _runs(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs that begin where ``new`` is true."""
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, len(new)))


def _block_rows(ids: np.ndarray, texts: list[bytes], window: int) -> pa.RecordBatch:
    """Factors found inside a block, and the first places of its windows by anchor."""
    split = [text.split() for text in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    hashes = np.concatenate([word_hashes(words) for words in split]) if len(split) else np.zeros(0, np.uint64)
    doc = np.repeat(np.arange(len(split)), sizes)
    begin = np.cumsum(sizes) - sizes
    at = np.flatnonzero(np.arange(len(hashes)) + window <= (begin + sizes)[doc])
    if not len(at):
        return _batch()
    grams = gram_hashes(hashes, window)[at]
    start = (at - begin[doc[at]]).astype(np.int64)
    place = (np.unique(ids, return_inverse=True)[1][doc[at]] << 32) | start

    order = np.lexsort((place, grams))
    first, count = _runs(np.append(True, grams[order][1:] != grams[order][:-1]))
    repeated = np.empty(len(at), bool)
    repeated[order] = place[order] > np.repeat(place[order][first], count)

    found = np.flatnonzero(repeated)
    run, length = _runs(np.append(True, np.diff(at[found]) != 1) | np.append(True, np.diff(doc[at[found]]) != 0)) \
        if len(found) else (found, found)
    local = at[found[run]]

    anchors = gram_hashes(hashes, ANCHOR_WORDS)
    width = window - ANCHOR_WORDS + 1
    rest = np.flatnonzero(~repeated)
    anchor = at[rest] + np.lib.stride_tricks.sliding_window_view(anchors, width)[at[rest]].argmin(axis=1)
    kept, windows = _runs(np.append(True, (np.diff(anchor) != 0) | (np.diff(at[rest]) != 1)))
    sent = grams[rest].astype("<u8").tobytes()
    ends = np.append(0, np.cumsum(windows) * 8).astype(np.int32)
    data = pa.Array.from_buffers(pa.binary(), len(kept), [None, pa.py_buffer(ends), pa.py_buffer(sent)])
    head = at[rest[kept]]
    return _batch(
        np.concatenate([grams[found[run]], anchors[anchor[kept]]]).view(np.int64),
        np.concatenate([ids[doc[local]], ids[doc[head]]]),
        np.concatenate([local - begin[doc[local]], head - begin[doc[head]]]),
        np.concatenate([length, windows]),
        pa.concat_arrays([pa.nulls(len(run), pa.binary()), data]))


def _batch(keys=(), ids=(), starts=(), lengths=(), windows=None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(ids, pa.int64()), pa.array(starts).cast(pa.int32()),
         pa.array(lengths).cast(pa.int32()), pa.array([], pa.binary()) if windows is None else windows],
        ["_key", "_id", "_start", "_length", "_windows"])


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factors in an index block, whose rows come by anchor and then by place.

    Of an anchor whose rows go on in the next batch, the windows met so far are kept.
    """
    last_key = None
    seen = np.zeros(0, _PLACE)
    for batch in batches:
        inside = batch.filter(batch.column("_windows").is_null())
        if inside.num_rows:
            yield pa.RecordBatch.from_arrays(
                [inside.column(c) for c in ("_id", "_start", "_length")], ["_id", "_start", "_length"])
        batch = batch.filter(batch.column("_windows").is_valid())
        if not batch.num_rows:
            continue
        key, doc, start, length = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        new_key = np.append(last_key is None or key[0] != last_key, key[1:] != key[:-1])
        group = np.cumsum(new_key)
        if new_key[0]:
            seen = seen[:0]
        shared = np.bincount(group, minlength=group[-1] + 1) > 1
        shared[[0, group[-1]]] = True  # anchors that reach into the batches beside this one
        rows = np.flatnonzero(shared[group])
        last_key = key[-1]
        if not len(rows):
            continue
        # Copies of a document in other blocks can bring the same place in a longer or shorter row.
        words = np.frombuffer(b"".join(batch.column("_windows").take(pa.array(rows)).to_pylist()), "<u8")
        row = np.repeat(rows, length[rows])
        inner = np.arange(len(row)) - np.repeat(np.cumsum(length[rows]) - length[rows], length[rows])
        # Equal windows have equal anchors, so their own hashes are enough.
        at = start[row] + inner
        order = np.argsort(words, kind="stable")
        first, count = _runs(np.append(True, np.diff(words[order]) != 0))
        place = (np.cumsum(np.append(False, doc[1:] != doc[:-1]))[row] << 32) | at
        least = np.minimum.reduceat(place[order], first)
        again = np.empty(len(words), bool)
        again[order] = place[order] > np.repeat(least, count)
        if len(seen):
            met = np.minimum(np.searchsorted(seen["window"], words), len(seen) - 1)
            before = (seen["id"][met] < doc[row]) | ((seen["id"][met] == doc[row]) & (seen["at"][met] < at))
            again |= (group[row] == 0) & (seen["window"][met] == words) & before
        new = np.flatnonzero(~again & (group[row] == group[-1]))
        current = np.zeros(len(new), _PLACE)
        current["window"], current["id"], current["at"] = words[new], doc[row[new]], at[new]
        both = np.concatenate([seen, current]) if group[-1] == 0 else current
        seen = both[np.unique(both["window"], return_index=True)[1]]
        hits = np.flatnonzero(again)
        if len(hits):
            run, count = _runs(np.append(True, (np.diff(hits) != 1) | (np.diff(row[hits]) != 0)))
            head = hits[run]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row[head]]), pa.array((start[row[head]] + inner[head]).astype(np.int32)),
                 pa.array(count.astype(np.int32))], ["_id", "_start", "_length"])


def repeated_passages(documents: DataFrame, window: int = 20, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Factors as rows ``_id, _start, _length``: from word ``_start`` on, ``_length``
    windows of ``window`` words each also begin earlier. ``_id`` is as ``document_key`` gives it."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "_text", BLOCK_BYTES):
                texts = [(t or "").encode() for t in part.column("_text").to_pylist()]
                yield _block_rows(part.column("_id").to_numpy(zero_copy_only=False), texts, window)

    rows = documents.select(document_key(id_column, text_column).alias("_id"), F.col(text_column).alias("_text"))
    return (rows.mapInArrow(parse, _FACTORS).repartition("_key")
            .sortWithinPartitions("_key", "_id", "_start")
            .mapInArrow(_match, "_id bigint, _start int, _length int"))


def remove_repeated_passages(documents: DataFrame, window: int = 20, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start earlier.

    Earlier means a smaller id, or an earlier start in the same document; what counts is
    the input, not what is left of it. Words are runs of bytes other than ASCII white
    space. Returns id, text (the kept words joined by one space), n_words and n_removed,
    one row for each input row. A null text has no words. Rows that repeat an id are held
    to be copies of one document, so they aren't repeats of each other. Texts without an id
    are documents before all others, and only equal ones are copies. Other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "_text", BLOCK_BYTES):
                out, counts, removed = [], [], []
                for text, factors in zip(part.column("_text").to_pylist(), part.column("_factors").to_pylist()):
                    words = (text or "").encode().split()
                    counts.append(len(words))
                    if factors:
                        covered = np.zeros(len(words) + 1, np.int64)
                        for f in factors:
                            if f["_start"] < len(words):
                                covered[f["_start"]] += 1
                                covered[min(f["_start"] + f["_length"] + window - 1, len(words))] -= 1
                        words = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
                    removed.append(counts[-1] - len(words))
                    out.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array(out, pa.string()), pa.array(counts, pa.int64()),
                     pa.array(removed, pa.int64())], ["_id", "_text", "n_words", "n_removed"])

    factors = (repeated_passages(documents, window, id_column, text_column)
               .groupBy("_id").agg(F.collect_list(F.struct("_start", "_length")).alias("_factors")))
    rows = documents.select(document_key(id_column, text_column).alias("_id"), F.col(text_column).alias("_text"))
    kept = rows.join(factors, "_id", "left").mapInArrow(
        cut, "_id bigint, _text string, n_words bigint, n_removed bigint")
    return kept.select(shown_id("_id").alias(id_column),
                       F.col("_text").alias(text_column), "n_words", "n_removed")
