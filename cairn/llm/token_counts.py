"""Token counts of documents, without keeping any token."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.tokenizer_files import PIECE, cuts_at_space, load_tokenizer
from cairn.llm.words import byte_slices

#: Text handed to the tokenizer, and text counted, at a time.
BATCH_BYTES = 1 << 20
SLICE_BYTES = 8 << 20
#: Remembered piece lengths in one Python worker before the memory starts afresh.
MEMO_PIECES = 500_000


def _balanced(texts: list[str], most: int) -> Iterator[list[str]]:
    """Consecutive lists of about ``most`` characters each."""
    rest = iter(texts)
    for first in rest:
        batch, held = [first], len(first)
        for text in rest:
            batch.append(text)
            held += len(text)
            if held >= most:
                break
        yield batch


class TokenCounter:
    """Counts the tokens of texts with one tokenizer file.

    Long texts are cut at safe boundaries; pieces seen before are not encoded again, and
    new ones go to the tokenizer in batches of equal bytes that return lengths only.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.cut = PIECE.findall if cuts_at_space(path) else lambda text: [text]
        self.lengths: dict[str, int] = {"": 0}

    def counts(self, texts: list[str]) -> list[int]:
        if len(self.lengths) > MEMO_PIECES:
            self.lengths = {"": 0}
        pieces = [self.cut(text) for text in texts]
        new = list(set().union(*pieces) - self.lengths.keys())
        for batch in _balanced(new, BATCH_BYTES):
            encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self.lengths.update(zip(batch, map(len, encoded)))
        length = self.lengths.__getitem__
        return [sum(map(length, p)) for p in pieces]


_counters: dict[str, TokenCounter] = {}


def count_tokens(documents: DataFrame, tokenizer_path: str, over: int = 512,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every text: id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > ``over``).

    Counts are those of the tokenizers library for the whole text: no begin or end
    token, no truncation; strings of special tokens inside a text count as that token.
    A null text counts as empty; a null id stays null; repeated rows and ties are
    counted each on their own; an empty table gives none. Other columns are ignored.
    ``tokenizer_path`` must be readable by every Python worker.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(tokenizer_path) or _counters.setdefault(
            tokenizer_path, TokenCounter(tokenizer_path))
        for batch in batches:
            for part in byte_slices(batch, "_text", SLICE_BYTES):
                n = counter.counts([t or "" for t in part.column("_text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), part.column("_bytes"), pa.array(n, pa.int64())],
                    ["_id", "_bytes", "_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("_id"), text.alias("_text"),
                            F.octet_length(text).cast("bigint").alias("_bytes"))
    id_type = rows.schema["_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"_id {id_type}, _bytes bigint, _tokens bigint")
    return counted.select(F.col("_id").alias(id_column), F.col("_bytes").alias("n_bytes"),
                          F.col("_tokens").alias("n_tokens"), (F.col("_tokens") > over).alias("over_limit"))
