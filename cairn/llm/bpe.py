"""Byte-pair encoding and decoding by walking the trie of distinct words.

The encoding of a word is fixed by the last token of each of its prefixes: drop that
token and look up the shorter prefix. Words with a common beginning share these states,
so they are worked out once per trie node, on the way down.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers.pre_tokenizers import ByteLevel

from cairn.llm.tokenizer_files import PIECE, PLAIN_WORD, cuts_at_space, load_spec
from cairn.llm.words import byte_slices, forget_words

#: Text worked on at a time.
SLICE_BYTES = 1 << 22
#: Remembered pieces and token pairs in one Python worker before the memory starts afresh.
MEMO_PIECES = 200_000
MEMO_PAIRS = 500_000
#: Ids decoded at a time.
DECODED_IDS = 1 << 20
#: Token ids have fewer bits than this.
ID_BITS = 31
#: Size of a packed token id.
ID_BYTES = 4
#: Stands for the token before a word's first one.
WORD_START = -1


def _byte_characters() -> dict[str, int]:
    """Files write bytes as printable characters: those that print stand for themselves, the
    others follow from code point 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of every token id: all that decoding needs."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte, added = _byte_characters(), {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    return ({i: bytes(map(byte.__getitem__, t)) for t, i in spec["model"]["vocab"].items() if t not in added}
            | {i: t.encode() for t, i in added.items()})


@lru_cache(maxsize=2)
def _token_array(path: str) -> pa.Array:
    """The bytes of the tokens, each at the place of its id."""
    token = _token_bytes(path)
    return pa.array([token.get(i) for i in range(max(token) + 1)], pa.binary())


def decoded(path: str, ids: list[int]) -> str:
    return b"".join(map(_token_bytes(path).__getitem__, ids)).decode("utf-8", "replace")


class TrieEncoder:
    """Encodes with the vocabulary and merges of one byte-level BPE file."""

    def __init__(self, path: str):
        if not cuts_at_space(path):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.path = path
        spec = load_spec(path)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.rank = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.formed = self._forming_merges()
        self.longest = max(map(len, self.vocab))
        self.tokens = {i: token for token, i in self.vocab.items()} | {WORD_START: ""}
        self.split_word = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.added_pattern = re.compile("(" + "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.pairs: dict[int, bool] = {}  # by both ids in one number
        self.pieces: dict[str, bytes] = {}
        self.packed = {i: np.int32(i).tobytes() for i in chain(self.vocab.values(), self.added.values())}
        self.written = {b: c for c, b in _byte_characters().items()}
        load_spec.cache_clear()  # all that encoding needs is held above

    def _merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges in their order until none fits."""
        while len(symbols) > 1:
            best, at = min((self.rank.get(pair, len(self.rank)), i)
                           for i, pair in enumerate(zip(symbols, symbols[1:])))
            if best == len(self.rank):
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _forming_merges(self) -> dict[str, tuple[int, str, str]]:
        """The merge that forms each token: its place and both parts. Empty if a token is formed by
        several merges, or by one that comes before those of its parts."""
        formed: dict[str, tuple[int, str, str]] = {}
        for (a, b), i in self.rank.items():
            if a + b in formed or any(len(part) > 1 and part not in formed for part in (a, b)):
                return {}
            formed[a + b] = i, a, b
        return formed

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge across the border of two tokens comes before those that form them.

        From the last merge back to the first, the parts at the border are what a merge across it would find.
        Of equal merges the one further left comes first.
        """
        formed, rank, single = self.formed, self.rank, (-1, "", "")
        until = len(rank)
        while True:
            if rank.get((left, right), until) < until:
                return False
            (i, _, end), (j, start, _) = formed.get(left, single), formed.get(right, single)
            if i == j == -1:
                return True
            if i > j:
                until, left = i, end
            else:
                until, right = j + 1, start

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side in an encoding; ``left`` is ``WORD_START``
        where ``right`` begins a word."""
        if len(self.pairs) > MEMO_PAIRS:
            self.pairs.clear()
        if self.formed and left != WORD_START:
            alone = self.pairs.get(WORD_START << ID_BITS | right)
            if alone is None:
                alone = self._adjacent(WORD_START, right)
            known = alone and self._stay_apart(self.tokens[left], self.tokens[right])
        else:
            whole = [token for token in (self.tokens[left], self.tokens[right]) if token]
            known = self._merged(list("".join(whole))) == whole
        self.pairs[left << ID_BITS | right] = known
        return known

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Packed ids of each word, written in the file's characters for bytes.

        In sorted order each word follows its trie path's siblings, so the path to the
        common node is kept and only the nodes below it are new.
        """
        out, path, last, size = {}, "", [WORD_START], [0]  # the last token of each prefix, and its length
        find, longest, known, adjacent, packed = self.vocab.get, self.longest, self.pairs.get, self._adjacent, self.packed
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], size[shared + 1:]
            grown = size[-1]
            for end in range(shared + 1, len(word) + 1):
                grown += 1  # most often the last token grows, so try that first
                start = end - grown
                token = find(word[start:end])
                if token is not None:
                    fits = known(last[start] << ID_BITS | token)
                    if fits is None:
                        fits = adjacent(last[start], token)
                if token is None or not fits:
                    for start in range(end - 1, max(0, end - longest) - 1, -1):
                        token = find(word[start:end])
                        if token is not None:
                            fits = known(last[start] << ID_BITS | token)
                            if fits or fits is None and adjacent(last[start], token):
                                break
                    else:
                        raise ValueError(f"no token ends {word[:end]!r}")
                    grown = end - start
                last.append(token)
                size.append(grown)
            path, end, ids = word, len(word), []
            while end:
                ids.append(packed[last[end]])
                end -= size[end]
            ids.reverse()
            out[word] = b"".join(ids)
        return out

    def _learn(self, new: set[str]) -> None:
        """Work out the ids of pieces not met before."""
        plain, parts, space = {}, {}, self.written[0x20]
        for piece in new:
            if PLAIN_WORD.fullmatch(piece):
                plain[piece] = (piece.replace(" ", space) if piece.isascii()
                                else piece.encode().decode("latin-1").translate(self.written))
                continue
            sections = self.added_pattern.split(piece) if self.added_pattern else [piece]
            parts[piece] = [s if s in self.added else [w for w, _ in self.split_word(s)]
                            for s in sections if s]
        ids = self.encode_words({*plain.values(), *(w for p in parts.values() for s in p if isinstance(s, list) for w in s)})
        self.pieces.update(zip(plain, map(ids.__getitem__, plain.values())))
        for piece, sections in parts.items():
            self.pieces[piece] = b"".join(
                b"".join(map(ids.__getitem__, s)) if isinstance(s, list) else self.packed[self.added[s]] for s in sections)

    def encode_packed(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers, one after the other."""
        if len(self.pieces) > MEMO_PIECES:
            self.pieces.clear()
        cut = [PIECE.findall(text) for text in texts]
        new = set().union(*cut) - self.pieces.keys()
        if new:
            self._learn(new)
        return [b"".join(map(self.pieces.__getitem__, p)) for p in cut]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [np.frombuffer(ids, np.int32).tolist() for ids in self.encode_packed(texts)]

    def decode(self, ids: list[int]) -> str:
        return decoded(self.path, ids)


_encoders: dict[str, TrieEncoder] = {}


def _encoder(path: str) -> TrieEncoder:
    return _encoders.get(path) or _encoders.setdefault(path, TrieEncoder(path))


def encode_texts(documents: DataFrame, tokenizer_path: str, text_column: str = "text",
                 ids_column: str = "token_ids") -> DataFrame:
    """Replace ``text_column`` by ``ids_column``, the token ids of the whole text.

    The ids are those of the tokenizers library without begin or end tokens; strings of
    special tokens inside a text become that token. A null or empty text gives an empty
    list. All other columns and every row, repeated ones too, are kept as they are; an
    existing column called ``ids_column`` is replaced.
    """
    kept = [c for c in documents.columns if c not in (text_column, ids_column)]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept] or [F.lit(0).alias("_")]).alias("_row"),
                            F.col(text_column).alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()  # a worker may still hold what an earlier step remembered
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for part in byte_slices(batch, "_text", SLICE_BYTES):
                ids = encoder.encode_packed([t or "" for t in part.column("_text").to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32) // np.int32(ID_BYTES)
                flat = np.frombuffer(b"".join(ids), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("_row"), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                    ["_row", "_ids"])

    schema = T.StructType([rows.schema["_row"], T.StructField("_ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(encode, schema).select(
        *[F.col(f"_row.`{c}`") for c in kept], F.col("_ids").alias(ids_column))


def decode_tokens(encoded: DataFrame, tokenizer_path: str, ids_column: str = "token_ids",
                  text_column: str = "text") -> DataFrame:
    """Add ``text_column``, the text of ``ids_column``; null ids give a null text.

    Bytes that are not UTF-8, as in a list cut inside a character, become U+FFFD.
    """
    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        return pa.array(_decoded_lists(tokenizer_path, ids), pa.string())

    return encoded.withColumn(text_column, text_of(F.col(ids_column)))


def _decoded_lists(path: str, ids: pa.ListArray) -> Iterator[str | None]:
    """The text of each list of ids, cut from the bytes of all of them."""
    token = _token_array(path)
    numbers = ids.flatten().to_numpy(zero_copy_only=False)
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends, row = np.cumsum(sizes), 0
    while row < len(ids):  # so many rows at a time that memory stays small
        first = int(ends[row] - sizes[row])
        last = max(row + 1, int(np.searchsorted(ends, first + DECODED_IDS, "right")))
        found = token.take(pa.array(numbers[first:int(ends[last - 1])]))
        at = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False), dtype=np.int64)])
        whole = b"" if not len(found) else found.buffers()[2].to_pybytes()
        for i in range(row, last):
            lo, hi = at[int(ends[i] - sizes[i]) - first], at[int(ends[i]) - first]
            yield whole[lo:hi].decode("utf-8", "replace") if ids[i].is_valid else None
        row = last
