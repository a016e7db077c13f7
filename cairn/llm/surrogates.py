"""Personal data and secrets, replaced by surrogates of the same kind.

A surrogate depends on a key and on what it replaces, so one person or address gets the
same surrogate everywhere and nobody without the key can go back. It keeps the kind's
format: digits stay digits, separators stay, octets stay valid, a card number passes its
check digit if the original did, and letters and digits keep their script.

All surrogates but those of names come from a keyed permutation of everything that has the
original's format. So different originals get different surrogates, however full a format is,
and none its own. A surrogate can be another original of the same format.

Names get other names of the same gender and script. Those of the whole corpus are compared:
where two originals got the same one, or one equals some original, the draw is repeated, and
names get longer with each repetition. A family name has one surrogate, whoever bears it.
Within a text, a name after a form of address also stands for its parts and for mentions without that form.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, lru_cache, reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tables import kept
from cairn.llm.words import byte_slices

SLICE_BYTES = 8 << 20

# Forms of address before a name, by gender.
_MALE = r"Mr|Herrn?|Señor|Sr|Monsieur|Господин|Г-н"
_FEMALE = r"Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Госпожа|Г-жа"

_CAPITAL = r"[^\W\d_a-zß-öø-ÿа-яα-ω]"
_NAME_PART = rf"(?:{_CAPITAL}['’])?{_CAPITAL}[^\W\d_]+"
_NAME = rf"{_NAME_PART}(?:[ -]{_NAME_PART}){{0,2}}"
_NAME_WORD = re.compile(rf"(?<!\w){_NAME_PART}(?:-{_NAME_PART})*(?!\w)")
#: Kinds of entities. The first that fits at a place is taken.
PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<=[=:] [\"'])[\w+/=-]{16,}(?=[\"'])|(?<=[=:][\"'])[\w+/=-]{16,}(?=[\"'])"
              r"|\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{36,}|sk-[\w-]{20,})\b",
    "credential": r"\b(?i:password|passwd|secret|token|api_?key)[\"']? ?[:=] ?[\"']?([\w+/=.-]{8,})",
    "ipv4": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "ipv6": r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\d-])|(?<![\w+])\+\d{8,15}(?!\d)",
    "male": rf"(?<=\b)(?:(?:{_MALE})\.? )({_NAME})",
    "female": rf"(?<=\b)(?:(?:{_FEMALE})\.? )({_NAME})",
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_MAYBE = re.compile(rf"[\d@]|[=:] ?[\"']|::|\b(?:{_MALE}|{_FEMALE})\b|(?i:password|passwd|secret|token|api_?key)")
#: One of these is in every text with a form of address.
_ADDRESSES = f"{_MALE}|{_FEMALE}".replace("Herrn?", "Herr").split("|")

# Given names by gender, in Latin and Cyrillic script.
_GIVEN = {
    ("male", "latin"): "Adam Bruno Carl David Emil Felix Hugo Jonas Leon Marc Oscar Paul Simon Thomas Victor".split(),
    ("female", "latin"): "Alice Bella Clara Diana Emma Flora Helen Julia Laura Maria Nora Paula Sofia Teresa Vera".split(),
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Иван Кирилл Максим Никита Олег Павел".split(),
    ("female", "cyrillic"): "Алина Вера Галина Дарья Елена Ирина Ксения Мария Нина Ольга".split(),
}
_SYLLABLES = {"latin": "ba den fal gor han kel lin mar nov per ros sel tan vel win".split(),
              "cyrillic": "ба вел гор дан кир лев мар нов пет рос сел тар фад чер шин".split()}


def _script(text: str) -> str | None:
    """The script of a name for which there are lists of names."""
    letters = {unicodedata.name(c, "").partition(" ")[0] for c in text if c.isalpha()}
    return {"LATIN": "latin", "CYRILLIC": "cyrillic"}.get(letters.pop()) if len(letters) == 1 else None


def normal_form(kind: str, value: str) -> str:
    """What mentions of one entity have in common."""
    if kind in _COMPACT:
        return "".join(filter(str.isalnum, value)).upper()
    return value if kind in ("secret", "credential") else " ".join(value.lower().split())


_COMPACT = ("card", "phone", "social", "iban")


class _Draws:
    """Numbers from a keyed hash of an entity and the number of the attempt."""

    def __init__(self, key: bytes, *parts: object):
        self.key, self.parts, self.block = key, "\x1f".join(map(str, parts)), 0
        self.number = 0

    def below(self, n: int) -> int:
        if self.number < 1 << 32:
            digest = hmac.new(self.key, f"{self.parts}\x1f{self.block}".encode(), hashlib.sha256).digest()
            self.number, self.block = int.from_bytes(digest, "big") | 1 << 256, self.block + 1
        self.number, drawn = divmod(self.number, n)
        return drawn


def _luhn(digits: str) -> int:
    doubled = [unicodedata.decimal(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


@lru_cache(maxsize=4096)
def _alike(c: str, hexadecimal: bool = False) -> str:
    """All characters that may stand for a letter or digit: the same sort from the same script."""
    if hexadecimal and c in "0123456789abcdefABCDEF":
        return "0123456789ABCDEF" if c.isupper() else "0123456789abcdef"
    if c.isdecimal():
        zero = ord(c) - unicodedata.decimal(c)
        return "".join(map(chr, range(zero, zero + 10)))
    if not c.isalpha():
        return c
    if c.isascii():
        return "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if c.isupper() else "abcdefghijklmnopqrstuvwxyz"
    block = ord(c) & ~127
    return "".join(x for x in map(chr, range(block, block + 128)) if unicodedata.category(x) == unicodedata.category(c))


def _permuted(key: bytes, kind: str, number: int, size: int, format_: str) -> int:
    """Another number below ``size``; a bijection without fixed points (for a size above 1).

    A keyed bijection P by Feistel rounds on two halves is undone after adding one: P⁻¹(P(x) + 1).
    """
    left = 1 << (size.bit_length() // 2)
    right = -(-size // left)

    def rounds(x: int, step: int) -> int:
        while True:  # numbers between size and left * right pass on to the next
            a, b = divmod(x, right)
            for i in range(8)[::step]:
                half = b if i % 2 else a
                digest = hmac.new(key, f"{kind}\x1f{format_}\x1f{i}\x1f{half}".encode(), hashlib.sha512).digest()
                drawn = int.from_bytes(digest * (1 + size.bit_length() // 512), "big")
                if i % 2:
                    a = (a + step * drawn) % left
                else:
                    b = (b + step * drawn) % right
            x = a * right + b
            if x < size:
                return x

    return rounds((rounds(number, 1) + 1) % size, -1)


def _reformatted(key: bytes, kind: str, value: str, hexadecimal: bool = False) -> str:
    """The value's surrogate among all strings with its sorts of characters at the same places."""
    sorts = [_alike(c, hexadecimal) for c in value]
    number, size = 0, 1
    for c, sort in zip(value, sorts):
        number, size = number * len(sort) + sort.index(c), size * len(sort)
    if size == 1:
        return value
    number, out = _permuted(key, kind, number, size, ",".join(str(ord(s[0])) for s in sorts)), []
    for sort in reversed(sorts):
        number, digit = divmod(number, len(sort))
        out.append(sort[digit])
    return "".join(reversed(out))


def fixed_surrogate(key: bytes, kind: str, normal: str) -> str:
    """The surrogate's normal form for every kind but names."""
    if kind == "ipv4":
        number = int.from_bytes(bytes(int(part) for part in normal.split(".")), "big")
        return ".".join(map(str, _permuted(key, kind, number, 1 << 32, "").to_bytes(4, "big")))
    if kind == "email":
        start, _, top = normal.rpartition(".")
        return f"{_reformatted(key, kind, start)}.{top}"
    if kind == "card":  # the check digit follows from the others
        start, last = _reformatted(key, kind, normal[:-1]), normal[-1]
        digit = (unicodedata.decimal(last) + _luhn(normal) - _luhn(start + last)) % 10
        return start + _alike(last)[digit]
    keep = {"iban": 2, "phone": 1 if len(normal) > 10 else 0}.get(kind, 0)
    hexadecimal = kind == "ipv6" or kind in ("secret", "credential") and not re.search("[^0-9a-f]", normal)
    return normal[:keep] + _reformatted(key, kind, normal[keep:], hexadecimal)


def surrogate(key: bytes, kind: str, normal: str, attempt: int = 0) -> str:
    """The normal form of a name's surrogate; ``in_format`` writes it like a mention.

    Of a full name only the given names are replaced: the family name is an entity itself.
    Scripts without lists of names get letters of that script.
    """
    draws = _Draws(key, kind, normal, attempt)
    *before, family = normal.split(" ")
    words, script = (before, _script(normal)) if kind in _GENDERS else ([family], _script(family))

    def drawn(word: str) -> str:
        if script and kind in _GENDERS:
            given = _GIVEN[kind, script]
            return "-".join(given[draws.below(len(given))].lower() for _ in range(1 + attempt))
        if script:
            return "".join(_SYLLABLES[script][draws.below(len(_SYLLABLES[script]))] for _ in range(3 + attempt))
        letters = [c for c in word if c.isalpha()]
        return "".join((s := _alike(c))[draws.below(len(s))] for c in letters + letters[-1:] * attempt)

    new = [drawn(word) for word in words]
    return " ".join([*new, family] if kind in _GENDERS else new)


_GENDERS = ("male", "female")


def in_format(kind: str, mention: str, normal: str) -> str:
    """The surrogate ``normal`` with the separators and capitals of the mention."""
    if kind in _COMPACT:
        rest = iter(normal)
        return "".join(next(rest) if c.isalnum() else c for c in mention)
    if kind in _GENDERS:
        return " ".join(p.upper() if mention.isupper() else p.title() for p in normal.split(" "))
    return normal.upper() if mention.isupper() and kind not in ("secret", "credential") else normal


def entities(text: str | None) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and normal form of every mention, from left to right.

    A name has the normal form of the fullest name in the text that it can stand for.
    """
    found = []
    if text and _MAYBE.search(text):
        for match in _ENTITY.finditer(text):
            kind = match.lastgroup
            a, b = match.span(match.re.groupindex[kind] + 1) if kind in (*_GENDERS, "credential") else match.span()
            found.append((kind, a, b, normal_form(kind, text[a:b])))
    return _with_all_names(text, found) if any(e[0] in _GENDERS for e in found) else found


def _with_all_names(text: str, found: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Link shorter names to fuller ones, and add the mentions without a form of address."""
    bearers = defaultdict(list)
    names = dict.fromkeys((kind, normal) for kind, _, _, normal in found if kind in _GENDERS)
    for kind, name in sorted(names, key=lambda n: -n[1].count(" ")):
        for word in set(name.split(" ")):
            bearers[word].append((kind, name))

    @cache
    def person(kind: str | None, mention: str) -> tuple[str, str] | None:
        words = set(mention.split(" "))
        return next((p for p in min((bearers[w] for w in words), key=len)
                     if kind in (None, p[0]) and words <= set(p[1].split(" "))), None)

    out, last = [], 0
    for kind, a, b, normal in [*found, (None, len(text), len(text), "")]:
        words = [m for m in _NAME_WORD.finditer(text, last, a) if m[0].lower() in bearers]
        i = 0
        while i < len(words):
            for n in (3, 2, 1):
                part = words[i:i + n]
                start, end = part[0].start(), part[-1].end()
                mention = " ".join(m[0].lower() for m in part)
                if text[start:end].lower() == mention and (whole := person(None, mention)):
                    out.append((whole[0], start, end, whole[1]))
                    i += len(part)
                    break
        if kind in _GENDERS:
            kind, normal = person(kind, normal)
        if kind:
            out.append((kind, a, b, normal))
        last = b
    return out


def _drawn_for(kind: str, normal: str) -> list[tuple[str, str]]:
    """The names whose surrogates a mention needs."""
    if kind not in _GENDERS:
        return []
    return [("family", normal.split(" ")[-1]), *[(kind, normal)] * (" " in normal)]


def _replacement(key: bytes, kind: str, mention: str, normal: str, known: dict[str, str]) -> str:
    if kind in _GENDERS:
        words = normal.split(" ")
        new = [*known.get(f"{kind}:{normal}", "").split(" ")[:-1], known[f"family:{words[-1]}"]]
        # The family name comes last, also where a given name is the same word.
        at = {word: i for i, word in enumerate(words)}
        return in_format(kind, mention, " ".join(new[at[w]] for w in normal_form(kind, mention).split(" ")))
    return in_format(kind, mention, fixed_surrogate(key, kind, normal))


def _resolved(spark: SparkSession, found: DataFrame, key: bytes) -> DataFrame:
    """One surrogate for each entity (kind, normal), no two alike and none an original."""
    @F.pandas_udf("string")
    def drawn(kind: pd.Series, normal: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *x) for x in zip(kind, normal, attempt)], dtype=object)

    table = kept(spark, found.select("kind", "normal").distinct().withColumn("attempt", F.lit(0))
                 .withColumn("drawn", drawn("kind", "normal", "attempt")), "surrogates")
    while True:
        first = table.groupBy("kind", "drawn").agg(F.min(F.struct("attempt", "normal")).alias("first"))
        originals = table.select("kind", F.col("normal").alias("drawn"), F.lit(True).alias("taken"))
        marked = table.join(first, ["kind", "drawn"]).join(originals, ["kind", "drawn"], "left")
        again = F.coalesce("taken", F.lit(False)) | (F.col("normal") != F.col("first.normal"))
        state = kept(spark, marked.select("kind", "normal", "attempt", "drawn", again.alias("again")), "surrogates")
        if state.filter("again").isEmpty():
            return state.select("kind", "normal", "drawn")
        attempt = F.col("attempt") + F.col("again").cast("int")
        table = kept(spark, state.filter("NOT again").drop("again").union(
            state.filter("again").select("kind", "normal", attempt.alias("attempt")).withColumn(
                "drawn", drawn("kind", "normal", "attempt"))), "surrogates")


def replace_entities(spark: SparkSession, documents: DataFrame, key: str,
                     text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """Replace e-mail and network addresses, phone, card, account and social security numbers,
    secrets and names by surrogates. Names are found after a form of address, and then in the whole text.

    All rows and columns are kept; ``count_column``, if given, is added with the number of
    mentions replaced. Equal entities get equal surrogates in the whole table and different
    ones different surrogates. Texts without entities, null and empty ones stay as they are; long texts are searched whole.
    Repeated rows and null ids are treated like others: names are looked up by text, not by id.

    Only texts with a form of address take part in a join; a small table of their names is
    written below the session's checkpoint folder.
    """
    secret = key.encode()
    names = [c for c in documents.columns if c != count_column]
    named = F.coalesce(reduce(Column.__or__, [F.col(text_column).contains(form) for form in _ADDRESSES]), F.lit(False))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), named.alias("_named"),
                            F.xxhash64(text_column).alias("_key"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "_text", SLICE_BYTES):
                found = {(i, *entity) for i, text in zip(part.column("_key").to_pylist(), part.column("_text").to_pylist())
                         for kind, _, _, normal in entities(text) for entity in _drawn_for(kind, normal)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in found], pa.int64()), *[pa.array([r[j] for r in found], pa.string()) for j in (1, 2)]],
                    ["_key", "kind", "normal"])

    texts = rows.where("_named").select("_key", F.col(f"_row.`{text_column}`").alias("_text"))
    found = kept(spark, texts.mapInArrow(find, "_key bigint, kind string, normal string").distinct(), "names")
    chosen = kept(spark, found.join(_resolved(spark, found, secret), ["kind", "normal"]).groupBy("_key").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "kind", "normal"), "drawn"))).alias("_drawn")), "surrogates")

    @F.pandas_udf("text string, n int")
    def replaced(text: pd.Series, drawn: pd.Series) -> pd.DataFrame:
        out = []
        for whole, known in zip(text, drawn):
            known, parts, last, n = dict(known) if known is not None else {}, [], 0, 0
            for kind, a, b, normal in entities(whole):
                if all(f"{k}:{v}" in known for k, v in _drawn_for(kind, normal)):
                    parts += [whole[last:a], _replacement(secret, kind, whole[a:b], normal, known)]
                    last, n = b, n + 1
            out.append(("".join(parts) + whole[last:] if whole is not None else None, n))
        return pd.DataFrame(out, columns=["text", "n"])

    # The same kind of join at every size, so that what is moved grows in proportion.
    looked_up = rows.where("_named").join(chosen.hint("merge"), "_key", "left").select("_row", "_drawn")
    others = rows.where("NOT _named").select("_row", F.lit(None).cast("map<string,string>").alias("_drawn"))
    changed = looked_up.union(others).withColumn("_new", replaced(F.col(f"_row.`{text_column}`"), F.col("_drawn")))
    out = [F.col("_new.text" if c == text_column else f"_row.`{c}`").alias(c) for c in names]
    return changed.select(*out, *[F.col("_new.n").alias(count_column)] if count_column else [])
