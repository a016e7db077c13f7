"""Secrets in texts, found with a trigram index.

Each rule's regular expression yields a Boolean query over trigrams (``gram_queries``). The
index lists, for every trigram that some query uses, the texts that contain it. Intersecting
these lists leaves few candidates for each rule, and only they are searched with its expression;
rules without mandatory trigrams search every text.

The candidates travel as a bitmap of fixed size, so no text is shuffled however many there are.
Bits can coincide, which at worst has a text searched in vain. Only built-in expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.columns import let
from cairn.llm.gram_queries import trigram_query
from cairn.llm.tables import kept

#: Bitmaps of 32,768 bits that hold the candidates: 4 MB together.
BITMAPS = 1024
BITS = 32_768
#: Matches whose places are added up in one go.
RUN = 256


class Rule(NamedTuple):
    """A kind of secret: its pattern in the syntax that Python and Java share, and the least
    length of a group of it (0: the whole match)."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: The first three are general; the others are formats of well-known services.
RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]

_SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _queries(spark: SparkSession, rules: Sequence[Rule]) -> tuple[DataFrame, dict[str, int]]:
    """One row for each trigram of each branch, and the number of clauses by kind."""
    rows, clauses = [], {}
    for rule in rules:
        query = trigram_query(rule.pattern)
        if not query:
            continue
        clauses[rule.kind] = len(query)
        for c, clause in enumerate(query):
            for b, branch in enumerate(sorted(map(sorted, clause))):
                grams = branch[:60]
                rows += [(gram, rule.kind, c, b, 1 << i, (1 << len(grams)) - 1) for i, gram in enumerate(grams)]
    schema = "gram string, kind string, clause int, branch int, bit bigint, whole bigint"
    return spark.createDataFrame(rows, schema), clauses


def build_index(spark: SparkSession, documents: DataFrame, grams: Sequence[str], text_column: str = "text") -> DataFrame:
    """The index as a table: ``gram`` and ``text_key``, a hash of each text that contains it.

    Only the given trigrams are indexed. Copies of a text share their entries.
    """
    wanted = F.array(*map(F.lit, grams)) if grams else F.array().cast("array<string>")
    found = let(F.lower(F.col(text_column)), lambda text: F.filter(wanted, lambda gram: F.contains(text, gram)))
    rows = documents.select(F.xxhash64(text_column).alias("text_key"), F.explode(found).alias("gram"))
    return kept(spark, rows.select("gram", "text_key"), "trigram-index")


def candidates(spark: SparkSession, index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``kind`` and ``text_key`` of the texts that may hold a secret of that kind."""
    queries, clauses = _queries(spark, rules)
    branches = index.join(F.broadcast(queries), "gram").groupBy("text_key", "kind", "clause", "branch").agg(
        F.bit_or("bit").alias("found"), F.first("whole").alias("whole"))
    held = branches.where("found = whole").groupBy("text_key", "kind").agg(
        F.count_distinct("clause").alias("clauses"))
    needed = F.create_map(*[F.lit(x) for pair in clauses.items() for x in pair]) if clauses else F.lit(None)
    return held.where(F.col("clauses") == needed[F.col("kind")]).select("kind", "text_key") if clauses else \
        held.select("kind", "text_key")


def _bit(text_key: Column, kind: Column) -> Column:
    return F.pmod(F.xxhash64(text_key, kind), F.lit(BITS))


def _bitmaps(found: DataFrame) -> DataFrame:
    """The candidates as bitmaps: ``_bucket`` and ``_bits``, at most BITMAPS rows."""
    return found.groupBy(F.pmod("text_key", F.lit(BITMAPS)).alias("_bucket")).agg(
        F.bitmap_construct_agg(_bit(F.col("text_key"), F.col("kind"))).alias("_bits"))


def _marked(bits: Column, text_key: Column, kind: str) -> Column:
    """Whether the bit of this text and kind is set."""
    at = _bit(text_key, F.lit(kind))
    byte = F.conv(F.hex(F.call_function("substring", bits, (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return F.coalesce(F.getbit(byte.cast("int"), F.pmod(at, F.lit(8)).cast("int")) == 1, F.lit(False))


def _running(values: Column) -> Column:
    """Running totals of an array of numbers. Runs of bounded length are added up by
    themselves, so that a text with very many matches doesn't take quadratic time."""
    def totals(run: Column) -> Column:
        return F.aggregate(run, F.array().cast("array<int>"), lambda done, v: F.concat(
            done, F.array(v + F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)))))

    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / RUN).cast("int")),
                       lambda i: totals(F.slice(values, i * RUN + 1, F.lit(RUN))))
    return let(runs, lambda runs: let(
        totals(F.transform(runs, lambda run: F.element_at(run, -1))),
        lambda before: F.flatten(F.transform(runs, lambda run, i: F.transform(
            run, lambda v: v + F.when(i > 0, F.get(before, i - 1)).otherwise(0))))))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule's matches: what lies between matches and the matches themselves, added up."""
    pattern = F.lit(rule.pattern)
    none = F.array().cast(f"array<{_SPAN}>")

    def placed(matches: Column) -> Column:
        gaps = F.transform(F.call_function("split", text, pattern, F.lit(-1)), F.char_length)
        lengths = F.transform(matches, F.char_length)
        groups = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
        rows = F.arrays_zip(_running(F.zip_with(F.slice(gaps, F.lit(1), F.size(lengths)), lengths, lambda a, b: a + b)).alias("end"),
                            lengths.alias("length"), groups.alias("value"))
        good = F.filter(rows, lambda r: F.char_length(r["value"]) >= rule.least)
        return F.transform(good, lambda r: F.struct(
            (r["end"] - r["length"]).alias("start"), F.lit(rank).alias("rank"), r["end"].alias("end"),
            F.lit(rule.kind).alias("kind"))).cast(f"array<{_SPAN}>")

    return let(F.regexp_extract_all(text, pattern, F.lit(0)),
               lambda matches: F.when(F.size(matches) > 0, placed(matches)).otherwise(none))


def find_secrets(spark: SparkSession, documents: DataFrame, rules: Sequence[Rule] = RULES,
                 text_column: str = "text", spans_column: str = "spans") -> DataFrame:
    """Add ``spans_column``: kind, start and end (exclusive, in code points) of every secret.

    Spans are sorted by start, then by the order of the rules. Those of one rule don't overlap;
    those of different rules may. Null and empty texts have none. All rows are kept, repeated
    ones and null ids too, and all columns but an existing one called ``spans_column``. Texts of
    any length are searched whole. The index is written below the session's checkpoint folder.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    grams = sorted({gram for query in queries.values() for clause in query for branch in clause for gram in branch})
    index = build_index(spark, documents, grams, text_column)
    bitmaps = kept(spark, _bitmaps(candidates(spark, index, rules)), "secret-candidates")

    names = [c for c in documents.columns if c != spans_column]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), F.xxhash64(text_column).alias("_key"))
    rows = rows.withColumn("_bucket", F.pmod("_key", F.lit(BITMAPS))).join(F.broadcast(bitmaps), "_bucket", "left")
    text = F.coalesce(F.col(f"_row.`{text_column}`"), F.lit(""))
    none = F.array().cast(f"array<{_SPAN}>")
    spans = [F.when(_marked(F.col("_bits"), F.col("_key"), rule.kind), _spans(text, rule, rank)).otherwise(none)
             if queries[rule.kind] else _spans(text, rule, rank) for rank, rule in enumerate(rules)]
    found = F.transform(F.array_sort(F.flatten(F.array(*spans))), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return rows.select(*[F.col(f"_row.`{c}`").alias(c) for c in names], found.alias(spans_column))
