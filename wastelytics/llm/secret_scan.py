"""Secrets in documents: credentials, keys and tokens found by rules, in Spark's own functions.

Each rule is a regular expression. What a match must contain is derived from the expression as
a Boolean query over trigrams, such as ``aki and kia``. An inverted index lists the documents of
every trigram that occurs in a query; intersecting these lists names the documents that a rule
is then run on. A rule without mandatory trigrams runs on every document.
"""

from __future__ import annotations

from re import _constants as ops
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import samples


class Rule(NamedTuple):
    """``group`` of a match of ``pattern`` must have at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
]
RULES = [
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("login_in_url", r"://[^\s/:@]{1,100}:[^\s/@]{1,100}@"),
]

_FEW = 6  # a character class of so many members is tried member by member


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of which one must hold: sets of lower-case trigrams that a match contains.

    An empty set means that a match may do without any trigram. While the expression is walked,
    each way through it so far is kept as the last two characters, where known, and its trigrams.
    """

    def with_char(ways, char):
        out = set()
        for tail, grams in ways:
            text = tail + char.lower()
            out.add((text[-2:], grams | {text} if len(text) == 3 else grams))
        return out

    def unknown(ways):
        return {("", grams) for _, grams in ways}

    def walk(ways, nodes):
        for op, arg in nodes:
            if op is ops.LITERAL:
                ways = with_char(ways, chr(arg))
            elif op is ops.IN and len(arg) <= _FEW and all(kind is ops.LITERAL for kind, _ in arg):
                ways = set().union(*(with_char(ways, chr(code)) for _, code in arg))
            elif op is ops.SUBPATTERN:
                ways = walk(ways, arg[-1])
            elif op is ops.BRANCH:
                ways = set().union(*(walk(ways, branch) for branch in arg[1]))
            elif op is ops.MAX_REPEAT:
                least, most, body = arg
                for _ in range(min(least, 3)):
                    ways = walk(ways, body)
                if (least, most) == (0, 1):
                    ways = ways | walk(ways, body)
                elif most > min(least, 3):
                    ways = unknown(ways)
            elif op is not ops.AT:
                ways = unknown(ways)
        return ways

    found = {grams for _, grams in walk({("", frozenset())}, _parser.parse(pattern))}
    return sorted((g for g in found if not any(other < g for other in found)), key=sorted)


def _key() -> Column:
    """Names a document in the index. Two that share a key only get checked once too often."""
    return F.xxhash64("doc_id", "text")


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, key): the inverted index of ``trigrams`` over the texts of ``docs``, without regard to case."""
    terms = F.array(*[F.lit(t) for t in trigrams])
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(terms, lambda term: F.contains(text, term)))[0]
    return docs.select(_key().alias("key"), F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(key, kinds): the rules whose trigram query each document fulfils, those without a query left out."""
    wanted = []
    for rule in rules:
        query = trigram_query(rule.pattern)
        if all(query):
            wanted += [(rule.kind, n, len(grams), gram) for n, grams in enumerate(query) for gram in sorted(grams)]
    queries = docs.sparkSession.createDataFrame(wanted, "kind string, way int, size int, trigram string")
    listed = postings(docs, sorted({w[3] for w in wanted}) or [""]).join(F.broadcast(queries), "trigram")
    met = listed.groupBy("key", "kind", "way", "size").agg(F.count_distinct("trigram").alias("n")).where("n = size")
    return met.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def matches(text: Column, rule: Rule) -> Column:
    """array<struct<start, end>> of a rule's leftmost matches that don't overlap, in characters.

    The text between matches tells where they are: a match starts after all earlier pieces
    and matches.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda part: F.length(part)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda part: F.length(part)).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda part: F.length(part)).alias("held"),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["size"]
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(part["held"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda state: state["spans"])
    return F.when(F.regexp_like(text, pattern), spans).otherwise(none)


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` (at least doc_id and text) with secrets: array<struct<start, rank, end, kind>>.

    Places count characters from 0, the end is exclusive. Secrets are ordered by start, then by
    the rule's rank in ``rules``. Null and empty texts have none; repeated rows each keep their own.
    A column named secrets is replaced; all others stay.
    """
    found = candidates(docs, rules).select(F.col("key").alias("__key"), F.col("kinds").alias("__kinds"))
    rows = docs.drop("secrets").withColumn("__key", _key()).join(found, "__key", "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def of(rank: int, rule: Rule) -> Column:
        named = lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(rule.kind).alias("kind"))
        on = F.array_contains("__kinds", rule.kind) if all(trigram_query(rule.pattern)) else F.col("text").isNotNull()
        return F.when(on, F.transform(matches(F.col("text"), rule), named)).otherwise(none)

    return rows.withColumn("secrets", F.array_sort(F.concat(*[of(n, rule) for n, rule in enumerate(rules)]))).drop("__key", "__kinds")


def listing(secrets: Column) -> Column:
    """Secrets as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: how many of each base kind, and where all of them are."""
    found = find_secrets(samples.table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id", *[count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(listing(base), 256).alias("base_sha256"), listing(F.col("secrets")).alias("spans"),
    )
