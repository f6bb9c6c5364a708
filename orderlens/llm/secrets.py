"""Secret scan: fixed patterns, and long strings that look random rather than written.

Two character Markov models, one of random strings and one of ordinary
identifiers, give each character after its predecessor a probability. A long
string whose log-likelihood ratio speaks for the random model by more than
``MIN_RATIO`` is reported beside what the patterns find. Both models are
trained from labelled samples; for a corpus, the ordinary ones are its own long
words and the random ones are hashes in the alphabets that keys use.

Everything is a column expression over the text, positions included: a pattern
splits the text into what lies between its matches, and the lengths add up.

Defined results: a null or empty text has no spans; repeated rows are scanned
alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import documents, let

#: Kinds in the order in which spans with the same start are listed: pattern, group with the value, its least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}"
#: Natural logarithm of the odds a string must have to be reported: a million to one.
MIN_RATIO = 13.8
#: Code points from + to z hold every character of LONG_STRING.
FIRST, SPAN = ord("+"), ord("z") - ord("+") + 1
ALPHABET = 66
#: Weight of the single characters' frequencies, in sightings of a pair.
LEAN = 20


def found(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost matches that do not overlap, as ``start, end, value`` in code points, values under ``least`` dropped."""
    steps = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    spans = F.aggregate(
        F.filter(steps, lambda s: s["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out")),
        lambda acc, s: F.struct(
            (acc["at"] + F.length(s["gap"]) + F.length(s["hit"])).alias("at"),
            F.concat(
                acc["out"],
                F.array(F.struct(
                    (acc["at"] + F.length(s["gap"])).alias("start"),
                    (acc["at"] + F.length(s["gap"]) + F.length(s["hit"])).alias("end"),
                    s["value"].alias("value"),
                )),
            ).alias("out"),
        ),
        lambda acc: acc["out"],
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    kept = F.filter(spans, lambda s: F.length(s["value"]) >= least)
    return F.when(F.rlike(text, F.lit(pattern)), kept).otherwise(none)


def _of_kind(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _pairs(string: Column) -> Column:
    """Each character with the one after it, in one pass over the string."""
    return F.regexp_extract_all(string, F.lit("(?=(..))"), F.lit(1))


def fit_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of a character after another, from ``string, is_random`` samples.

    The table has one entry for each pair of characters, so its size is fixed. Pairs
    seldom seen lean on how frequent the second character is by itself.
    """
    pairs = (
        samples.select("is_random", F.explode(_pairs(F.col("string"))).alias("pair"))
        .groupBy("pair").agg(F.count_if(~F.col("is_random")), F.count_if("is_random")).collect()
    )
    inside = range(FIRST, FIRST + SPAN)
    seen = {(ord(p[0]), ord(p[1])): n for p, *n in pairs if ord(p[0]) in inside and ord(p[1]) in inside}
    logs = []
    for model in (0, 1):
        before, after = Counter(), Counter()
        for (a, b), n in seen.items():
            before[a] += n[model]
            after[b] += n[model]
        total = sum(after.values())
        alone = {b: (after[b] + 1) / (total + ALPHABET) for b in inside}
        logs.append([log((seen.get((a, b), (0, 0))[model] + LEAN * alone[b]) / (before[a] + LEAN)) for a in inside for b in inside])
    return [random - ordinary for ordinary, random in zip(*logs)]


def randomness(string: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a string: above 0 it is more likely random than ordinary."""
    table = F.expr("array(" + ",".join(f"{x:.3f}D" for x in ratios) + ")")
    code = lambda pair: (F.ascii(pair) - FIRST) * SPAN + F.ascii(F.substring(pair, 2, 1)) - FIRST
    return F.aggregate(_pairs(string), F.lit(0.0), lambda total, pair: total + F.get(table, code(pair)))


def corpus_samples(docs: DataFrame) -> DataFrame:
    """Labelled samples from a corpus: its own long words without what the patterns find, and a few hashes a document."""
    text = F.col("text")
    for pattern, _, _ in PATTERNS.values():
        text = F.regexp_replace(text, pattern, " ")
    ordinary = docs.select(F.explode(F.regexp_extract_all(text, F.lit("[A-Za-z0-9+/_=-]{12,}"), F.lit(0))).alias("string"), F.lit(False).alias("is_random"))
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    random = docs.select(F.explode(F.array(digest, F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(digest)), "+/", "-_"))).alias("string"), F.lit(True).alias("is_random"))
    return ordinary.union(random)


def scan(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``doc_id``, the spans of each pattern, and those only the models find (``random``)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = docs.select(
        "doc_id",
        *[found(text, *how).alias(kind) for kind, how in PATTERNS.items()],
        found(text, LONG_STRING).alias("long"),
    )
    known = F.concat(*[F.col(kind) for kind in PATTERNS])
    free = F.filter("long", lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return spans.select("doc_id", *PATTERNS, F.filter(free, lambda s: randomness(s["value"], ratios) > MIN_RATIO).alias("random"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = documents(spark, tables_dir)
    spans = scan(docs, fit_ratio(corpus_samples(docs)))
    known = F.concat(*[_of_kind(F.col(kind), rank, kind) for rank, kind in enumerate(PATTERNS)])
    every = F.concat(known, _of_kind(F.col("random"), len(PATTERNS), "random"))
    return spans.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(every).alias("spans"),
    )
