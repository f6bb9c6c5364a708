"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it. The verdict does not depend on the
order of the rules, but the work does: each rule's cost (seconds a document)
and selectivity (share rejected) are measured on a sample, and the rules run
in the order of rejections per second, so that most rejected documents never
reach the slow rules.

Defined results: a null or blank text has no words and is rejected for having
too few; repeated rows are judged alike; an empty table keeps the declared
order of the rules and gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import WORD, documents, let, stored, word_count, words

#: Words in a window of the repetition measure.
WINDOW = 5


def word_chars(text: Column) -> Column:
    """Code points in words."""
    return F.coalesce(F.length(F.array_join(words(text), "")), F.lit(0)).cast("long")


def symbols(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long")


def capitals(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\p{Lu}")), F.lit(0)).cast("long")


def _filled_lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.rlike(line, F.lit(WORD)))


def lines(text: Column) -> Column:
    """Lines with a word."""
    return F.size(_filled_lines(text)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(_filled_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(text: Column) -> Column:
    """Words in windows of five consecutive words that occur twice or more in the text.

    Windows are compared by a 64-bit hash. Texts without a repeated window, the
    great majority, are done after one pass; in the others the windows are sorted
    by hash, those with an equal neighbour are repeats, and the words they cover
    are counted in the order of their positions.
    """

    def shifted(x: Column, by: int) -> Column:
        return F.slice(x, F.lit(1 + by), F.greatest(F.size(x) - (WINDOW - 1), F.lit(0)))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(x: Column) -> Column:
            nothing = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
            near = F.arrays_zip(
                x.alias("own"),
                F.concat(nothing, F.slice(x, F.lit(1), F.size(x) - 1)).alias("before"),
                F.slice(x, F.lit(2), F.size(x)).alias("after"),
            )
            repeats = F.filter(near, lambda n: n["own"]["h"].eqNullSafe(n["before"]["h"]) | n["own"]["h"].eqNullSafe(n["after"]["h"]))
            return F.array_sort(F.transform(repeats, lambda n: n["own"]["i"]))

        return F.aggregate(
            let(ordered, starts),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda seen, at: F.struct(
                (at + WINDOW).alias("end"), (seen["n"] + at + WINDOW - F.greatest(seen["end"], at)).alias("n")
            ),
            lambda seen: seen["n"],
        )

    def windows(x: Column) -> Column:
        return F.transform(F.arrays_zip(*[shifted(x, by) for by in range(WINDOW)]), lambda window: F.xxhash64(window))

    repeats = let(
        let(words(text), windows),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
    )
    return repeats.cast("long")


#: What rules can ask of a text.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": word_chars,
    "n_symbols": symbols,
    "n_capitals": capitals,
    "n_lines": lines,
    "n_dup_lines": duplicate_lines,
    "n_repeat_words": repeated_words,
}


#: Measures that are listed for every document.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """``rejects`` gets the measures named in ``needs``, in that order."""

    name: str
    needs: tuple[str, ...]
    rejects: Callable[..., Column]

    def over(self, measured: Mapping[str, Column]) -> Column:
        return self.rejects(*[measured[x] for x in self.needs])

    def on(self, text: Column) -> Column:
        return self.rejects(*[MEASURES[x](text) for x in self.needs])


RULES = (
    Rule("few_words", ("n_words",), lambda n: n < 10),
    Rule("repeated_words", ("n_repeat_words", "n_words"), lambda r, n: 100 * r > 20 * n),
    Rule("symbols", ("n_symbols", "n_words"), lambda s, n: 10 * s > n),
    Rule("capitals", ("n_capitals", "word_chars"), lambda c, n: 10 * c > 4 * n),
    Rule("repeated_lines", ("n_dup_lines", "n_lines"), lambda d, n: 10 * d > 4 * n),
)


def plan_cascade(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000) -> list[Rule]:
    """The rules by rejections per second, measured on about ``sample_rows`` documents."""
    rows = docs.count()
    if not rows:
        return list(rules)
    part = min(1.0, sample_rows / rows)
    sample = stored(docs.select("text").sample(part, seed=7), "quality-sample")

    def measured(rejects: Column) -> tuple[float, float]:
        """The share rejected, and the shorter of two runs, since the first one also compiles the plan."""
        job, seconds = sample.agg(F.coalesce(F.avg(rejects.cast("int")), F.lit(0.0))), []
        for _ in range(2):
            start = time.perf_counter()
            share = job.first()[0]
            seconds.append(time.perf_counter() - start)
        return share, min(seconds)

    idle = measured(F.length("text") < 0)[1]  # what any job takes
    value = {}
    for rule in rules:
        rejected, seconds = measured(rule.on(F.col("text")))
        value[rule.name] = rejected / max(seconds - idle, 0.001)
    return sorted(rules, key=lambda rule: -value[rule.name])


def rejected_by(ordered: Sequence[Rule], text: Column) -> Column:
    """The first rule in order that rejects the text; later ones aren't evaluated. Null: kept."""
    return F.coalesce(*[F.when(rule.on(text), F.lit(rule.name)) for rule in ordered])


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents, with all their columns, that no rule rejects."""
    return docs.filter(rejected_by(plan_cascade(docs, rules), docs["text"]).isNull())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the reported measures and the verdict of the cascade.

    What no column reports is measured only for documents that the earlier rules let through.
    """
    docs = documents(spark, tables_dir)
    return measured_quality(docs, plan_cascade(docs))


def measured_quality(docs: DataFrame, ordered: Sequence[Rule]) -> DataFrame:
    measured = docs.select("doc_id", "text", *[MEASURES[name](F.col("text")).alias(name) for name in REPORTED])
    own = {name: F.col(name) if name in REPORTED else measure(F.col("text")) for name, measure in MEASURES.items()}
    base = {rule.name: rule.over(own) for rule in RULES if rule.name in ("few_words", "repeated_words")}
    first = F.coalesce(*[F.when(rule.over(own), F.lit(rule.name)) for rule in ordered])
    return measured.select(
        "doc_id", *REPORTED,
        (base["few_words"] | base["repeated_words"]).alias("base_failed"), first.isNull().alias("kept"),
    )
