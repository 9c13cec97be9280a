"""Rules that reject poor documents, learned as a decision list.

Each document is described by a few statistics. Sequential covering finds one
rule after another: it adds threshold conditions that single out documents
labelled poor (grow), takes back those that do not hold on documents set aside
(prune), and leaves out what the rule covers before it seeks the next. The
rules come out in order, as readable conditions and as one Spark expression.

Everything is built-in DataFrame functions. A growing step counts labels per
statistic and threshold in one aggregate, whose result has a fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Thresholds tried for each statistic, and limits of the list.
THRESHOLDS = 40
MOST_CONDITIONS = 3
MOST_RULES = 12
# Share of poor documents among those that a rule covers, in the part set aside.
PRECISION = 0.9


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        return _let(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
                    lambda ranked: _let(
                        F.transform(F.filter(ranked, lambda x, k: (F.get(ranked, k - 1)["h"] == x["h"])
                                             | (F.get(ranked, k + 1)["h"] == x["h"])), lambda x: x["i"]),
                        lambda at: F.size(F.array_distinct(F.concat(
                            at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2))))))

    return F.when(F.size(words) < 4, 0).otherwise(_let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and counts of each text: words, their characters, symbols, lines, repeats, letters.

    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit("[!?]")).cast("long").alias("n_calls"))


def _shares() -> dict[str, Column]:
    """What rules look at: figures that do not depend on a text's length."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"word_length": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
            "calls_per_word": F.col("n_calls") / words, "capital_share": F.col("n_capitals") / chars,
            "repeated_share": F.col("n_repeat_words") / words, "distinct_share": F.col("n_distinct_words") / words,
            "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))}


@dataclass(frozen=True)
class Condition:
    """A statistic at or above a threshold, or below it."""

    statistic: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = _shares()[self.statistic]
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _all_hold(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.holds() for c in rule), F.lit(True))


def _any_holds(rules: list[Rule]) -> Column:
    return reduce(lambda a, b: a | b, map(_all_hold, rules), F.lit(False))


def _counted(rows: DataFrame, thresholds: dict[str, list[float]]) -> dict[Condition, tuple[int, int, int, int]]:
    """Poor and good documents that each condition covers, in the growing part and in the one set aside."""
    def place(value: Column, cuts: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value))

    places = F.array(*[F.struct(F.lit(name).alias("name"), place(value, thresholds[name]).alias("place"))
                       for name, value in _shares().items() if thresholds[name]])
    counts = (rows.select("poor", "aside", F.explode(places).alias("at")).groupBy("at.name", "at.place")
              .agg(*[F.count_if((F.col("poor") == p) & (F.col("aside") == a)).alias(f"c{int(a)}{int(not p)}")
                     for a in (False, True) for p in (True, False)]).collect())
    out = {}
    for name, cuts in thresholds.items():
        own = [(r.place, (r.c00, r.c01, r.c10, r.c11)) for r in counts if r.name == name]
        for k, cut in enumerate(cuts):
            for above in (True, False):
                covered = [c for place, c in own if (place > k) == above]
                out[Condition(name, above, cut)] = tuple(map(sum, zip(*covered))) if covered else (0, 0, 0, 0)
    return out


def _next_rule(rows: DataFrame, thresholds: dict[str, list[float]], precision: float) -> Rule | None:
    base = rows.agg(F.count_if("poor"), F.count_if(~F.col("poor"))).first()
    rule, counts, before = (), [], (base[0], base[1])
    while len(rule) < MOST_CONDITIONS and before[0] and before[1]:
        found = _counted(rows.where(_all_hold(rule)), thresholds)
        start = log2(before[0] / sum(before))
        gain = {c: p * (log2(p / (p + n)) - start) for c, (p, n, _, _) in found.items() if p}
        best = max(gain, key=lambda c: (gain[c], str(c)), default=None)
        if best is None or gain[best] <= 0:
            break
        rule, before = (*rule, best), found[best][:2]
        counts.append(found[best][2:])
    worth = [(p - n) / (p + n) if p + n else -1.0 for p, n in counts]
    if not worth or max(worth) < 2 * precision - 1:
        return None
    return rule[:worth.index(max(worth)) + 1]


def learn_rules(statistics: DataFrame, labels: DataFrame, precision: float = PRECISION) -> list[Rule]:
    """Rules that find documents labelled 0 in ``labels.quality``, the most telling first.

    A third of the labelled documents, chosen by the hash of doc_id, is set
    aside for pruning. A rule joins the list if at least ``precision`` of what
    it covers there is poor. Without labels of both kinds there are no rules.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", (F.col("quality") == 0).alias("poor"))
    rows = stored(statistics.join(known, "doc_id")
                  .withColumn("aside", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "labelled-statistics")
    steps = [(i + 0.5) / THRESHOLDS * 2 for i in range(THRESHOLDS // 2)]
    cuts = rows.groupBy("poor").agg(*[F.percentile_approx(value, steps).alias(name) for name, value in _shares().items()]).collect()
    thresholds = {name: sorted({x for r in cuts for x in r[name] or []}) for name in _shares()}
    rules: list[Rule] = []
    while len(cuts) == 2 and len(rules) < MOST_RULES:
        rule = _next_rule(rows.where(~_any_holds(rules)), thresholds, precision)
        if rule is None:
            break
        rules.append(rule)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list: false at the first rule that holds, true if none does."""
    listed = F.when(F.lit(False), True)
    for rule in rules:
        listed = listed.when(_all_hold(rule), False)
    return listed.otherwise(True)


def judge_documents(docs: DataFrame, labels: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``text_statistics`` of each row of ``docs``, with base_failed and kept.

    ``base_failed`` marks texts with fewer than 50 words or with more than half
    of their words in repeated windows, null and empty ones included. ``kept``
    is false for these and for what the learned rules reject.
    """
    statistics = stored(text_statistics(docs), "text-statistics")
    rules = learn_rules(statistics, labels, precision)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))
