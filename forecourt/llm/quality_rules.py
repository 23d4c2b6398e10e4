"""Quality rules learned as a decision list over text statistics.

The statistics and the verdicts are DataFrame expressions. Learning looks at
labelled documents only as counts per cell of a grid of thresholds, so what
reaches the driver is bounded by the grid. Rules are found one after another:
a rule grows by the threshold with the best information gain until it covers almost only bad
texts, is pruned on texts that it did not grow on, and what it covers is
set aside before the next one. The list is a single conditional expression that people can read.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.common import materialise

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Thresholds per feature; the grid has at most (CUTS + 1) cells along each of the five features.
CUTS = 12
MOST_RULES = 12
MOST_CONDITIONS = 4
LEAST_PRECISION = 0.9
LEAST_COVERED = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_positions(windows: Column) -> Column:
    """Sorted positions of the hashes that an array holds more than once."""
    bits = F.length(F.bin(F.size(windows)))

    def value(packed: Column) -> Column:
        return F.call_function("shiftrightunsigned", packed, bits)

    # Hash and position share one long, so sorting longs brings equal hashes together.
    packed = F.sort_array(F.transform(windows, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(
        i.cast("long"))))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def flagged(rows: Column) -> Column:
        same = F.zip_with(rows, F.slice(rows, 2, F.size(rows)), lambda a, b: F.coalesce(value(a) == value(b), F.lit(False)))
        return _let(same, lambda same: F.filter(F.transform(rows, lambda x, i: F.when(
            F.get(same, i) | F.coalesce(F.get(same, i - 1), F.lit(False)), x.bitwiseAND(low))), lambda x: x.isNotNull()))

    return F.sort_array(_let(packed, flagged))


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once, each word counted once."""
    def of(windows: Column) -> Column:
        covered = _let(_repeated_positions(windows), lambda at: F.aggregate(
            F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))),
            F.lit(0).cast("long"), lambda total, one: total + one))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(covered)

    def windows(words: Column) -> Column:
        count = F.size(words) - 2
        pairs = F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.xxhash64(a, b))
        return F.zip_with(pairs, F.slice(words, 3, count), lambda a, b: F.xxhash64(a, b))

    return F.when(F.size(words) > 2, _let(windows(words), of)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words); all 0 for a null or blank text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACES, "") != "")
    words = F.array_remove(F.split(F.translate("text", SPACES, " " * len(SPACES)), " "), "")
    numbers = {"n_words": F.size("words"), "word_chars": F.length(F.translate("text", SPACES, "")),
               "n_symbols": F.length("text") - F.length(F.translate("text", SYMBOLS, "")),
               "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
               "n_repeat_words": _let(F.col("words"), _repeat_words)}
    return (docs.select("doc_id", text.alias("text")).select("doc_id", "text", words.alias("words"))
            .select("doc_id", *[c.cast("long").alias(name) for name, c in numbers.items()]))


FEATURES = {
    "n_words": "cast(n_words as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "cast(n_dup_lines as double)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """``feature`` lies above, or else not above, ``cut``."""

    feature: str
    above: bool
    cut: float

    def __str__(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.cut!r}D"


Rule = tuple[Condition, ...]
Cell = tuple[dict[str, float], int, int]


def _covered(rule: Rule, cells: list[Cell]) -> list[Cell]:
    return [c for c in cells if all((c[0][x.feature] > x.cut) == x.above for x in rule)]


def _counts(cells: list[Cell]) -> tuple[int, int]:
    return sum(c[1] for c in cells), sum(c[2] for c in cells)


def _grow(cells: list[Cell], cuts: dict[str, list[float]]) -> Rule:
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS:
        bad, good = _counts(cells)
        if not bad or not good:
            break
        best, gain = None, 1e-9
        for feature, values in cuts.items():
            for cut in values:
                above = _counts([c for c in cells if c[0][feature] > cut])
                for side, (b, g) in ((True, above), (False, (bad - above[0], good - above[1]))):
                    if b >= LEAST_COVERED:
                        gained = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good)))
                        if gained > gain:
                            best, gain = Condition(feature, side, cut), gained
        if best is None:
            break
        rule += (best,)
        cells = _covered((best,), cells)
    return rule


def _prune(rule: Rule, cells: list[Cell]) -> Rule:
    """The shortest beginning of a rule that is worth most on cells it did not grow on."""
    def worth(size: int) -> float:
        bad, good = _counts(_covered(rule[:size], cells))
        return (bad - good) / (bad + good + 1)
    return rule[:max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))] if rule else rule


def learn_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules that tell bad texts (``quality`` 0) from good ones (1), in order; none without both kinds of label."""
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    rows = statistics.join(known, "doc_id").select(
        "quality", (F.crc32(F.col("doc_id").cast("string")) % 3 == 0).alias("for_pruning"),
        *[F.expr(e).alias(name) for name, e in FEATURES.items()])
    shares = [k / (CUTS + 1) for k in range(1, CUTS + 1)]
    # Cut points lie where the rarer, bad texts do, and at zero.
    found = rows.where("quality = 0").agg(*[F.percentile_approx(name, shares, 1000).alias(name) for name in FEATURES]).first()
    if found[0] is None:
        return []
    cuts = {name: sorted({round(v, 4) for v in found[name]} | {0.0}) for name in FEATURES}
    # A value is stood for by the middle of its step between two cuts.
    steps = {name: sum((F.col(name) > cut).cast("int") for cut in cuts[name]) for name in FEATURES}
    counted = (rows.groupBy("for_pruning", *[s.alias(name) for name, s in steps.items()])
               .agg(F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") == 1).alias("good")).collect())

    def place(name: str, step: int) -> float:
        return cuts[name][step - 1] + 1e-9 if step else -1.0

    parts: dict[bool, list[Cell]] = {True: [], False: []}
    for r in counted:
        parts[r.for_pruning].append(({name: place(name, r[name]) for name in FEATURES}, r.bad, r.good))
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        rule = _prune(_grow(parts[False], cuts), parts[True])
        bad, good = (sum(x) for x in zip(*[_counts(_covered(rule, parts[p])) for p in (False, True)]))
        if not rule or bad < LEAST_COVERED or bad < LEAST_PRECISION * (bad + good):
            break
        rules.append(rule)
        for p, cells in parts.items():
            inside = {id(c) for c in _covered(rule, cells)}
            parts[p] = [c for c in cells if id(c) not in inside]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: false where a rule applies, else true."""
    branches = "".join(f" WHEN {' AND '.join(map(str, rule))} THEN false" for rule in rules)
    return F.expr(f"CASE{branches} ELSE true END") if rules else F.lit(True)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) for every document.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``quality``, where null is no label. A text of fewer than 50 words, or with more than half
    of its words in repeated three-word windows, fails the base rules and is not
    kept; the learned list judges the others. Without labels of both kinds every such text is kept. Null and blank texts have
    all statistics 0; an empty table gives an empty result.
    """
    statistics = materialise(text_statistics(docs))
    rules = learn_rules(statistics, labels)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))
