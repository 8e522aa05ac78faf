"""Readable quality rules learned from labelled documents.

Sequential covering: a rule is grown by adding the threshold that best separates junk from
clean documents until it covers junk alone, pruned back on documents it was not grown on,
and kept if it is still precise there. The junk it covers is set aside and the next rule is
grown for the rest. The result is an ordered list, emitted as one conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from shelfdocs.llm.tables import materialise, on_workers
from shelfdocs.llm.text_statistics import text_statistics

#: Labelled documents that rules are learned from, picked by a hash of their id.
LABELLED_ROWS = 50_000
#: Share of junk among the held-back documents that a kept rule covers, at least.
LEAST_PRECISION = 0.9
LEAST_COVERED = 3
MOST_CONDITIONS = 4
THRESHOLDS = 32

#: Shares that rules put thresholds on: a count and what it is divided by, or none for thousandths.
SHARES: dict[str, tuple[str, str | None]] = {
    "symbols per word": ("n_symbols", "n_words"),
    "repeated words": ("n_repeat_words", "n_words"),
    "repeated lines": ("n_dup_lines", "n_lines"),
    "variety": ("variety", None),
    "words in capitals": ("n_upper", "n_words"),
    "words with trailing marks": ("n_punctuated", "n_words"),
    "characters per word": ("word_chars", "n_words"),
    "digits per character": ("n_digits", "word_chars"),
}


@dataclass(frozen=True)
class Condition:
    """A share that is at least, or at most, a threshold."""

    share: str
    at_least: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        found = values[self.share]
        return found >= self.threshold if self.at_least else found <= self.threshold

    def column(self) -> Column:
        found = share_column(self.share)
        return found >= self.threshold if self.at_least else found <= self.threshold

    def __str__(self) -> str:
        return f"{self.share} {'>=' if self.at_least else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def share_column(name: str) -> Column:
    part, whole = SHARES[name]
    return F.col(part) / (F.greatest(F.col(whole), F.lit(1)) if whole else F.lit(1000))


def covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    covered = np.ones(len(next(iter(values.values()))), bool)
    for condition in rule:
        covered &= condition.holds(values)
    return covered


def _grow(values: dict[str, np.ndarray], junk: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until no clean document is left."""
    rule: list[Condition] = []
    covered = np.ones(len(junk), bool)
    while len(rule) < MOST_CONDITIONS and (covered & ~junk).any():
        bad, total = (covered & junk).sum(), covered.sum()
        before, best = np.log2(max(bad, 0.5) / total), (1e-9, None)
        for share, found in values.items():
            for threshold in np.unique(np.quantile(found[covered], np.linspace(0, 1, THRESHOLDS))).tolist():
                for at_least in (True, False):
                    condition = Condition(share, at_least, threshold)
                    inside = covered & condition.holds(values)
                    hit = (inside & junk).sum()
                    if hit:
                        gain = hit * (np.log2(hit / inside.sum()) - before)
                        if gain > best[0]:
                            best = (gain, condition)
        if best[1] is None:
            break
        rule.append(best[1])
        covered &= best[1].holds(values)
    return tuple(rule)


def _worth(rule: Rule, values: dict[str, np.ndarray], junk: np.ndarray) -> float:
    covered = covers(rule, values)
    return ((covered & junk).sum() - (covered & ~junk).sum()) / max(covered.sum(), 1)


def learn_rules(values: dict[str, np.ndarray], junk: np.ndarray) -> list[Rule]:
    """An ordered list of rules that cover junk, from shares and labels row by row."""
    held_back = np.arange(len(junk)) % 3 == 2
    rules, left = [], np.ones(len(junk), bool)
    while (left & junk & ~held_back).sum() >= LEAST_COVERED:
        grow, prune = left & ~held_back, left & held_back
        rule = _grow({k: v[grow] for k, v in values.items()}, junk[grow])
        if not rule:
            break
        rest = {k: v[prune] for k, v in values.items()}
        # The shortest of the equally good beginnings of the rule.
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: (_worth(r, rest, junk[prune]), -len(r)))
        both = covers(rule, values) & left
        if (both & junk).sum() < LEAST_COVERED or (both & junk).sum() < LEAST_PRECISION * both.sum() or \
                (both & held_back & junk).sum() < LEAST_PRECISION * (both & held_back).sum():
            break
        # Of two thresholds on the same side of a share, the later one is the stricter.
        rules.append(tuple({(c.share, c.at_least): c for c in rule}.values()))
        left &= ~both
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The first rule that calls a document junk, as text; null where none does."""
    found = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        found = found.when(holds, F.lit(" and ".join(map(str, rule))))
    return found


def apply_quality_rules(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge documents by fixed limits and by rules learned from ``labels`` (doc_id, quality).

    Returns doc_id, the counts of ``text_statistics``, ``base_failed`` (under 10 words, or
    over a fifth of them in repeated five-word runs), ``rule`` (the first learned rule that
    the document breaks) and ``kept``. Quality 0 is junk, 1 is clean; rows with another or no
    quality are not learned from, and without any junk there is no rule. Null and empty texts
    have no words and fail. Repeated doc_ids give a row each. An empty table gives an empty
    result.
    """
    counted = materialise(
        on_workers(docs).select(F.col(id_col).alias("doc_id"), text_statistics(F.col(text_col)).alias("counts"))
        .select("doc_id", "counts.*"), "text-statistics")
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, labelled_rows / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    rows = (counted.where("n_words > 0").join(picked, "doc_id")
            .select("doc_id", "quality", *(share_column(name).alias(name) for name in SHARES))
            .orderBy(F.xxhash64("doc_id"), *SHARES).toPandas())
    rules = learn_rules({name: rows[name].to_numpy(float) for name in SHARES}, rows["quality"].to_numpy() == 0)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed).withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
