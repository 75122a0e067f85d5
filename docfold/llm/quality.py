"""Judge texts by rules that vote, weighted by how accurate each rule turns out to be.

No single rule tells good text from junk, and an all-must-pass filter throws away
good text with one odd feature.  Here each rule votes for good, for bad, or
abstains.  Expectation-maximisation then estimates, without any labels, how often
each rule votes each way on good texts and on each kind of bad ones, from how the rules
agree over the whole corpus; Bayes' rule turns a text's votes into the probability that
it is good.

Texts are bad in different ways, and a rule sees only some of them: junk full of symbols
repeats nothing.  So there is one kind of bad text for each rule, the kind that it is made
to find.  With a single kind for all, the most frequent flaw would take it, and
the rules for other flaws would count for nothing.  That a rule finds its own kind and
seldom calls good texts bad is a prior belief, which the votes of the other rules can outweigh.

The estimation needs only the number of texts for each combination of votes.  There
are at most ``3 ** len(RULES)`` of those, whatever the size of the corpus.

To abstain is an answer too: a rule may do so more often on one kind of text.

A null text is an empty one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.llm.words import WORD

ROUNDS = 100
CHANGE = 1e-6  # the rounds end early once the share of good texts moves by no more
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")
VOTES = (-1, 0, 1)  # bad, abstains, good
# The estimation starts from this belief in texts that some rule calls bad, and in all others.
FIRST_BELIEF = (0.1, 0.9)
# The prior belief in each rule weighs as much as this share of all texts.
TRUST = 0.1


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0).cast("byte")


# name: (votes bad when, votes good when), over the columns of ``text_statistics``.
RULES = {
    "word_length": lambda: _vote((_share("word_chars", "n_words") > 14) | (_share("word_chars", "n_words") < 2),
                                 _share("word_chars", "n_words").between(3, 9)),
    "symbols": lambda: _vote(_share("n_symbols", "n_words") > 0.1, _share("n_symbols", "n_words") < 0.02),
    "repeated_words": lambda: _vote(_share("n_repeat_words", "n_words") > 0.3,
                                    _share("n_repeat_words", "n_words") < 0.15),
    "repeated_lines": lambda: _vote(_share("n_dup_lines", "n_lines") > 0.3, F.lit(False)),
    "capitals": lambda: _vote(_share("n_capitals", "word_chars") > 0.3, _share("n_capitals", "word_chars") < 0.1),
}


def _repeated_positions(words: Column) -> Column:
    """How many words stand in a 3-word window that occurs twice or more in the text.

    Windows are compared by a 64-bit hash: sorted, equal ones are neighbours.
    """
    windows = F.sort_array(F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
                                 i.alias("at"))))

    def again(ordered: Column) -> Column:
        starts = F.sort_array(F.transform(
            F.filter(F.transform(ordered, lambda w, i: F.struct(
                w["at"].alias("at"),
                (w["hash"].eqNullSafe(F.get(ordered, i - 1)["hash"])
                 | w["hash"].eqNullSafe(F.get(ordered, i + 1)["hash"])).alias("again"))), lambda w: w["again"]),
            lambda w: w["at"]))
        # Each window covers three words, or as many as come before the next window.
        covered = lambda sorted_starts: F.aggregate(
            sorted_starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n")))["n"]
        return F.transform(F.array(starts), covered)[0]

    return F.transform(F.array(windows), again)[0]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus the counts that the rules use, each over the whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_lines``,
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words`` (words in
    3-word windows found twice or more) and ``n_capitals``.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD))
    statistics = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_positions(F.col("_words")).cast("long").alias("n_repeat_words"), count(r"\p{Lu}").alias("n_capitals"))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in STATISTICS]
    # As the output of a generator the counts are computed once, also where a later filter uses them.
    return (docs.withColumns({"_words": F.regexp_extract_all(value, F.lit(WORD), F.lit(0)), "_lines": lines})
            .select(*others, F.inline_outer(F.array(statistics))))


def _rates(patterns: list[tuple[tuple[int, ...], int]], beliefs: list[list[float]], rule: int) -> dict[int, list[float]]:
    """How often a rule votes each way on good texts (first) and on each rule's kind of bad ones."""
    kinds = range(len(beliefs[0]))
    # One more text of each kind, its votes spread evenly, so that no rate is 0.
    counts = {vote: [1 / len(VOTES) for _ in kinds] for vote in VOTES}
    for (pattern, texts), belief in zip(patterns, beliefs):
        for kind in kinds:
            counts[pattern[rule]][kind] += texts * belief[kind]
    trust = TRUST * sum(texts for _, texts in patterns)
    rates: dict[int, list[float]] = {vote: [] for vote in VOTES}
    for kind in kinds:
        bad, others = counts[-1][kind], counts[0][kind] + counts[1][kind]
        found, trusted = (trust if kind == rule + 1 else 0), (trust if kind in (0, rule + 1) else 0)
        rates[-1].append((bad + found) / (bad + others + trusted))
        for vote in (0, 1):
            rates[vote].append((1 - rates[-1][kind]) * counts[vote][kind] / others)
    return rates


def _first_belief(pattern: tuple[int, ...]) -> list[float]:
    """The belief that a text is good, then that it is of each rule's kind: of those that call it bad, or of any."""
    good = FIRST_BELIEF[-1 not in pattern]
    suspects = [vote == -1 or -1 not in pattern for vote in pattern]
    return [good, *((1 - good) * suspect / sum(suspects) for suspect in suspects)]


def estimate_beliefs(patterns: list[tuple[tuple[int, ...], int]]) -> list[float]:
    """The probability that a text is good for each of ``patterns``: (vote of each rule, number of texts)."""
    total = sum(texts for _, texts in patterns)
    beliefs = [_first_belief(pattern) for pattern, _ in patterns]
    for _ in range(ROUNDS):
        sizes = [1 + sum(texts * belief[kind] for (_, texts), belief in zip(patterns, beliefs))
                 for kind in range(len(beliefs[0]))]
        rates = [_rates(patterns, beliefs, rule) for rule in range(len(patterns[0][0]))]
        before, beliefs = beliefs, []
        for pattern, _ in patterns:
            weights = [size * math.prod(rate[vote][kind] for rate, vote in zip(rates, pattern))
                       for kind, size in enumerate(sizes)]
            beliefs.append([weight / sum(weights) for weight in weights])
        moved = sum(texts * (new[0] - old[0]) for (_, texts), new, old in zip(patterns, beliefs, before))
        if abs(moved) <= CHANGE * total:
            break
    return [belief[0] for belief in beliefs]


def estimate_quality(votes: DataFrame) -> Column:
    """The probability that a text is good, as a function of the columns of ``votes`` (-1, 0 or 1 each).

    The counts of vote combinations, a few hundred at most, are fetched; the rounds need nothing else.
    """
    rules = votes.columns
    patterns = [(tuple(row[:-1]), row[-1]) for row in votes.groupBy(*rules).agg(F.count(F.lit(1))).collect()]
    if not patterns:
        return F.lit(FIRST_BELIEF[1])
    entries = [F.lit(x) for pattern, good in zip((p for p, _ in patterns), estimate_beliefs(patterns))
               for x in (",".join(map(str, pattern)), good)]
    return F.element_at(F.create_map(*entries), F.concat_ws(",", *[F.col(rule).cast("string") for rule in rules]))


def judge_quality(measured: DataFrame) -> DataFrame:
    """``measured``, which has the text statistics, plus ``quality``: the probability that the text is good.

    The statistics are read twice: once to count the votes over all texts, once to judge.
    """
    voted = measured.withColumns({f"_{name}": rule() for name, rule in RULES.items()})
    names = [f"_{name}" for name in RULES]
    return voted.withColumn("quality", estimate_quality(voted.select(*names))).drop(*names)


def likely_good() -> Column:
    """Whether a judged text is at least as likely good as bad."""
    return F.col("quality") >= 0.5


def worth_keeping() -> Column:
    """Whether a judged text passes: it has words enough, does not mostly repeat itself, and is likely good."""
    return ~fails_outright() & likely_good()


def fails_outright() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
