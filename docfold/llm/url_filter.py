"""Decide from a URL alone whether its page is worth having.

Rules on hosts and paths come first.  URLs without a rule are judged by
gradient-boosted trees over lexical features: length, depth, share of digits,
character entropy, number of parameters, and for each of the host's suffixes how
common it is among all URLs and how often labelled URLs under it were blocked.  The
trees are trained on a sample of the labelled URLs; the URLs that the rules decide are such labels.

A null URL, or one without ``://``, has an empty host and path; it is judged like any
other.  Repeated URLs get equal verdicts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.session import cut_lineage

TRAINING_URLS = 20_000
SUFFIX_LABELS = 3  # suffix statistics cover the last one, two and three labels of a host
FEATURES = ["url_length", "host_length", "path_length", "depth", "host_labels", "digit_share", "entropy", "parameters",
            "parameter_length", "hyphens",
            *(f"{kind}_{n}" for n in range(1, SUFFIX_LABELS + 1) for kind in ("suffix_share", "suffix_blocked"))]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest of the ``(verdict, host/path)`` rules that fits columns ``host`` and ``path``: (rule, verdict).

    A rule fits its host and all hosts below it, if the URL's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):  # a longer rule overrides those before it
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy of a string's characters, in bits."""
    length = F.greatest(F.char_length(text), F.lit(1))
    share = lambda c: (F.char_length(text) - F.char_length(F.replace(text, c, F.lit("")))) / length
    return F.aggregate(F.array_distinct(F.filter(F.split(text, ""), lambda c: c != "")), F.lit(0.0),
                       lambda sum_, c: F.transform(F.array(share(c)), lambda p: sum_ - p * F.log2(p))[0])


def _suffix(n: int) -> Column:
    return F.substring_index("host", ".", -n)


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) plus the features that need no statistics, and the host's suffixes."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.withColumns({
        "url_length": F.char_length(url), "host_length": F.char_length("host"), "path_length": F.char_length("path"),
        "depth": F.regexp_count("path", F.lit("/[^/]")), "host_labels": F.regexp_count("host", F.lit(r"[^.]+")),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.char_length(url), F.lit(1)),
        "entropy": _entropy(url), "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "parameter_length": F.char_length(query), "hyphens": F.regexp_count("host", F.lit("-")),
        **{f"suffix_{n}": _suffix(n) for n in range(1, SUFFIX_LABELS + 1)}})


def _half() -> Column:
    """Which half of the URLs, 0 or 1, a URL belongs to."""
    return F.pmod(F.xxhash64(F.lit(4), "url"), F.lit(2))


def _suffix_statistics(urls: DataFrame) -> DataFrame:
    """(suffix, stats): how common each host suffix is among ``urls``, and the share of labelled ones that is blocked.

    ``blocked`` is null for URLs without a label.  The share is drawn towards one half, as if two more URLs
    disagreed, so that rare suffixes say little.  ``without_0`` and ``without_1`` are the share without one half.
    """
    suffixes = F.array_distinct(F.array(*[_suffix(n) for n in range(1, SUFFIX_LABELS + 1)]))
    total = urls.count()
    of_half = lambda half: F.when(F.col("half") == half, F.col("blocked"))
    share = lambda blocked, labelled: (F.coalesce(blocked, F.lit(0)) + 1) / (labelled + 2)
    return (urls.select(F.explode(suffixes).alias("suffix"), "blocked", _half().alias("half")).groupBy("suffix")
            .agg(F.struct((F.count(F.lit(1)) / max(total, 1)).alias("share"),
                          share(F.sum("blocked"), F.count("blocked")).alias("blocked"),
                          share(F.sum(of_half(1)), F.count(of_half(1))).alias("without_0"),
                          share(F.sum(of_half(0)), F.count(of_half(0))).alias("without_1")).alias("stats")))


def _with_suffix_statistics(urls: DataFrame, statistics: DataFrame, to_fit: bool = False) -> DataFrame:
    """``urls`` plus the suffix features; those ``to_fit`` trees on come from the half that a URL is not in.

    Statistics from the very URLs to fit would give their labels away.
    """
    for n in range(1, SUFFIX_LABELS + 1):
        stats = F.col(f"_stats_{n}")
        blocked = F.when(_half() == 0, stats["without_0"]).otherwise(stats["without_1"]) if to_fit else stats["blocked"]
        one = statistics.select(F.col("suffix").alias(f"suffix_{n}"), F.col("stats").alias(f"_stats_{n}"))
        urls = (urls.join(one, f"suffix_{n}", "left")
                .withColumn(f"suffix_share_{n}", F.coalesce(stats["share"], F.lit(0.0)))
                .withColumn(f"suffix_blocked_{n}", F.coalesce(blocked, F.lit(0.5)))
                .drop(f"_stats_{n}"))
    return urls


class UrlFilter:
    """Suffix statistics of all URLs, and trees learned from labelled ones."""

    def __init__(self, statistics: DataFrame | None, model: PipelineModel | None, default: float):
        self.statistics, self.model, self.default = statistics, model, default

    @classmethod
    def train(cls, urls: DataFrame, limit: int = TRAINING_URLS, seed: int = 3) -> UrlFilter:
        """Learn from ``urls`` (url, host, path, blocked 0, 1 or, without a label, null).

        All of them count for the suffix statistics; the trees are fitted on ``limit`` random labelled ones.
        With labels of one kind only, every URL gets that label.
        """
        order = F.xxhash64(F.lit(seed), "url")
        labelled = urls.where(F.col("blocked").isNotNull())
        sample = cut_lineage(lexical_features(labelled.select("url", "host", "path", F.col("blocked").cast("double")))
                             .orderBy(order, "url", "blocked").limit(limit))
        kinds = [row[0] for row in sample.select("blocked").distinct().collect()]
        if len(kinds) < 2:
            return cls(None, None, kinds[0] if kinds else 0.0)
        statistics = cut_lineage(_suffix_statistics(urls))
        rows = cut_lineage(_with_suffix_statistics(sample, statistics, to_fit=True))
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        # Both labels weigh the same in sum: what the features say nothing about is not blocked for being like most.
        share = rows.agg(F.avg("blocked")).first()[0]
        rows = rows.withColumn("weight", F.when(F.col("blocked") == 1, 1 - share).otherwise(share))
        trees = GBTClassifier(labelCol="blocked", weightCol="weight", maxIter=20, maxDepth=4, stepSize=0.2, seed=seed)
        return cls(statistics, PipelineModel([assembler, trees.fit(assembler.transform(rows))]), 0.0)

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path) plus ``blocked`` (0.0 or 1.0)."""
        if self.model is None:
            return urls.withColumn("blocked", F.lit(self.default))
        scored = self.model.transform(_with_suffix_statistics(lexical_features(urls), self.statistics))
        return scored.select(*[F.col(f"`{c}`") for c in urls.columns], F.col("prediction").alias("blocked"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` (null without one) and ``verdict``, "allow" or "block"."""
    parts = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    ruled = parts.withColumn("_rule", matching_rule(rules))
    trained = UrlFilter.train(ruled.withColumn("blocked", (F.col("_rule.verdict") == "block").cast("int")))
    judged = trained.judge(ruled)
    return judged.withColumns({
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce("_rule.verdict", F.when(F.col("blocked") == 1, "block").otherwise("allow"))
    }).drop("_rule", "blocked")
