"""Accept or reject URLs by rules for known hosts and by a character model for all others."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chainlens.llm.markov import fit_ratio, grams

#: Digits are one symbol, all other characters another; ^ and $ mark the ends.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./_%=-?^$"
GRAM = 3


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ://."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _score(urls: DataFrame, model: DataFrame, *keep: str) -> DataFrame:
    """The mean log ratio over the characters of each distinct ``symbols``."""
    exploded = urls.select("symbols", *keep).distinct().withColumn("gram", F.explode(grams(F.col("symbols"), GRAM)))
    # One row per possible gram: under 50,000 rows whatever the input.
    return exploded.join(F.broadcast(model), "gram").groupBy("symbols", *keep).agg(F.avg("ratio").alias("score"))


def _cutoff(scores: DataFrame) -> float:
    """The score that best divides held-out allowed URLs from blocked ones; both kinds weigh alike."""
    bins = scores.groupBy(F.round(F.greatest(F.lit(-20), F.least(F.lit(20), "score")), 2).alias("at")).agg(
        F.count_if("allowed").alias("allowed"), F.count_if(~F.col("allowed")).alias("blocked")
    )
    from_here = W.orderBy(F.desc("at"))
    every = W.partitionBy(F.lit(0))
    share = lambda name: F.try_divide(F.sum(name).over(from_here), F.sum(name).over(every))
    best = bins.withColumn("gain", share("allowed") - share("blocked")).where("gain IS NOT NULL").agg(F.max_by("at", F.struct("gain", "at"))).first()[0]
    return float("-inf") if best is None else best


def filter_urls(pages: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """Judge each page's URL: page_id, host, path, rule, score and verdict.

    The longest fitting rule decides. URLs that rules decide also train two character models, one of
    allowed and one of blocked URLs, and a held-out fifth of them sets the cutoff. All other URLs are
    allowed if their mean log-likelihood ratio per character reaches it. If the rules allow or block
    none, everything they leave open is allowed. score is null where a rule decides. Every row is
    returned; other columns are not read.
    """
    host, path = split_url(F.col("url"))
    rules = sorted(rules, key=lambda rule: len(rule.name), reverse=True)
    found = F.coalesce(*[F.when(rule.fits(), F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))) for rule in rules])
    symbols = F.regexp_replace(F.regexp_replace(F.lower(F.concat("host", "path")), "[0-9]", "0"), "[^a-z0./_%=-]", "?")
    urls = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("found", found)
        .select("page_id", "host", "path", "found.rule", F.col("found.verdict").alias("ruled"), F.concat(F.lit("^^"), symbols, F.lit("$")).alias("symbols"))
    )
    labelled = urls.where("rule IS NOT NULL").withColumn("allowed", F.col("ruled") == "allow")
    held_out = F.pmod(F.xxhash64("symbols"), F.lit(5)) == 0
    samples = labelled.where(~held_out).select(F.explode(grams(F.col("symbols"), GRAM)).alias("gram"), F.col("allowed").alias("positive"))
    model = fit_ratio(samples, ALPHABET, GRAM).checkpoint()
    cutoff = _cutoff(_score(labelled.where(held_out), model, "allowed"))

    scores = _score(urls.where("rule IS NULL"), model)
    verdict = F.coalesce("ruled", F.when(F.col("score") < cutoff, "block").otherwise("allow"))
    open_symbols = F.when(F.col("rule").isNull(), F.col("symbols"))
    judged = urls.withColumn("symbols", open_symbols).join(scores, "symbols", "left")
    return judged.select("page_id", "host", "path", "rule", "score", verdict.alias("verdict"))
