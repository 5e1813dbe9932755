"""Accepts or rejects URLs by host and path rules, and by character language models where no rule fits.

The URLs that a rule accepts and those that a rule rejects train one
variable-order Markov model each: the probability of a character after the
characters before it, smoothed with the probability after one character less,
and so on down (Witten-Bell).  A URL without a rule is accepted if the accepted
model explains it better: if the difference of the two log-likelihoods, divided
by the URL's length, is above a threshold that is set on labelled URLs that the
models haven't seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.storage import kept

#: Characters in an n-gram: the one predicted and those before it.
GRAM = 5
#: Stand before and after a URL; no URL holds them.
_START, _END = "\x02", "\x03"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (``allow`` or ``block``) for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest is asked first
        fits = F.concat(F.lit("."), host).endswith(f".{rule.host}") & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: DataFrame, *columns: str) -> DataFrame:
    """One row for each character of each URL: the character with the ones before it."""
    padded = F.concat(F.lit(_START * (GRAM - 1)), F.col("url"), F.lit(_END))
    places = F.sequence(F.lit(1), F.length("url") + 1)
    return urls.select(*columns, padded.alias("padded"), F.explode(places).alias("place")).select(*columns, F.substring(F.col("padded"), F.col("place"), F.lit(GRAM)).alias("gram"))


def _log_ratios(counts: DataFrame) -> DataFrame:
    """For each ``gram``, the log of its last character's probability among accepted URLs over that among rejected ones.

    ``counts`` has ``gram`` and its numbers in ``allow`` and ``block`` URLs.
    """
    classes = ("allow", "block")
    characters = counts.select(F.right("gram", F.lit(1)).alias("character")).distinct().count()
    lower = None
    for length in range(1, GRAM + 1):
        grams = counts.groupBy(F.right("gram", F.lit(length)).alias("key")).agg(*[F.sum(c).alias(c) for c in classes])
        context = Window.partitionBy(F.substring("key", 1, length - 1))  # as many rows as there are characters
        grams = grams.select("*", *[f(c).over(context).alias(f"{c}_{name}") for c in classes for name, f in (("all", F.sum), ("kinds", lambda c: F.sum((F.col(c) > 0).cast("long"))))])
        if lower is None:
            before = dict.fromkeys(classes, F.lit(1.0 / max(characters, 1)))
        else:
            grams = grams.join(lower, F.right("key", F.lit(length - 1)) == F.col("shorter"))
            before = {c: F.col(f"p_{c}") for c in classes}
        smoothed = {c: (F.col(c) + F.greatest(F.col(f"{c}_kinds"), F.lit(1)) * before[c]) / (F.col(f"{c}_all") + F.greatest(F.col(f"{c}_kinds"), F.lit(1))) for c in classes}
        lower = grams.select(F.col("key").alias("shorter"), *[smoothed[c].alias(f"p_{c}") for c in classes])
    return lower.select(F.col("shorter").alias("gram"), (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``url_score`` added; it must have ``url``.

    ``rule`` is the text of the longest rule that fits, else null.
    ``url_score`` is the log-likelihood difference for each character, less the
    threshold: at least 0 accepts.  If no rule accepts or none rejects any URL,
    there is nothing to compare with and URLs without a rule are accepted.  A null
    URL is rejected.  Columns of these names in ``pages`` are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "url_score")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    distinct = pages.where(F.col("url").isNotNull()).select("url").distinct()
    urls = kept(distinct.select(F.monotonically_increasing_id().alias("url_id"), "url", _first_rule(rules, host, path)["verdict"].alias("label")), "urls")

    trains = F.xxhash64("url") % 2 == 0  # the other labelled URLs set the threshold
    label = F.when(trains, F.col("label"))
    seen = _grams(urls.withColumn("trained", label), "trained").groupBy("gram").agg(*[F.count(F.when(F.col("trained") == c, 1)).alias(c) for c in ("allow", "block")])
    ratios = kept(_log_ratios(kept(seen, "url-grams")), "url-ratios")
    scores = kept(_grams(urls, "url_id").join(ratios, "gram").groupBy("url_id").agg(F.avg("ratio").alias("score")), "url-scores")
    scored = urls.join(scores, "url_id")

    # half-way between the classes' medians, which a few odd URLs don't move
    median = {c: F.percentile_approx(F.when(~trains & (F.col("label") == c), F.col("score")), 0.5) for c in ("allow", "block")}
    threshold = scored.agg((median["allow"] + median["block"]) / 2).first()[0]
    judged = scored.select("url", (F.col("score") - F.lit(threshold) if threshold is not None else F.lit(0.0)).alias("url_score"))

    own = F.when(F.col("url_score") >= 0, "allow").otherwise("block")
    return (
        pages.join(judged, "url", "left")
        .withColumns({"host": host, "path": path})
        .withColumn("found", _first_rule(rules, F.col("host"), F.col("path")))
        .select(*pages.columns, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "url_score")
    )
