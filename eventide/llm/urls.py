"""URL filtering by rules and, where no rule fits, by a model.

The longest rule that covers a url's host and path decides. All other urls are judged by a
logistic regression on hashed character n-grams of host and path, trained from a small table of
labelled urls. All of it is built-in Spark functions and Spark's own machine learning.

Defined cases: a null url or one without ``://`` has an empty host and an empty path; the model
judges it like any other. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table


class Rule(NamedTuple):
    """Covers the urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Labelled urls, invented for training: hosts and paths that are typical of either class.
BLOCKED = """
http://casino-royal.example.com/play http://www.casino-bonus.example.net/en/1 https://win-casino.example.org/slots/
https://big-win.example.com/jackpot http://poker-win.example.net/en/44 https://free-bets.example.org/odds
http://bets-today.example.com/en/7.html https://sport-bets.example.net/live http://free-spins.example.com/slots
https://cheap-pills.example.org/buy http://pills-online.example.net/en/3 https://www.cheap-meds.example.com/order
http://cheap-watches.example.net/sale https://adult-cams.example.com/live http://www.adult-video.example.net/en/9
https://adult-x.example.org/a http://xxx-tube.example.com/v/12 https://hot-xxx.example.net/en/15
http://spam-mail.example.com/en/8 https://link-spam.example.org/farm http://www.link-farm.example.net/seo
https://content-farm.example.com/en/90 http://ads-server.example.net/click https://track-ads.example.com/pixel
http://m.ads-click.example.org/en/31 https://pop-ads.example.net/t http://click-track.example.com/r
https://warez-free.example.org/crack http://free-keygen.example.com/dl https://quick-loans.example.net/apply
"""
ALLOWED = """
https://www.library.example.org/en/12 http://blog.garden.example.com/en/77 https://news.harbour.example.net/de/3
http://museum.example.org/fr/18.html https://m.weather.example.com/es/4 http://www.university.example.net/en/201
https://docs.compiler.example.org/en/5/ http://recipes.example.com/fr/66 https://blog.travel.example.net/es/31
http://history.example.org/de/9.html https://www.science.example.com/en/480 http://m.theatre.example.net/fr/2
https://wiki.letters.example.org/en/33 http://city.example.com/de/71?page=2 https://school.example.net/en/6#top
http://blog.mountain.example.org/en/14 https://www.river.example.com/fr/250 http://m.other.example.net/en/92
https://thinking.example.org/en/8 http://blog.nation.example.com/de/55 https://www.shorter.example.net/es/19
http://station.example.com/en/730/ https://mention.example.net/en/41.html http://www.heather.example.org/fr/7
https://m.thread.example.com/en/608 http://therein.example.net/de/12 https://blog.another.example.com/en/3
http://onward.example.org/en/99 https://www.winter.example.net/en/27 http://standing.example.com/es/64
"""
NGRAMS = (3, 4)
BUCKETS = 1 << 14


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, with A-Z
    lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, a hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest of ``rules`` that covers the url, as a struct; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        covers = (host == rule.host) | F.endswith(host, F.lit("." + rule.host))
        fields = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(covers & F.startswith(path, F.lit(rule.path)), fields).otherwise(found)
    return found


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled urls (url, label), label 1.0 for urls to block."""
    rows = [f"('{url}', 1D)" for url in BLOCKED.split()] + [f"('{url}', 0D)" for url in ALLOWED.split()]
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS labelled (url, label)")


def ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each with its borders marked."""
    text = F.concat(F.lit("^"), host, F.lit("|"), path, F.lit("$"))

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.substr(text, at, F.lit(n)))

    return F.concat(*[runs(n) for n in NGRAMS])


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the model to a labelled table (url, label)."""
    url = F.col("url")
    rows = labelled.select(F.col("label").cast("double"), ngrams(host_of(url), path_of(url)).alias("ngrams"))
    hashed = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=BUCKETS, binary=True)
    return Pipeline(stages=[hashed, LogisticRegression(regParam=0.02, maxIter=50)]).fit(rows.coalesce(1))


def judge(urls: DataFrame, model: PipelineModel, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Host, path, deciding rule and verdict for each row of ``urls`` (page_id, url)."""
    parts = urls.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    rows = parts.select("*", longest_rule(host, path, rules).alias("found"), ngrams(host, path).alias("ngrams"))
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(rows).select(
        "page_id", "host", "path", F.col("found.rule"), F.coalesce("found.verdict", guess).alias("verdict")
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge(read_table(spark, base, "pages"), train(labelled_urls(spark)))
