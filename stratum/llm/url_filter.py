"""URL filtering by fixed rules and by a learned tree of path templates.

Rules decide first. The other URLs are judged by their host's path templates: the
segments of a path are followed from the host down, ids and numbers become
wildcards, and branches that do not differ significantly from their siblings in their
share of bad URLs are merged into one. A template is rejected by its share of bad URLs,
smoothed towards its host's and the corpus' share, so rare paths follow their host.
All counting is done in SQL aggregates over templates, not over single URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import stable

#: Host/path rules of the page filter; the longest that fits decides.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
#: Words that mark a URL as advertising, gambling, pharmacy, adult or link spam.
BAD_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "viagra")
HOST_SMOOTHING = 1.0  # URLs that the corpus' share counts for in a host; more would allow hosts with a single, bad URL
SMOOTHING = 5.0  # URLs that the host's share counts for in a template
REJECT_FROM = 0.5
SIGNIFICANT = 4.0  # squared standard deviations that a branch must lie off the rest of its node


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule whose host is the URL's or a parent of it and whose path the URL's starts with."""
    found = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        of_host, slash, rest = rule.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def _shape(path: Column) -> Column:
    """The path's segments with ids and numbers as wildcards."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    variable = r"^[0-9]+(\.[a-z]+)?$|^[0-9a-fA-F-]{16,}$|[0-9]{4,}"
    return F.transform(segments, lambda s: F.when(s.rlike(variable), F.lit("*")).otherwise(s))


def path_templates(urls: DataFrame) -> DataFrame:
    """From ``urls`` (host, shape, bad): host, shape, template and bad_share.

    At each level every branch below a node is compared with the rest of the node. Branches whose share
    of bad URLs differs significantly from it stay by themselves, the others are merged. A node with a single
    shape, or with only good or only bad URLs, has no such branches further down either.
    """
    tree = stable(urls.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
                  .withColumn("template", F.lit("")).withColumn("level", F.lit(0)))
    left = F.size("shape") - F.col("level")
    while not tree.where(left > 0).isEmpty():
        here = tree.where(left > 0).withColumn("segment", F.get("shape", F.col("level")))
        branches = (here.groupBy("host", "template", "segment")
                    .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("shapes")))
        nodes = branches.groupBy("host", "template").agg(
            F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"), F.count(F.lit(1)).alias("branches"),
            ((F.sum("shapes") == 1) | (F.sum("bad") == 0) | (F.sum("bad") == F.sum("n"))).alias("settled"))
        n, rest, share = F.col("n"), F.col("all_n") - F.col("n"), F.col("all_bad") / F.col("all_n")
        apart = F.col("bad") / n - F.try_divide(F.col("all_bad") - F.col("bad"), rest)
        statistic = F.try_divide(apart * apart * n * rest, F.col("all_n") * share * (1 - share))
        # The more branches there are, the further one of them lies off by chance.
        differs = F.coalesce(statistic > SIGNIFICANT + 2 * F.log("branches"), F.lit(False))
        judged = branches.join(nodes, ["host", "template"]).select("host", "template", "segment", "settled", differs.alias("differs"))
        steps = F.when(F.col("settled"), left).otherwise(1)
        segments = F.when(F.col("settled") | ~F.col("differs"), F.repeat(F.lit("/*"), steps)).otherwise(F.concat(F.lit("/"), "segment"))
        grown = here.join(judged, ["host", "template", "segment"]).select(
            "host", "shape", "n", "bad", F.concat("template", segments).alias("template"), (F.col("level") + steps).alias("level"))
        tree = stable(grown.union(tree.where(left <= 0)))
    total = tree.agg(F.sum("bad") / F.sum("n")).first()[0] or 0.0
    smooth = lambda above, weight: (F.sum("bad") + weight * above) / (F.sum("n") + weight)
    hosts = tree.groupBy("host").agg(smooth(F.lit(total), HOST_SMOOTHING).alias("host_share"))
    shares = (tree.join(hosts, "host").groupBy("host", "template").agg(smooth(F.first("host_share"), SMOOTHING).alias("bad_share")))
    return tree.join(shares, ["host", "template"]).select("host", "shape", "template", "bad_share")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, bad_words: Sequence[str] = BAD_WORDS) -> DataFrame:
    """Per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, template, bad_share.

    URLs with one of ``bad_words`` as a part of host or path are the bad examples that
    templates are learned from. A null URL and one without ``://`` have an empty host
    and path and are judged like any other host. Rows may repeat; other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    marked = F.concat("host", "path").rlike(r"(?i)(^|[^a-z])(" + "|".join(bad_words) + r")([^a-z]|$)")
    parts = parts.withColumn("shape", _shape(F.col("path")))
    templates = path_templates(parts.withColumn("bad", marked.cast("int")))
    decided = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_share") >= REJECT_FROM, "block").otherwise("allow")
    return (parts.join(templates, ["host", "shape"]).withColumn("by_rule", decided)
            .select("page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", learned).alias("verdict"), "template", "bad_share"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages' URLs to allow and which to block."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
