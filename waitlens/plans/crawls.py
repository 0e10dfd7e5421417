"""Which pages of web crawls a block list catches."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

#: A word is looked up by this many of its first characters.
ANCHOR = 4


def _plain(text: str) -> Column:
    """The text without blanks around it and with A-Z in lower case."""
    return F.translate(F.trim(F.col(text)), string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """The host of an address without user name, port and final dot; null if it has none."""
    host = F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    for part in (r"(?s)^.*@", r":[0-9]+\z", r"\.\z"):
        host = F.regexp_replace(host, part, "")
    return F.nullif(host, F.lit(""))


def url_verdicts_by_source(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Pages and blocked pages per crawl and host.

    Domain rules meet each host's own parent domains, and word rules the places of an address that
    begin as they do, so no page is compared with every rule.
    """
    rules = rules.select("kind", _plain("value").alias("value")).where("value <> ''").distinct()
    counted = pages.select("source", _plain("url").alias("url")).groupBy("source", "url").agg(F.count(F.lit(1)).alias("pages"))
    counted = counted.withColumn("host", url_host(F.col("url")))
    urls = counted.select("url", "host").distinct()

    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    domains = rules.where("kind = 'domain'").select("value")
    by_domain = urls.where("host is not null").select("url", F.explode(parents).alias("value")).join(domains, "value").select("url")

    words = rules.where("kind = 'word'").select("value", F.substring("value", 1, ANCHOR).alias("anchor"))
    sizes = [x[0] for x in words.select(F.length("anchor")).distinct().collect()]
    places = F.transform(F.sequence(F.lit(1), F.length("url")), lambda i: F.array(*[F.col("url").substr(i, F.lit(n)) for n in sizes]))
    anchors = F.array_distinct(F.flatten(places)) if sizes else F.array().cast("array<string>")
    by_word = urls.where("url <> ''").select("url", F.explode(anchors).alias("anchor")).join(words, "anchor").where(
        F.contains("url", "value")).select("url")

    blocked = by_domain.union(by_word).distinct().withColumn("blocked", F.lit(True))
    number = F.sum(F.when(F.col("blocked"), F.col("pages")).otherwise(0))
    return counted.join(blocked, "url", "left").groupBy("source", "host").agg(F.sum("pages").alias("pages"), number.alias("blocked")).withColumn(
        "blocked_share", F.col("blocked") / F.col("pages"))
