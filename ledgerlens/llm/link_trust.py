"""Allowing and blocking web pages by rules and, where none fits, by how their hosts are linked.

Trust starts at hosts whose pages the rules allow and follows the links;
distrust starts at hosts whose pages they block and follows the links backwards,
to those who link there.  Both are personalised PageRanks over links between
hosts.  A host whose distrust exceeds its trust is blocked.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir

#: Share of its rank that a host passes on, rounds, and rounds between checkpoints.
DAMPING, ROUNDS, CUT = 0.85, 20, 5


def url_part(url: Column, part: int) -> Column:
    """1: the host, with A to Z in lower case; 2: the path.  Both are empty for null and for text without ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    return F.translate(found, ascii_uppercase, ascii_lowercase) if part == 1 else found


def host_links(pages: DataFrame) -> DataFrame:
    """Number of links from host to host (columns source, target, links); links within a host don't count."""
    target = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""), F.lit(1)))
    links = pages.select("url", target.alias("to"))
    # A link that begins with // has the scheme of its page.
    full = F.when(F.col("to").startswith("//"), F.concat(F.substring_index("url", "//", 1), "to")).otherwise(F.col("to"))
    links = links.select(url_part(F.col("url"), 1).alias("source"), url_part(full, 1).alias("target"))
    return links.where("source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of each kind of seed (columns kind, host, pages): kind, host, rank.

    ``trust`` goes along the links, ``distrust`` against them.
    """
    along = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "links")
    against = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "links")
    edges = along.union(against)
    total = edges.groupBy("kind", "host").agg(F.sum("links").alias("total"))
    edges = edges.join(total, ["kind", "host"]).select("kind", "host", "next", (F.col("links") / F.col("total")).alias("share")).checkpoint()
    all_pages = seeds.groupBy("kind").agg(F.sum("pages").alias("total"))
    start = seeds.join(all_pages, "kind").select("kind", "host", (F.col("pages") / F.col("total")).alias("rank")).checkpoint()
    base = start.withColumn("rank", F.col("rank") * (1 - DAMPING))
    ranks = start
    for number in range(1, ROUNDS + 1):
        passed = ranks.join(edges, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank"))
        ranks = passed.union(base).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if number % CUT == 0:
            ranks = ranks.checkpoint()
    return ranks


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Judge each page (columns page_id, url, html).

    ``rules``: pairs of ``allow`` or ``block`` and a host with a path, such as
    ``example.net/en/``.  A rule fits pages of its host and all subdomains whose
    path starts with the rule's; the longest wins, of equal ones the first in the
    alphabet.  Returns page_id, host, path, ``rule`` (null if none fits), ``verdict``,
    and the host's ``trust`` and ``distrust``.  Hosts that neither reaches are allowed.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    listed = spark.createDataFrame([(rule.partition("/")[0], "/" + rule.partition("/")[2], rule, verdict) for verdict, rule in rules], "suffix string, start string, rule string, verdict string")
    placed = pages.select("page_id", url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    hosts = placed.groupBy("host").agg(F.count("*").alias("pages"))
    order = F.struct((-F.length("rule")).alias("length"), "rule", "start", "verdict")
    known = hosts.select("host", F.explode(suffixes).alias("suffix")).join(listed, "suffix").groupBy("host").agg(F.array_sort(F.collect_list(order)).alias("rules")).checkpoint()

    fitting = F.get(F.filter("rules", lambda rule: F.col("path").startswith(rule["start"])), F.lit(0))
    ruled = placed.join(known, "host", "left").select("page_id", "host", "path", fitting.alias("fit"))
    kind = F.when(F.col("fit.verdict") == "allow", "trust").otherwise("distrust").alias("kind")
    seeds = ruled.where("fit is not null").groupBy(kind, "host").agg(F.count("*").alias("pages"))
    ranks = propagate(host_links(pages), seeds)
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
    ranks = ranks.groupBy("host").agg(of("trust"), of("distrust")).checkpoint()
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    verdict = F.coalesce("fit.verdict", F.when(distrust > trust, "block").otherwise("allow"))
    return ruled.join(ranks, "host", "left").select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
