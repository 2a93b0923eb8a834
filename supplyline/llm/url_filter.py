"""Allow or block pages by URL rules, and by link-graph trust where no rule fits.

Trust spreads from hosts that rules allow along their links; distrust spreads
from hosts that rules block against the direction of links, to the hosts that
link to them. Both are personalised PageRanks over edges between hosts, which
start from the share of a host's pages that rules allow or block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from supplyline.session import Workspace

# (verdict, host, path): fits the host and its subdomains, on paths with that start
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
DAMPING = 0.85
STEPS = 10
DISTRUSTED = 1 / 3  # a host is blocked if more than this share of what reaches it comes from blocked pages


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_part(url: str, group: int) -> Column:
    """1: the host, 2: the path; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def domains(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule (rule, rule_verdict) of each distinct (host, path); others are left out."""
    fits = (places.select("host", "path", F.explode(domains(F.col("host"))).alias("rule_host")).join(rules, "rule_host")
            .where(F.col("path").startswith(F.col("rule_path"))))
    rule = F.concat("rule_host", "rule_path")
    # of two rules with the same text, the blocking one wins
    longest = F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), F.col("rule_verdict")))
    return fits.groupBy("host", "path").agg(longest.alias("best")).select("host", "path", "best.rule", "best.rule_verdict")


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts: those in the pages, and between each host and the domain above it."""
    target = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?[a-z]+://([^/?#"'>\s]+)"""), F.lit(1))))
    linked = pages.select(F.col("host").alias("src"), target.alias("dst")).select("src", lower_ascii(F.col("dst")).alias("dst"))
    above = (pages.select("host").distinct().select(F.explode(F.filter(domains(F.col("host")), lambda x: x.contains("."))).alias("src"))
             .distinct().select("src", F.regexp_replace("src", r"^[^.]*\.", "").alias("dst")).where(F.col("dst").contains(".")))
    edges = linked.union(above).union(above.select("dst", "src"))
    return edges.where("src <> dst and src <> '' and dst <> ''").distinct()


def propagate(edges: DataFrame, seeds: DataFrame, work: Workspace, steps: int = STEPS, damping: float = DAMPING) -> DataFrame:
    """Per host, its ``trust``, ``distrust`` and ``reach``.

    ``seeds`` has (kind, host, value). ``reach`` spreads like distrust; with a
    seed of 1 for every host it is the distrust there would be if all pages were blocked.
    Hosts that no path joins to a seed are left out.
    """
    ways = edges.select(F.lit("trust").alias("kind"), "src", "dst").union(
        edges.select(F.explode(F.array(F.lit("distrust"), F.lit("reach"))), "dst", "src"))
    out = ways.groupBy("kind", "src").agg((F.lit(damping) / F.count("*")).alias("share"))
    ways = work.write(ways.join(out, ["kind", "src"]).withColumnRenamed("src", "host"), "edges")
    base = seeds.select("kind", "host", (F.col("value") * (1 - damping)).alias("value"))
    ranks = seeds
    for step in range(steps):
        moved = ranks.join(ways, ["kind", "host"]).select(
            "kind", F.col("dst").alias("host"), (F.col("value") * F.col("share")).alias("value"))
        ranks = moved.union(base).groupBy("kind", "host").agg(F.sum("value").alias("value"))
        if step % 5 == 4 or step == steps - 1:
            ranks = work.write(ranks, f"ranks_{step}")
    one = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("value"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(one("trust"), one("distrust"), one("reach"))


def judge_urls(pages: DataFrame, work: Workspace, rules=RULES) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): host, path, rule, verdict, trust, distrust.

    The longest fitting rule decides; without one, a host is blocked if it has
    more distrust than trust and more than DISTRUSTED of what reaches it is
    distrust. Pages that no rule fits count as not blocked, so a rule for one
    folder or host doesn't decide a whole domain; only a host without any page
    that a rule fits is judged by the others alone. Null and malformed URLs have an empty host and
    path, fit no rule and are allowed, like hosts that nothing is known about.
    """
    table = pages.sparkSession.createDataFrame(list(rules), "rule_verdict string, rule_host string, rule_path string")
    pages = pages.select("page_id", lower_ascii(url_part("url", 1)).alias("host"), url_part("url", 2).alias("path"), "html")
    places = work.write(pages.groupBy("host", "path").agg(F.count("*").alias("pages")), "places")
    ruled = work.write(match_rules(places, table), "ruled")
    share = lambda verdict: F.sum(F.when(F.col("rule_verdict") == verdict, F.col("pages")).otherwise(0)) / F.sum("pages")
    hosts = work.write(places.where("host <> ''").join(ruled, ["host", "path"], "left").groupBy("host").agg(
        share("allow").alias("allowed"), share("block").alias("blocked")), "hosts")
    seeds = hosts.select(F.expr("stack(3, 'trust', host, allowed, 'distrust', host, blocked, 'reach', host, 1D) as (kind, host, value)")).where("value > 0")
    ranks = propagate(host_edges(pages), work.write(seeds, "seeds"), work)
    own = F.when(F.col("allowed") + F.col("blocked") == 0, 1 - DAMPING).otherwise(0.0)
    ranks = ranks.join(hosts, "host", "left").select("host", "trust", "distrust", (F.col("reach") - F.coalesce(own, F.lit(0.0))).alias("reach"))
    judged = pages.drop("html").join(ruled, ["host", "path"], "left").join(ranks, "host", "left")
    by_graph = F.when((F.col("distrust") > F.col("trust")) & (F.col("distrust") > DISTRUSTED * F.col("reach")), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", by_graph).alias("verdict"),
                         F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), Workspace(spark, "page_verdicts"))
