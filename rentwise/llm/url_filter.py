"""Allowing or blocking pages by URL rules and, where no rule speaks, by the company their hosts keep.

Rules name a host, with all its subdomains, and a path; the longest that fits
a URL decides.  All other pages take the verdict of their host.  Hosts that
rules mostly allow or mostly block are seeds.  Trust spreads from the allowed
ones along links (whom a good host links to is probably good); distrust
spreads from the blocked ones against the links (who links to a bad host is
probably bad).  Both are personalised PageRanks over one table of host links.

A link joins the hosts of an ``href`` and of its page.  A host is also tied
both ways to its parent domain, so that subdomains share their reputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.sources.storage import materialize

# How much of a host's score comes from its neighbours, not from being a seed.
DAMPING = 0.75
# Scores have settled when no host gains more than this part of the mean score in one job of a few steps.
SETTLED = 1e-4
STEPS_PER_JOB = 4
# A host is blocked when its distrust passes its trust and this many times the mean over all hosts.
LEVEL = 1.0

LINK = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _domains(host: Column) -> Column:
    """The host and all domains above it: a.b.com, b.com, com."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``hosts(host)`` with ``rules``, those that fit each host, the longest first (null if none)."""
    rules = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("domain"))
    rules = rules.withColumn("under", F.expr("substr(rule, length(domain) + 1)"))
    fits = hosts.select("host", F.explode(_domains(F.col("host"))).alias("domain")).join(rules, "domain").groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct(F.length("rule").alias("size"), "rule", "under", "verdict")), asc=False).alias("rules"))
    return hosts.join(fits, "host", "left")


def _spread(links: DataFrame, seeds: DataFrame, n_hosts: int) -> DataFrame:
    """Personalised PageRank of each ``kind``: ``kind``, ``host`` and ``score``.

    ``links(kind, source, target, share)`` pass a host's score on in shares;
    ``seeds(kind, host, seed)`` sum to 1 for each kind.  Scores only rise, by
    less and less, until what still travels matters to none of ``n_hosts``.
    """
    base = seeds.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("score"))
    scores, risen = base, 1.0
    while risen * n_hosts > SETTLED:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(STEPS_PER_JOB):
            moved = scores.join(links.withColumnRenamed("source", "host"), ["kind", "host"]).select(
                "kind", F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
            scores = base.union(moved).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = materialize(scores, "host-scores")
        rise = F.max(F.col("score") - F.coalesce("before", F.lit(0.0)))
        risen = scores.join(before, ["kind", "host"], "left").agg(rise).first()[0] or 0.0
    return scores


def _shares(links: DataFrame, kind: str, source: str, target: str) -> DataFrame:
    """Links in one direction, each with its share of all links that leave its source."""
    leaving = links.groupBy(F.col(source).alias("leaves")).agg(F.sum("n").alias("all"))
    return links.join(leaving, F.col(source) == F.col("leaves")).select(
        F.lit(kind).alias("kind"), F.col(source).alias("source"), F.col(target).alias("target"), (F.col("n") / F.col("all")).alias("share"))


def host_verdicts(links: DataFrame, hosts: DataFrame, level: float = LEVEL) -> DataFrame:
    """``host``, ``trust``, ``distrust`` and ``host_verdict`` for ``hosts(host, stance)`` and ``links(source, target, n)``.

    ``stance`` is ``allow`` or ``block`` for seeds, else null.  Hosts that no
    seed reaches have scores of 0 and are allowed.
    """
    links = materialize(links, "host-link-counts")
    both = materialize(_shares(links, "allow", "source", "target").union(_shares(links, "block", "target", "source")), "host-links")
    chosen = hosts.filter("stance is not null").select(F.col("stance").alias("kind"), "host")
    seeds = materialize(chosen.join(chosen.groupBy("kind").agg((1 / F.count("*")).alias("seed")), "kind"), "host-seeds")
    n_hosts = hosts.count()
    scores = _spread(both, seeds, n_hosts).groupBy("host").pivot("kind", ["allow", "block"]).agg(F.sum("score"))
    trust, distrust = F.coalesce("allow", F.lit(0.0)), F.coalesce("block", F.lit(0.0))
    bad = (distrust > trust) & (distrust * n_hosts > level)
    return hosts.select("host").join(scores, "host", "left").select(
        "host", trust.alias("trust"), distrust.alias("distrust"), F.when(bad, "block").otherwise("allow").alias("host_verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, level: float = LEVEL) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages(page_id, url, html)``.

    ``rules`` has ``rule`` (host and path, as in ``example.com/en/``) and
    ``verdict`` (``allow`` or ``block``).  A null URL or one without ``://``
    has an empty host and path, fits no rule and is allowed; null HTML has no
    links.  ``trust`` and ``distrust`` of the host follow.  Repeated rows are
    judged one by one.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    counted = urls.groupBy("host").agg(F.count("*").alias("n"))
    ruled = materialize(host_rules(counted, rules), "host-rules")
    first = F.get(F.filter("rules", lambda rule: F.col("path").startswith(rule["under"])), F.lit(0))
    judged = urls.join(ruled, "host").select("page_id", "host", "path", first["rule"].alias("rule"), first["verdict"].alias("ruled"))

    stance = judged.groupBy("host").agg(
        F.count("*").alias("n"), F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    own = stance.select("host", F.when(F.col("allowed") * 2 > F.col("n"), "allow").when(F.col("blocked") * 2 > F.col("n"), "block").alias("stance"))

    linked = pages.select(url_host(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("target"))
    linked = linked.withColumn("target", url_host(F.concat(F.lit("://"), "target")))
    linked = materialize(linked.filter("source <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("n")),
                         "page-links")
    known = own.select("host").union(linked.select("source")).union(linked.select("target")).filter("host <> ''")
    above = F.filter(_domains(F.col("host")), lambda domain: domain.contains("."))
    known = materialize(known.select(F.explode(above).alias("host")).distinct(), "known-hosts")
    parent = F.expr("substr(host, locate('.', host) + 1)")
    family = known.select("host", parent.alias("parent")).filter(F.col("parent").contains("."))
    links = linked.union(family.select("host", "parent", F.lit(1))).union(family.select("parent", "host", F.lit(1))).groupBy(
        "source", "target").agg(F.sum("n").alias("n"))
    hosts = materialize(known.join(own, "host", "left"), "host-stances")
    verdicts = materialize(host_verdicts(links, hosts, level), "host-verdicts")
    return judged.join(verdicts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "host_verdict", F.lit("allow")).alias("verdict"), "trust", "distrust")


PAGE_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page of a folder may be used, by ``PAGE_RULES`` and the reputation of its host."""
    rules = spark.createDataFrame(PAGE_RULES, "rule string, verdict string")
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rules)
