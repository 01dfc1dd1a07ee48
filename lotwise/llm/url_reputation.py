"""URL filter: explicit host rules, then the host's reputation.

A host's reputation is the share of its labelled pages that turned out bad.
Most hosts have few labelled pages, so that share is shrunk: the suffix
(``org``) is the prior of the registered domain (``example.org``), and the
domain that of the host (``blog.example.org``), each as a beta-binomial with
a strength fitted from how much the rates of its level differ. A host is
blocked only if even the lower bound of its posterior bad share is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.sources.tables import read_table

# Verdict, host, path. A rule fits the host and its subdomains below the path.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
MAX_BAD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645
# Second-level names under which countries register domains (example.co.uk).
SHARED_SECOND_LEVELS = ["ac", "co", "com", "edu", "gov", "net", "org"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the path, in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; null where none does."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [
        ((host == h) | host.endswith("." + h)) & path.startswith(p) if h else path.startswith(p) for _, h, p in ordered
    ]
    texts = [F.when(fit, F.lit(h + p)) for fit, (_, h, p) in zip(fits, ordered)]
    verdicts = [F.when(fit, F.lit(v)) for fit, (v, _, _) in zip(fits, ordered)]
    return F.coalesce(*texts, F.lit(None).cast("string")), F.coalesce(*verdicts, F.lit(None).cast("string"))


def registered_domain(host: Column) -> Column:
    """The last two labels, or three under a country's shared second level."""
    labels = F.split(F.regexp_replace(host, r"^.*@|:\d*$", ""), r"\.")
    country = (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(SHARED_SECOND_LEVELS)
    kept = F.when(F.coalesce(country, F.lit(False)), 3).otherwise(2)
    return F.array_join(F.slice(labels, F.greatest(F.size(labels) - kept + 1, F.lit(1)), kept), ".")


def prior_strength(groups: DataFrame, share: float) -> float:
    """Pseudo-observations of the prior, from the spread of the groups' rates.

    The moment estimator of the beta-binomial: the spread beyond what chance
    gives is the correlation inside a group. One row of sums reaches the driver.
    """
    row = groups.where("n > 0").agg(
        F.count("*").alias("m"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("n")).alias("n2"),
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - share, 2)).alias("spread"),
    ).first()
    chance = share * (1 - share)
    room = (row["n"] or 0) - (row["n2"] or 0) / max(row["n"] or 0, 1) - (row["m"] - 1)
    if row["m"] < 2 or chance == 0 or room <= 0:
        return 100.0
    inside = (row["spread"] - (row["m"] - 1) * chance) / (room * chance)
    return min(max(1 / max(inside, 1e-3) - 1, 1.0), 1000.0)


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per host: labelled pages, bad ones, posterior mean and lower bound.

    ``pages`` has page_id and host, ``outcomes`` page_id and bad (0 or 1).
    Hosts without labelled pages get their domain's rate.
    """
    known = outcomes.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    hosts = (
        pages.join(known, "page_id", "left")
        .groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", F.substring_index("domain", ".", -1))
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    share = (total["bad"] or 0) / max(total["n"] or 0, 1)

    def shrunk(groups: DataFrame, prior: Column, weight: float, name: str) -> DataFrame:
        return groups.withColumn(name, (F.col("bad") + weight * prior) / (F.col("n") + weight))

    weight = prior_strength(hosts, share)
    suffix_rates = shrunk(suffixes, F.lit(share), prior_strength(suffixes, share), "suffix_rate")
    domain_rates = shrunk(
        domains.join(suffix_rates.select("suffix", "suffix_rate"), "suffix"),
        F.col("suffix_rate"),
        prior_strength(domains, share),
        "domain_rate",
    )
    rated = shrunk(
        hosts.join(domain_rates.select("domain", "domain_rate"), "domain"), F.col("domain_rate"), weight, "bad_share"
    )
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n") + weight + 1))
    return rated.select(
        "host",
        F.col("n").alias("n_labelled"),
        F.col("bad").alias("n_bad"),
        "bad_share",
        F.greatest(F.col("bad_share") - BOUND_DEVIATIONS * deviation, F.lit(0.0)).alias("bad_share_bound"),
    )


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Verdict on the address of every page.

    One row per input row. Without ``://`` host and path are empty; all such
    pages share the reputation of the empty host.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_share_bound") > MAX_BAD_SHARE, "block").otherwise("allow")
    return parts.join(host_reputation(parts.select("page_id", "host"), outcomes), "host", "left").select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, by_host).alias("verdict"),
        "n_labelled",
        "bad_share",
        "bad_share_bound",
    )


def filter_urls_at(spark: SparkSession, folder: str) -> DataFrame:
    """A page's outcome is the label of the document that has its id."""
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    outcomes = read_table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return filter_urls(read_table(spark, folder, "pages"), outcomes)
