"""URL filtering by a hand-written policy and by mined token rules.

The policy decides where one of its rules fits. For all other URLs, association
rules decide: FP-growth finds combinations of URL tokens that are frequent among
labelled URLs, and those that point to unwanted pages with enough confidence
become rules. Rules are a table of any length, which URLs meet by their tokens.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.components import saved

UNWANTED = "\x00unwanted"  # marks labelled URLs; no URL token has this character


class PolicyRule(NamedTuple):
    """``verdict`` for a host with all its subdomains and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


POLICY = (
    PolicyRule("block", "net", "/"),
    PolicyRule("allow", "example.net", "/en/"),
    PolicyRule("block", "example.com", "/de/"),
    PolicyRule("allow", "org", "/fr/"),
)


RULES = "tokens array<string>, confidence double"  # URLs with all tokens are unwanted with this confidence


def _part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_host(url: str) -> Column:
    """Host with A-Z in lower case; empty for a null URL or one without ``://``."""
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """Path without query and fragment; empty under the same conditions."""
    return _part(url, 2)


def url_tokens(host: str, path: str) -> Column:
    """Distinct names in host and path. Numbers tell pages apart, not sites, and are left out."""
    words = F.split(F.lower(F.concat(host, F.lit("/"), path)), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda x: (x != "") & ~x.rlike(r"^\d+$")))


def policy_rule(host: str, path: str, policy: tuple[PolicyRule, ...]) -> Column:
    """Name of the longest fitting rule, or null."""
    longest_first = sorted(policy, key=lambda rule: (-len(rule.name), rule.name))
    fits = [
        F.when(
            ((F.col(host) == rule.host) | F.col(host).endswith("." + rule.host))
            & F.col(path).startswith(rule.path),
            rule.name,
        )
        for rule in longest_first
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def holding(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct rows of ``sets`` whose ``tokens`` hold all those of some rule.
    Rows meet a rule by that token of it which the fewest rules share."""
    uses = rules.select(F.col("tokens").alias("needed"), F.explode("tokens").alias("token"))
    shared = uses.groupBy("token").agg(F.count("*").alias("uses"))
    rarest = uses.join(shared, "token").groupBy("needed").agg(F.min(F.struct("uses", "token"))["token"].alias("token"))
    met = sets.select("*", F.explode("tokens").alias("token")).join(rarest, "token")
    return met.where(F.size(F.array_except("needed", "tokens")) == 0).select(*sets.columns).distinct()


def mine_rules(labelled: DataFrame, min_rows: int = 20, min_confidence: float = 0.6) -> DataFrame:
    """Mine token combinations that mark unwanted URLs.

    ``labelled`` has ``url`` and a boolean ``unwanted``; rows where either is
    null are ignored. A rule needs ``min_rows`` unwanted URLs and
    ``min_confidence``. Returns ``tokens`` and ``confidence`` of all rules but
    those that hold every token of a shorter one, as they decide nothing.
    """
    parts = labelled.where("url IS NOT NULL AND unwanted IS NOT NULL").select(
        url_host("url").alias("host"), url_path("url").alias("path"), "unwanted"
    )
    rows = saved(parts.select(F.monotonically_increasing_id().alias("row"), url_tokens("host", "path").alias("tokens"), "unwanted"))
    each = rows.select("row", "unwanted", F.explode("tokens").alias("token"))
    share = F.avg(F.col("unwanted").cast("int"))
    tokens = saved(
        each.groupBy("token")
        .agg(share.alias("confidence"), F.count_if("unwanted").alias("found"))
        .where(F.col("found") >= min_rows)
    )
    alone = F.col("confidence") >= min_confidence
    rules = tokens.where(alone).select(F.array("token").alias("tokens"), "confidence")
    # Longer rules with a token that is a rule itself would be redundant.
    mark = F.when(F.col("unwanted"), F.array(F.lit(UNWANTED))).otherwise(F.array().cast("array<string>"))
    baskets = saved(
        each.join(tokens.where(~alone).select("token"), "token")
        .groupBy("row", "unwanted")
        .agg(F.collect_set("token").alias("tokens"))
        .select(F.concat("tokens", mark).alias("items"))
    )
    count = baskets.count()
    if count < min_rows:
        return rules
    growth = FPGrowth(minSupport=(min_rows - 0.5) / count, minConfidence=min_confidence)
    found = growth.fit(baskets).associationRules.where(F.col("consequent")[0] == UNWANTED)
    found = saved(found.select(F.sort_array("antecedent").alias("tokens"), "confidence"))
    kept = None
    for x in found.select(F.size("tokens").alias("size")).distinct().orderBy("size").collect():
        longer = found.where(F.size("tokens") == x["size"])
        if kept is not None:
            longer = longer.join(holding(longer.select("tokens"), kept), "tokens", "left_anti")
        kept = saved(longer if kept is None else kept.union(longer))
    return rules if kept is None else rules.union(kept)


def judge_urls(pages: DataFrame, rules: DataFrame, policy: tuple[PolicyRule, ...] = POLICY) -> DataFrame:
    """Judge every row's ``url``: returns ``page_id``, ``host``, ``path``, the
    policy ``rule`` that decided (or null) and the ``verdict``, allow or block.
    Null URLs have no host and path, fit no rule and are allowed."""
    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    judged = parts.withColumn("rule", policy_rule("host", "path", policy))
    verdict = F.lit("allow")
    if not rules.isEmpty():
        # Rows that no mined rule can decide are spread by their id and match nothing.
        open_rows = F.col("rule").isNull() & (F.concat("host", "path") != "")
        judged = judged.withColumn("spread", F.when(open_rows, F.lit(0)).otherwise(F.xxhash64("page_id")))
        urls = judged.where(open_rows).select("host", "path", url_tokens("host", "path").alias("tokens")).distinct()
        unwanted = holding(urls, rules).select("host", "path", F.lit(0).cast("long").alias("spread"), F.lit(True).alias("unwanted"))
        judged = judged.join(unwanted, ["host", "path", "spread"], "left")
        verdict = F.when(F.col("unwanted"), "block").otherwise(verdict)
    for rule in policy:
        verdict = F.when(F.col("rule") == rule.name, rule.verdict).otherwise(verdict)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page. Rules are mined from pages whose id has a
    label; those of low quality or with toxic text are unwanted."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    unwanted = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")
    labelled = pages.join(labels, pages["page_id"] == labels["doc_id"]).select("url", unwanted)
    return judge_urls(pages, mine_rules(labelled))
