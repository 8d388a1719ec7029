"""Allow or block web addresses by rules, without trying every rule on every address.

Each rule is filed under its rarest literal token (a host label or a path
segment), so a list of many thousand rules costs an address only the few rules
filed under its own tokens. Only those are run as regular expressions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


WEB_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]

TOKEN_BREAK = r"[./]+"


def _quoted(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and raw path; both empty for null or an address without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring_index(url, "://", 1))
    rest = F.coalesce(F.substr(url, F.length(rest) + 4), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _rule_table(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    rows = []
    for rule in rules:
        # A path's last segment may go on in the address unless the rule ends it with a slash.
        whole = rule.path if rule.path.endswith("/") else rule.path.rpartition("/")[0]
        tokens = [t for t in re.split(TOKEN_BREAK, f"{rule.host}/{whole}") if t]
        pattern = r"^(?:[^/]*\.)?" + _quoted(rule.host) + _quoted(rule.path)
        rows.append(F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"),
                             F.lit(pattern).alias("pattern"), F.array(*map(F.lit, tokens)).alias("tokens")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    The longest fitting rule decides, of equally long ones the last in code
    point order; an address that no rule fits gets ``default`` and a null
    rule. Every input row gives one output row with all its columns in the
    struct ``page``; null addresses and those without ``://`` have an empty
    host and path. Needs at least one rule.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    addresses = judged.where("host <> ''").select("host", "path").distinct()
    words = addresses.withColumn("token", F.explode(F.array_distinct(
        F.split(F.concat_ws("/", "host", "path"), TOKEN_BREAK))))
    filed = _rule_table(pages.sparkSession, rules).withColumn("token", F.explode("tokens")).drop("tokens")
    known = filed.select("token").distinct()
    uses = words.join(known, "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    index = (filed.join(uses, "token", "left").groupBy("rule", "verdict", "pattern")
             .agg(F.min_by("token", F.struct(F.coalesce("uses", F.lit(0)), "token")).alias("token")))
    fitting = words.join(index, "token").where(F.expr("concat(host, path) RLIKE pattern"))
    best = (fitting.groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")))
    return (judged.join(best, ["host", "path"], "left")
            .select("page", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every row of ``pages`` by the rules for web pages."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, WEB_RULES).select("page.page_id", "host", "path", "rule", "verdict")
