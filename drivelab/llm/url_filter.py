"""URL filter: block and allow rules found through their rarest literal token.

A rule is a regular expression with the literal tokens (runs of ASCII letters
and digits) that every match must hold.  Each rule is filed under the one of
its tokens that the fewest URLs contain.  The tokens of a URL fetch the rules
filed under them, and only those run their expressions, so the cost of a URL
doesn't grow with the number of rules.  Everything is DataFrame functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words that mark a host as unwanted, as whole tokens of its name.
BLOCKED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "poker", "spam", "viagra", "xxx")

_TOKEN = "[A-Za-z0-9]+"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def site_rule(verdict: str, site: str) -> tuple:
    """A rule for a host, its subdomains and all paths that start as ``site`` does, such as ``example.com/en/``."""
    host, slash, path = site.partition("/")
    tokens = re.findall(f"{_TOKEN}(?=[^A-Za-z0-9])", f"{host}/{path}")
    return site, verdict, rf"^([^/]*\.)?{re.escape(host + slash + path)}", tokens, 1


def host_word_rule(verdict: str, word: str) -> tuple:
    """A rule for hosts whose name holds ``word`` as a whole token; any site rule goes before it."""
    return word, verdict, rf"^([^/]*[^/a-z0-9])?{re.escape(word)}([^a-z0-9]|$)", [word], 0


def rule_table(spark: SparkSession, rules: list[tuple]) -> DataFrame:
    """Rules as rows: rule, verdict, pattern, tokens, rank (a higher rank goes first)."""
    rows = [F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict"), F.lit(p).alias("pattern"),
                     F.array(*map(F.lit, t)).cast("array<string>").alias("tokens"), F.lit(k).alias("rank"))
            for r, v, p, t, k in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def rule_index(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """``rules`` with the ``token`` each is filed under: its rarest among ``tokens`` (one row per URL and token).

    A rule without tokens can't be found and is refused.
    """
    named = rules.select("*", F.explode_outer("tokens").alias("token")).withColumn(
        "token", F.when(F.col("token").isNotNull(), F.col("token")).otherwise(
            F.raise_error(F.concat(F.lit("no literal token in rule "), "rule"))))
    counts = tokens.join(named.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")
    return named.join(counts, "token", "left").groupBy("rule", "verdict", "pattern", "rank").agg(rarest)


def judge_urls(urls: DataFrame, rules: list[tuple], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """All rows and columns of ``urls`` with host, path, rule, rule_rank and verdict (replacing such columns).

    ``rules`` come from ``site_rule`` and ``host_word_rule``.
    Among the rules that match ``host + path`` the one of the highest rank
    wins, then the longest.  Without a match (a null URL has none) rule is
    null and the verdict is ``default``.  Repeated rows stay repeated.
    """
    made = ["host", "path", "rule", "rule_rank", "verdict"]
    rest = [F.col(f"`{c}`") for c in urls.columns if c not in made]
    key = F.xxhash64(F.col(id_col), F.col(url_col))
    site = urls.select(key.alias("key"), F.concat(host_of(F.col(url_col)), path_of(F.col(url_col))).alias("site"))
    tokens = site.select("key", "site", F.explode(
        F.array_distinct(F.regexp_extract_all("site", F.lit(_TOKEN), F.lit(0)))).alias("token"))
    best = F.max(F.struct("rank", F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    # The rules came as a list through the driver, so they fit a task too, and no token is too frequent for the join.
    index = F.broadcast(rule_index(rule_table(urls.sparkSession, rules), tokens))
    found = (tokens.join(index, "token").where(F.expr("site rlike pattern"))
             .groupBy("key", "site").agg(best))
    host, path = host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")
    return (urls.select(*rest, host, path, key.alias("__key"), F.concat(host, path).alias("__site"))
            .join(found.withColumnsRenamed({"key": "__key", "site": "__site"}), ["__key", "__site"], "left")
            .select(*rest, "host", "path", F.col("best.rule").alias("rule"), F.col("best.rank").alias("rule_rank"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
