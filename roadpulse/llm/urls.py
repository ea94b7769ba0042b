"""URL rules, looked up by their rarest literal token.

The text of a rule shows which tokens any fitting URL must hold. Each rule is filed
under the one of its tokens that the fewest URLs hold. The tokens of a URL fetch the rules filed under
them, and only those run their regular expression, so the cost follows the matches and not the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.workspace import table_path

_SIGNS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_TOKENS = rf"[^{_SIGNS}]+"
#: Tokens that a rule names in full: no wildcard beside them, and a sign after them.
_WHOLE = re.compile(rf"(?<![^{_SIGNS}])(?<!\*)[^{_SIGNS}]+(?=[{_SIGNS}])(?!\*)").findall


@dataclass(frozen=True)
class SiteRule:
    """``site`` is a host and the start of a path, as in ``example.com/news/``; subdomains are included."""

    site: str
    verdict: str


@dataclass(frozen=True)
class PatternRule:
    """``pattern`` is like a site, with ``*`` for any text (in the host: up to its end) and ``^`` for the edge of a word.

    It must name a whole word, as in ``shop.*/sale/`` or ``*^casino^*/``, but not ``*casino*/``.
    """

    pattern: str
    verdict: str = "block"


#: Sites whose pages are no use as training text.
SITE_RULES = (
    SiteRule("net/", "block"),
    SiteRule("example.net/en/", "allow"),
    SiteRule("example.com/de/", "block"),
    SiteRule("org/fr/", "allow"),
)

#: Words in a host name that mark shops for pills, link farms, gambling and adult pages.
PATTERN_RULES = tuple(
    PatternRule(f"*^{word}^*/")
    for word in ("adult", "bet", "casino", "escort", "lottery", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _tokens(host: Column, path: Column) -> Column:
    """Distinct runs of letters and digits in host and path."""
    return F.array_distinct(F.regexp_extract_all(F.concat(host, path), F.lit(_TOKENS), F.lit(0)))


def _regex(rule: str) -> str:
    """Regular expression of a pattern on host and path."""
    host, slash, path = rule.partition("/")
    edge = rf"(?:(?<![^{_SIGNS}])|(?![^{_SIGNS}]))"

    def part(text: str, anything: str) -> str:
        return "".join({"*": anything, "^": edge}.get(c) or re.escape(c) for c in text)

    # A pattern for whole hosts also fits addresses without a path.
    end = "(?:/|$)" if slash and not path else slash
    return rf"(?s)^(?:[^/]*\.)?{part(host, '[^/]*')}{end}{part(path, '.*')}"


def _filed(rule: str, kind: str, verdict: str, regex: str) -> list[tuple[str, str, str, str, str]]:
    """One row for each token under which a rule may be filed."""
    tokens = sorted(set(_WHOLE(rule)))
    if not tokens:
        raise ValueError(f"the rule {rule!r} names no whole word")
    return [(rule, kind, verdict, regex, token) for token in tokens]


def judge_urls(pages: DataFrame, sites: Sequence[SiteRule] = SITE_RULES, patterns: Sequence[PatternRule] = PATTERN_RULES) -> DataFrame:
    """``pages`` (with ``url``) plus ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    Of the fitting site rules the longest decides and is named in ``rule``. Without one, a fitting pattern
    rule decides and is named in ``pattern`` (of several, the last in order of text). Everything
    else is allowed, null and broken URLs too. A rule that names no whole word raises an error. Input columns with these five names are replaced.
    """
    spark = pages.sparkSession
    rows = [row for r in sites for row in _filed(r.site, "site", r.verdict, rf"^([^/]*\.)?{re.escape(r.site)}")]
    rows += [row for r in patterns for row in _filed(r.pattern, "pattern", r.verdict, _regex(r.pattern))]
    rules = spark.createDataFrame(rows, "name string, kind string, verdict string, regex string, token string")
    host, path = host_and_path(F.col("url"))
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "pattern", "_rules")]
    split = pages.select(*names, host.alias("host"), path.alias("path"))
    # Copies of an address are judged once.
    tokens = split.select("host", "path").distinct().select("host", "path", F.explode(_tokens(F.col("host"), F.col("path"))).alias("token"))
    held = tokens.join(rules.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("kind", "name").orderBy(F.coalesce("n", F.lit(0)), "token")
    index = rules.join(held, "token", "left").withColumn("_place", F.row_number().over(rarest)).where("_place = 1")
    fits = F.regexp_like(F.concat("host", "path"), F.col("regex"))
    # Site rules rank above patterns, longer ones above shorter ones; patterns go by their text.
    rank = F.struct(
        (F.col("kind") == "site").alias("site"),
        F.when(F.col("kind") == "site", F.length("name")).otherwise(0).alias("length"),
        "name",
        "verdict",
    )
    found = tokens.join(index.select("token", "kind", "name", "verdict", "regex"), "token").where(fits)
    found = found.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(F.max(rank).alias("_best"))
    site, name = F.col("_best.site"), F.col("_best.name")
    return split.join(found, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left").select(
        *names,
        "host",
        "path",
        F.when(site, name).alias("rule"),
        F.coalesce("_best.verdict", F.lit("allow")).alias("verdict"),
        F.when(~site, name).alias("pattern"),
    )


def url_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page address."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "pattern")
