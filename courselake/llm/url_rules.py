"""Block URLs by rules mined from labelled pages, under rules stated by hand.

Frequent combinations of URL tokens are mined together with the label. Combinations
that imply a bad page often enough become rules. Each rule is filed under one of its
tokens, so a URL is only compared with rules that share a token with it.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.session import materialize

BAD = "=bad"
#: Rule and verdict; the host fits itself and its subdomains, the path is a prefix.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def site_rule(host: Column, path: Column, rules: dict[str, str] = SITE_RULES) -> Column:
    """The longest of ``rules`` that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: scheme, host labels, path words and query names, marked by place."""
    def words(text: Column, mark: str, pattern: str) -> Column:
        return F.transform(F.regexp_extract_all(F.lower(text), F.lit(pattern), F.lit(0)), lambda t: F.concat(F.lit(mark), t))

    query = F.regexp_extract(_after_scheme(url), r"\?([^#]*)", 1)
    scheme = F.array(F.concat(F.lit("scheme:"), F.lower(F.substring_index(url, "://", 1))))
    tokens = F.concat(F.when(F.instr(url, "://") > 0, scheme).otherwise(F.array()), words(url_host(url), "host:", r"[^.:@]+"),
                      words(url_path(url), "path:", r"\p{L}[\p{L}\p{N}_-]*"), words(query, "query:", r"(?<![^&])[^=&]+"))
    return F.coalesce(F.array_distinct(tokens), F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, min_support: float = 0.0005, min_confidence: float = 0.5, min_pages: int = 10) -> DataFrame:
    """Token combinations that mark bad pages: ``tokens``, ``confidence``, ``support``.

    ``labelled`` has ``url`` and a boolean ``bad``; rows with a null in either teach nothing.
    A rule needs ``min_support`` of all labelled pages, and ``min_pages`` at least, to fit it
    and be bad. A rule with a shorter one inside it that is as sure is dropped, as it could
    add nothing.
    """
    baskets = labelled.where("url is not null and bad is not null").select(
        F.concat(url_tokens(F.col("url")), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array())).alias("items"))
    min_support = min(1.0, max(min_support, min_pages / max(1, baskets.count())))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    rules = materialize(mined.where(F.col("consequent")[0] == BAD).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", "support"), "url-rules")
    shorter = rules.select(F.col("tokens").alias("inner"), F.col("confidence").alias("as_sure"), F.explode("tokens").alias("token"))
    covered = (rules.withColumn("token", F.explode("tokens")).join(shorter, "token")
               .where((F.size("inner") < F.size("tokens")) & (F.col("as_sure") >= F.col("confidence"))
                      & (F.size(F.array_except("inner", "tokens")) == 0)).select("tokens").distinct())
    return rules.join(covered, "tokens", "left_anti")


def matched_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values that contain all tokens of a rule, with the surest rule's confidence.

    Rules are filed under their longest token, which is rarely one that most URLs share.
    """
    filed = rules.select(F.array_max(
        F.transform("tokens", lambda t: F.struct(F.length(t).alias("n"), t.alias("t"))))["t"].alias("token"),
        F.col("tokens").alias("needed"), "confidence")
    seen = urls.select("url").where("url is not null").distinct().withColumn("tokens", url_tokens(F.col("url")))
    return (seen.withColumn("token", F.explode("tokens")).join(filed, "token")
            .where(F.size(F.array_except("needed", "tokens")) == 0).groupBy("url").agg(F.max("confidence").alias("confidence")))


def judge_urls(pages: DataFrame, labelled: DataFrame, site_rules: dict[str, str] = SITE_RULES,
               min_support: float = 0.0005, min_confidence: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``confidence`` and ``verdict``.

    A stated rule decides where one fits; else pages that a mined rule fits are blocked
    and all others allowed. Columns of these names are replaced. Null URLs and those
    without ``://`` have an empty host and path and are allowed.
    """
    marked = materialize(matched_urls(pages, mine_rules(labelled, min_support, min_confidence)), "blocked-urls")
    known = pages.drop("host", "path", "rule", "confidence", "verdict")
    host, path = F.coalesce(url_host(F.col("url")), F.lit("")), F.coalesce(url_path(F.col("url")), F.lit(""))
    judged = known.join(marked, "url", "left").withColumns({"host": host, "path": path})
    judged = judged.withColumn("rule", site_rule(F.col("host"), F.col("path"), site_rules))
    stated = F.element_at(F.create_map(*[F.lit(x) for pair in site_rules.items() for x in pair]), F.col("rule"))
    learned = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(stated, learned))
