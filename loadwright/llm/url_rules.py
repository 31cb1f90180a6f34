"""Allow and block rules for URLs, matched by hashed expressions.

A rule names a host and the beginning of a path. It fits a URL when the host is
the rule's or one of its subdomains and the path begins with the rule's. Each
URL is expanded into the host-suffix and path-prefix expressions that a rule
could have; these meet the rules in an equi-join on a short digest prefix, and
the full digests confirm the match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.storage import stored

PREFIX_HEX_DIGITS = 8


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between '://' and the next '/', '?' or '#', A-Z lower-cased;
    '' for NULL and for texts without '://'."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; '' as for url_host."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, *, id_column: str = "page_id", default: str = "allow") -> DataFrame:
    """The verdict on every URL: id, host, path, rule and verdict.

    ``rules`` has the columns host, path and verdict ('allow' or 'block'). The
    longest fitting rule wins; of equally long ones the one with the longer
    host, then a blocking one. Without a fitting rule, ``rule`` is NULL and the
    verdict is ``default``. Each input row gives one row; a NULL url has an empty
    host and path. Rules with a NULL host or path never fit.
    """
    url = F.col("url")
    judged = pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"))

    known = rules.select("host", "path", "verdict").where("host IS NOT NULL AND path IS NOT NULL").distinct()
    expression = F.concat("host", "path")
    known = known.select(
        expression.alias("rule"), F.length("host").alias("host_length"), "verdict",
        F.size(F.split("host", r"\.", -1)).alias("labels"), F.length("path").alias("characters"),
        F.sha2(expression, 256).alias("rule_digest"),
    )
    # the shapes that rules have: as many as pairs of label count and path length, however many rules there are
    shapes = known.select("labels", "characters").distinct().collect()
    if not shapes:
        return judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    shape = F.explode(F.array(*(F.struct(F.lit(s[0]).alias("labels"), F.lit(s[1]).alias("characters")) for s in shapes)))

    expanded = (
        judged.select("host", "path").distinct()
        .select("host", "path", shape.alias("shape"))
        .where((F.size(F.split("host", r"\.", -1)) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.characters")))
        .select("host", "path", F.sha2(F.concat(
            F.expr("substring_index(host, '.', -shape.labels)"), F.expr("substring(path, 1, shape.characters)")
        ), 256).alias("digest"))
    )
    short = lambda digest: F.substring(digest, 1, PREFIX_HEX_DIGITS)
    hits = expanded.withColumn("prefix", short("digest")).join(
        known.withColumn("prefix", short("rule_digest")), "prefix"
    ).where("digest = rule_digest")
    precedence = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict")
    best = hits.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    best = stored(best.select("host", "path", "best.rule", "best.verdict"), "url-verdicts")
    return judged.join(best, ["host", "path"], "left").select(
        id_column, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
