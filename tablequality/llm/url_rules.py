"""Allow and block rules for web addresses, matched by hashed expressions.

A rule is a host and a path prefix.  It fits an address when the address's
host is the rule's host or a subdomain of it, and the address's path starts
with the rule's path.  Each distinct address is expanded into the expressions
a rule could have - every host suffix joined to every path prefix that is as
long as some rule's path - and these meet the rules in an equi-join on the
first eight hex digits of their SHA-256.  The full digest then confirms a
match, and the longest matching rule decides.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
#: Hex digits of a digest that serve as the join key.
KEY_DIGITS = 8
#: Stands between host and path in a digest; neither part of an address can hold it.
SEPARATOR = "?"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case.

    Empty for a null address or one without ``://``.
    """
    host = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty where :func:`url_host` is undefined."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default_verdict: str = "allow",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    The longest fitting rule (characters of host and path together) wins; of
    two equally long rules the longer host wins, and of two verdicts for one
    rule ``block`` wins.  Pages that no rule fits have a null ``rule`` and
    ``default_verdict``.  Rules with a null host, path or verdict, or an empty
    host, are ignored.  Null addresses and addresses without ``://`` get an
    empty host and path, which no rule fits.  Repeated pages are judged each;
    existing columns named like the new ones are replaced.

    Only the distinct lengths of rule paths reach the driver: one number per
    length, so no more than the longest address has characters.
    """
    usable = rules.where(
        F.col("host").isNotNull() & (F.col("host") != "") & F.col("path").isNotNull() & F.col("verdict").isNotNull()
    ).select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
    lengths = sorted(row[0] for row in usable.select(F.length("path")).distinct().collect())

    placed = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    matches = _best_rules(placed.select("host", "path"), usable, lengths)
    others = [F.col(f"p.`{name}`") for name in placed.columns if name not in ("rule", "verdict")]
    return (
        placed.alias("p")
        .join(matches.alias("m"), (F.col("p.host") == F.col("m.host")) & (F.col("p.path") == F.col("m.path")), "left")
        .select(
            *others,
            F.col("m.rule").alias("rule"),
            F.coalesce("m.rule_verdict", F.lit(default_verdict)).alias("verdict"),
        )
    )


def _best_rules(places: DataFrame, rules: DataFrame, lengths: list[int]) -> DataFrame:
    """The winning rule of every distinct host and path that some rule fits."""
    suffixes = F.expr("transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))")
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    prefixes = F.transform(fitting, lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = (
        places.where("host != ''")
        .distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("prefix", F.explode(prefixes))
        .withColumn("digest", F.sha2(F.concat_ws(SEPARATOR, "suffix", "prefix"), 256))
        .select("host", "path", "digest", F.substring("digest", 1, KEY_DIGITS).alias("key"))
    )
    hashed = rules.select(
        F.col("host").alias("rule_host"),
        F.concat("host", "path").alias("rule"),
        F.col("verdict").alias("rule_verdict"),
        F.sha2(F.concat_ws(SEPARATOR, "host", "path"), 256).alias("rule_digest"),
    )
    hashed = hashed.withColumn("key", F.substring("rule_digest", 1, KEY_DIGITS))
    rank = F.struct(
        F.length("rule").alias("length"),
        F.length("rule_host").alias("host_length"),
        (F.col("rule_verdict") == "block").alias("blocks"),
        "rule",
        "rule_verdict",
    )
    return (
        expressions.join(hashed, "key")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max(rank).alias("best"))
        .select("host", "path", "best.rule", "best.rule_verdict")
    )
