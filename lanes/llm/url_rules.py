"""Allow and block rules for URLs, applied by a sorted sweep over hosts.

A host's labels in reverse order make a key under which a domain and its subdomains are one interval.
Rules' intervals are nested or apart. Sorted together with the URLs' keys, each boundary carries the
stack of rules that are open there, and each URL takes the stack of the last boundary before it. The
longest rule of the stack whose path the URL's path starts with decides. All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEPARATOR, AFTER_SEPARATOR = "\x01", "\x02"  # below every character of a host name
DEFAULT_VERDICT = "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, up to the first slash, question mark or hash, and the path after it; else both empty."""
    rest = F.when(F.locate("://", url) > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each with a separator after it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), SEPARATOR), F.lit(SEPARATOR))


def _boundaries(rules: DataFrame) -> DataFrame:
    """(key, open): where a domain's interval begins or ends, and the rules that are open from there on."""
    rules = rules.select("host", "path", "verdict", host_key(F.col("host")).alias("key")).distinct()
    by_host = rules.groupBy("key").agg(F.collect_list(F.struct("host", "path", "verdict")).alias("own"))
    labels = F.split("key", SEPARATOR)
    outer = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), SEPARATOR), F.lit(SEPARATOR)))
    nested = by_host.select("key", F.explode(outer).alias("outer")).join(by_host.select(F.col("key").alias("outer"), "own"), "outer")
    stacks = nested.groupBy("key").agg(
        F.flatten(F.collect_list("own")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("outer") != F.col("key"), F.col("own")))).alias("after"),
    )
    end = F.concat(F.expr("left(key, char_length(key) - 1)"), F.lit(AFTER_SEPARATOR))
    return stacks.select(F.explode(F.array(F.struct("key", F.col("inside").alias("open")), F.struct(end.alias("key"), F.col("after").alias("open")))).alias("b")).select("b.*")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """All rows of `pages` with host, path, rule and verdict.

    `rules` has host, path and verdict. A rule fits its host and all subdomains where the URL's path starts with
    the rule's; the longest (host and path) wins, then the greater text. Without a rule, `rule` is null and
    the verdict is "allow". Null URLs have an empty host and path. Columns of the input named like those added
    are replaced. URLs are dealt out evenly, so a host may have any share of them; every part gets all
    boundaries of the rules.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.withColumns({"key": host_key(F.col("host")), "part": F.pmod(F.monotonically_increasing_id(), F.lit(parts))})
    edges = _boundaries(rules).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    swept = urls.unionByName(edges, allowMissingColumns=True)
    # At equal keys boundaries stand before URLs.
    sweep = Window.partitionBy("part").orderBy("key", F.col("page").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = swept.withColumn("open", F.last("open", ignorenulls=True).over(sweep)).where("page is not null")

    def fits(rule: Column) -> Column:
        inside = (F.col("host") == rule["host"]) | F.endswith(F.col("host"), F.concat(F.lit("."), rule["host"]))
        return inside & F.startswith(F.col("path"), rule["path"])

    ranked = F.transform(
        F.filter("open", fits),
        lambda r: F.struct(F.char_length(F.concat(r["host"], r["path"])).alias("length"), F.concat(r["host"], r["path"]).alias("rule"), r["verdict"].alias("verdict")),
    )
    best = swept.withColumn("best", F.array_max(ranked))
    kept = [F.col(f"page.`{c}`") for c in pages.schema["page"].dataType.names if c not in ("host", "path", "rule", "verdict")]
    return best.select(*kept, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
