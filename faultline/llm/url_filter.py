"""Judge URLs by a list of canonical URL prefixes (host and path).

A listed entry covers its host with all subdomains, for paths that start with its path. The
candidates of a URL (its host's suffixes with its path's prefixes) first pass a blocked Bloom
filter of the list; what passes is joined exactly, so false positives don't reach the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The filter has at most this many blocks of 64 bits. A longer list fills it more, which costs
#: speed but changes no result, so the broadcast stays below a few megabytes for any list.
FILTER_BLOCKS = 1 << 18

#: Which parts of which sites to keep, the rules of the crawl of `pages`.
CRAWL_RULES_SQL = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(host: Column, path: Column) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(FILTER_BLOCKS))


def _bits(host: Column, path: Column) -> Column:
    """Four of a block's 64 bits."""
    code = F.xxhash64(path, host, F.lit(1))
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftright(code, 6 * k).bitwiseAND(63).cast("int")) for k in range(4)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def blocked_filter(listed: DataFrame) -> DataFrame:
    """The Bloom filter of (host, path) rows: one row (block, word) for each block in use."""
    return listed.groupBy(_block(F.col("host"), F.col("path")).alias("block")).agg(
        F.bit_or(_bits(F.col("host"), F.col("path"))).alias("word")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row (page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict; entries with a null are ignored. The longest fitting
    entry decides; of equal ones the verdict that sorts last. URLs without one, null ones included, get
    ``default`` and a null rule. Repeated pages stay repeated; other columns are not read.
    """
    url = F.col("url")
    urls = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    listed = rules.select("host", "path", "verdict").dropna()
    # As many as there are different lengths of listed paths, whatever the list's size.
    lengths = sorted(r[0] for r in listed.select(F.length("path")).distinct().collect())

    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.array_distinct(F.array(*[F.substring("path", 1, n) for n in lengths]))
    possible = (
        urls.where(F.col("host") != "")
        .select("page_id", "host", "path", F.explode(suffixes).alias("rule_host"))
        .select("*", F.explode(prefixes).alias("rule_path"))
        .withColumn("block", _block(F.col("rule_host"), F.col("rule_path")))
        .withColumn("bits", _bits(F.col("rule_host"), F.col("rule_path")))
        .join(F.broadcast(blocked_filter(listed)), "block")
        .where(F.col("word").bitwiseAND(F.col("bits")) == F.col("bits"))
    )
    exact = listed.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    rule = F.concat("rule_host", "rule_path")
    best = (
        possible.join(exact, ["rule_host", "rule_path"])
        .groupBy("page_id", "host", "path")
        .agg(F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("best"))
    )
    page, found = urls.alias("page"), best.alias("found")
    same = [F.col(f"page.{c}").eqNullSafe(F.col(f"found.{c}")) for c in ("page_id", "host", "path")]
    return page.join(found, same[0] & same[1] & same[2], "left").select(
        "page.page_id", "page.host", "page.path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def crawl_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the crawl's rules on every page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), spark.sql(CRAWL_RULES_SQL))
