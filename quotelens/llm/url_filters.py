"""URL filtering by rules on hosts and paths, with built-in functions only.

A rule fits its host and all subdomains, where the path starts with the rule's. Each URL is expanded
into the host suffixes and path directories under which a rule could stand. They are joined with the
rules by a short hash prefix, and the full digest confirms a match.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm.tables import ascii_lower, other_columns, read_corpus

ALLOW, BLOCK = "allow", "block"

# Rules of the job: host, start of the path, verdict.
RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (in ASCII lower case) and path of a URL; both are empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return ascii_lower(host), F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)


def _slashes(path: Column) -> Column:
    return F.char_length(path) - F.char_length(F.replace(path, F.lit("/"), F.lit("")))


def _directory(path: Column) -> Column:
    """The path up to its last slash."""
    return F.substr(path, F.lit(1), F.char_length(path) - F.char_length(F.substring_index(path, "/", -1)))


def _matched(found: DataFrame, text: Column, known: DataFrame) -> DataFrame:
    """Join ``text`` with the ``digest`` of ``known`` by its first 32 bits, then confirm all of it."""
    found = found.withColumn("own_digest", F.sha2(text, 256))
    pairs = found.join(known, F.substring("own_digest", 1, 8) == F.substring("digest", 1, 8))
    return pairs.where("own_digest = digest").drop("own_digest", "digest")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """``pages`` (url, any other columns) with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has host, path and verdict. The longest fitting rule decides, of equally long ones that
    with the longer host; a rule given with both verdicts blocks. A URL that no rule fits has a null
    rule and the verdict ``otherwise``; so has a null URL or one without ``://``, whose host and path
    are empty. Every row stays, repeated ones too. Columns of ``pages`` named like a result are replaced.
    """
    rules = rules.where("host != ''").groupBy(ascii_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path")).agg(F.max("verdict").alias("verdict"))
    tail = F.char_length("path") - F.char_length(_directory(F.col("path")))
    digest = F.sha2(F.concat("host", "path"), 256).alias("digest")
    places = rules.groupBy(F.sha2(F.concat("host", _directory(F.col("path"))), 256).alias("digest")).agg(F.collect_set(tail).alias("tails"))
    widest = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(_slashes(F.col("path")))).first()
    labels, depth = widest[0] or 1, widest[1] or 0

    host, path = url_host_and_path(F.col("url"))
    own = other_columns(pages, "host", "path", "rule", "verdict")
    judged = pages.select(F.struct(*own).alias("own"), host.alias("host"), path.alias("path"))
    urls = judged.where("host != ''").select("host", "path").distinct()

    # A URL repeats no host suffix and no directory, however many labels the rules have.
    suffixes = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in range(1, labels + 1))))
    levels = F.sequence(F.lit(0), F.least(_slashes(F.col("path")), F.lit(depth)))
    directories = F.transform(levels, lambda n: F.when(n == 0, "").otherwise(F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/"))))
    expanded = urls.withColumn("suffix", F.explode(suffixes)).withColumn("directory", F.explode(directories))
    near = _matched(expanded, F.concat("suffix", "directory"), places).withColumn("tail", F.explode("tails"))
    near = near.withColumn("n", F.char_length("directory") + F.col("tail")).where(F.char_length("path") >= F.col("n")).select("host", "path", "suffix", F.substr("path", F.lit(1), F.col("n")).alias("start"))
    known = rules.select(digest, "verdict")
    rule = F.concat("suffix", "start")
    fits = _matched(near, rule, known).groupBy("host", "path").agg(
        F.max_by(F.struct(rule.alias("rule"), "verdict"), F.struct(F.char_length(rule), F.char_length("suffix"))).alias("best"))
    return judged.join(fits, ["host", "path"], "left").select("own.*", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the URL of every row of ``pages`` by the rules of the job."""
    pages = read_corpus(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, RULES)).drop("url")


# DuckDB SQL of the page verdicts; used to test the Spark code.
PAGE_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), cut AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages
), parts AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(substr(rest, length(regexp_extract(rest, '^[^/?#]*')) + 1), '^[^?#]*') AS path
    FROM cut
)
SELECT page_id, host, path,
       (SELECT rule_host || rule_path FROM rules WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
        ORDER BY length(rule_host || rule_path) DESC LIMIT 1) AS rule,
       coalesce((SELECT verdict FROM rules WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
                 ORDER BY length(rule_host || rule_path) DESC LIMIT 1), 'allow') AS verdict
FROM parts
"""
