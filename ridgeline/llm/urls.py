"""A filter for web addresses that learns which kinds of paths lead to junk.

Per host, the paths form a tree of templates, as deep as the paths are. Numbers and ids
inside a segment become placeholders. Names with few labelled pages, or with a share of
junk that does not differ from their siblings' beyond chance, become one wildcard; all
others keep a branch of their own, however many there are. A template is blocked when
its share of junk, smoothed towards that of its parent, reaches a limit and lies above
the share of all pages beyond chance. Hand-written rules on hosts and paths come first.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import ensure_checkpoint_dir
from ridgeline.sources.tables import read_table

RULES = {  # host/path: verdict; a rule also covers subdomains and deeper paths
    "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
    "net/es/": "block", "net/fr/": "block",
}
FEW = 5  # names with fewer labelled pages than this have no branch of their own
PRIOR = 5.0  # labelled pages that the parent's share is worth
CHANCE = 1.96  # standard errors within which two shares count as alike
MAX_JUNK = 0.5
JUNK_WORDS = r"(?i)(?<![a-z])(?:ads|adult|bets?|betting|casino|escorts?|pills|poker|porn|spam|viagra|xxx)(?![a-z])"
NOISE = r"[#*$%&|]{3}"  # symbols that garbled text is full of


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z
    in lower case; empty for a null or an address without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty like ``host_of``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers the address, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def segments(path: Column) -> Column:
    """The path's segments with digits and long ids replaced by placeholders; slashes at
    the end do not count."""
    plain = F.regexp_replace(F.regexp_replace(path, r"[0-9a-fA-F-]{16,}", "{id}"), r"[0-9]+", "{n}")
    return F.split(F.regexp_replace(F.rtrim(plain, F.lit("/")), "^/", ""), "/", -1)


def template_tree(pages: DataFrame) -> DataFrame:
    """Count the labelled pages of each template and judge it: ``_host``, ``_parts``,
    ``_junk``, the smoothed share of junk, ``_least``, what that share is at least beyond
    chance, and ``_overall``, the share of all pages, for every distinct list of segments.

    ``pages`` has ``_host``, ``_parts`` and ``_bad`` (null when unlabelled). Pages are added
    up before anything else, so a host with most of the pages is no larger than others.
    A level is added while a place has both kinds of pages and paths that go on.
    """
    place = ["_host", "_node"]
    leaves = pages.groupBy("_host", "_parts").agg(
        F.count("_bad").alias("_seen"), F.coalesce(F.sum(F.col("_bad").cast("int")), F.lit(0)).alias("_b")).checkpoint()
    seen, bad = leaves.agg(F.sum("_seen"), F.sum("_b")).first()
    overall = (bad or 0) / max(seen or 0, 1)
    sums = (F.sum("_seen").alias("_n"), F.sum("_b").alias("_k"), F.max(F.size("_parts")).alias("_deep"))
    smooth = lambda parent: (F.col("_k") + PRIOR * parent) / (F.col("_n") + PRIOR)
    tops = leaves.groupBy("_host").agg(*sums).withColumn("_junk", smooth(F.lit(overall)))
    tree = leaves.join(tops, "_host").withColumn("_node", F.lit(""))
    done, level = [], 0
    while True:
        tree = tree.checkpoint()
        splits = (F.col("_k") > 0) & (F.col("_k") < F.col("_n")) & (F.col("_n") > FEW) & (F.col("_deep") > level)
        done.append(tree.where(~splits))
        tree = tree.where(splits)
        if tree.isEmpty():
            break
        tree = tree.withColumn("_name", F.coalesce(F.get("_parts", F.lit(level)), F.lit("")))
        names = tree.groupBy(*place, "_name").agg(
            F.sum("_seen").alias("_own_n"), F.sum("_b").alias("_own_k"), F.max("_n").alias("_n"), F.max("_k").alias("_k"))
        rest = F.col("_n") - F.col("_own_n")
        pooled = F.col("_k") / F.col("_n")
        error = F.sqrt(pooled * (1 - pooled) * F.try_divide(F.col("_n"), F.col("_own_n") * rest))
        apart = F.abs(F.try_divide("_own_k", "_own_n") - F.try_divide(F.col("_k") - F.col("_own_k"), rest))
        own = names.where((F.col("_own_n") >= FEW) & (apart > CHANCE * error)) \
            .select(*place, "_name", F.concat(F.lit("="), "_name").alias("_branch"))
        tree = tree.join(own, [*place, "_name"], "left").withColumnRenamed("_junk", "_above").withColumn(
            "_node", F.concat_ws("/", "_node", F.coalesce("_branch", F.lit("*")))).withColumnRenamed("_n", "_all")
        # A branch that holds all pages of its place says nothing new.
        rates = tree.groupBy(*place).agg(*sums, F.max("_above").alias("_above"), F.max("_all").alias("_all")) \
            .withColumn("_junk", F.when(F.col("_n") == F.col("_all"), F.col("_above")).otherwise(smooth(F.col("_above"))))
        tree = tree.select(*place, "_parts", "_seen", "_b").join(rates.drop("_above", "_all"), place)
        level += 1
    junk = F.col("_junk")
    least = junk - CHANCE * F.sqrt(junk * (1 - junk) / (F.col("_n") + PRIOR))
    return reduce(DataFrame.unionByName, done).select(
        "_host", "_parts", "_node", "_junk", least.alias("_least"), F.lit(overall).alias("_overall"))


def filter_urls(pages: DataFrame, url: str = "url", junk: Column | None = None,
                rules: dict[str, str] | None = None, max_junk: float = MAX_JUNK) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    ``junk`` says of each row whether its page is junk, or null where that is not known;
    without any such row the templates block nothing. Columns that already have one of
    the four names are replaced.
    """
    made = ("host", "path", "rule", "verdict")
    rules = RULES if rules is None else rules
    cols = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in made]
    parsed = pages.select(*cols, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("_parts", segments(F.col("path")))
    ensure_checkpoint_dir(pages.sparkSession)
    known = pages.select(host_of(F.col(url)).alias("_host"), segments(path_of(F.col(url))).alias("_parts"),
                         (F.lit(None).cast("boolean") if junk is None else junk).alias("_bad"))
    clear = (F.col("_junk") >= max_junk) & (F.col("_least") > F.least(F.col("_overall"), F.lit(max_junk)))
    blocked = template_tree(known).where(clear).select("_host", "_parts", F.lit(True).alias("_no"))
    both = parsed.join(blocked, (parsed["host"] == blocked["_host"]) & (parsed["_parts"] == blocked["_parts"]), "left")
    by_rule = reduce(lambda other, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(other), rules,
                     F.lit(None).cast("string"))
    verdict = F.coalesce(by_rule, F.when(F.col("_no"), F.lit("block")).otherwise(F.lit("allow")))
    return both.select(*[parsed[f"`{c.strip('`')}`"] for c in parsed.columns if c != "_parts"], verdict.alias("verdict"))


def garbled(html: Column) -> Column:
    """Whether a page's text is full of stray symbols: one run of them for every 500
    characters or more. Null for a page without text."""
    return F.when(F.length(html) > 0, F.regexp_count(html, F.lit(NOISE)) * 500 > F.length(html))


def junk_page(url: Column, html: Column) -> Column:
    """Whether a page is junk by a telling word in its host or path, or else by its text."""
    return F.when(F.concat_ws("/", host_of(url), path_of(url)).rlike(JUNK_WORDS), True).otherwise(garbled(html))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, matching rule and verdict for every crawled page, to clean the list of
    addresses before the next crawl."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return filter_urls(pages, junk=junk_page(F.col("url"), F.col("html"))).select("page_id", "host", "path", "rule", "verdict")
