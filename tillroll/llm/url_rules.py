"""URL filters: a sorted sweep of page addresses over nested host and path rules.

A host is turned round into a canonical key (``www.example.com`` becomes
``com.example.www.``), so a host and all of its subdomains form one interval
of sorted keys and the intervals of any two rules are nested or apart.  The
sweep sorts rule starts and addresses together; each rule start carries the
stack of rules active from there on (its own and those of the hosts above it),
and each address takes the last stack that started before it.  If a rule fits
an address, every rule start between the two lies inside that rule's interval,
so the stack always holds every rule that fits.

Addresses are dealt out at random over slices that each sweep the whole rule
list, which keeps a popular host from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import ascii_lower, read_corpus

#: (verdict, host, path): the rule fits the host and its subdomains where the path starts so.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of an address; both empty where there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return ascii_lower(part(1)), part(2)


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """(key, stack): for each host with rules, its rules and those of all hosts above it."""
    own = (
        rules.where("host is not null and path is not null and verdict is not null")
        .select(ascii_lower(F.col("host")).alias("host"), "path", "verdict")
        .distinct()
        .withColumn("key", host_key(F.col("host")))
        .select(
            "key",
            F.struct(
                (F.length("host") + F.length("path")).alias("size"),
                F.length("host").alias("host_size"),
                "verdict",
                "key",
                "path",
                F.concat("host", "path").alias("rule"),
            ).alias("entry"),
        )
    )
    labels = F.split(F.expr("left(key, length(key) - 1)"), r"\.", -1)
    above = (
        own.select("key")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(1), F.size(labels))))
        .select("key", F.concat(F.array_join(F.slice(labels, 1, F.col("depth")), "."), F.lit(".")).alias("upper"))
    )
    return (
        above.join(own.select(F.col("key").alias("upper"), "entry"), "upper")
        .groupBy("key")
        .agg(F.collect_list("entry").alias("stack"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", slices: int | None = None) -> DataFrame:
    """Host, path, deciding rule and verdict for every address in ``pages``.

    ``pages`` has page_id and url, ``rules`` has host, path and verdict; other
    columns are ignored.  The longest fitting rule decides (host and path
    together, then the host; a block wins what is left).  Without a fitting
    rule, ``rule`` is NULL and the verdict is ``default``.  A NULL url, or one
    without ``://``, has an empty host and path.  Repeated pages each get a row,
    and an empty rule list leaves every page with the default.

    ``slices``: into how many sweeps the addresses are dealt, four for each
    shuffle partition by default.  Each sweep sorts the whole rule list.
    """
    spark = pages.sparkSession
    slices = slices or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col("url"))
    addresses = pages.select("page_id", host.alias("host"), path.alias("path"), "url").select(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(slices)).cast("int").alias("slice"),
        host_key(F.col("host")).alias("key"),
        F.lit(1).alias("turn"),
        "page_id",
        "host",
        "path",
    )
    starts = rule_stacks(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "key", F.lit(0).alias("turn"), "stack"
    )
    sweep = Window.partitionBy("slice").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    fits = lambda e: F.col("key").startswith(e["key"]) & F.col("path").startswith(e["path"])
    return (
        addresses.unionByName(starts, allowMissingColumns=True)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .where("turn = 1")
        .withColumn("best", F.array_max(F.filter("stack", fits)))
        .select(
            "page_id",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every row of ``pages`` by :data:`RULES`."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(read_corpus(spark, data_dir, "pages"), rules)
