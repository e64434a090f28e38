"""Allowing and blocking web pages by rules for parts of sites.

A rule has a host and the beginning of a path, and fits that host and all its subdomains.
With a host's labels in reverse order, a rule covers an interval of sorted hosts and, within
them, an interval of sorted paths.  Such intervals lie side by side or one in another, so a
sweep over sorted urls and interval ends needs no more than a stack of the open rules.  The
stack is kept by depth: the innermost open interval is the last one that began at the present
depth.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tessera.llm.common import read_table

#: Host, beginning of the path, and verdict.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case, and the path after it.

    Both are empty for a null url and for one without ``://``.
    """
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return (F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit("")),
            F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit("")))


def _host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each followed by a dot: parents begin their subdomains' keys."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")).cast("binary")


def _ends(start: Column) -> Column:
    """The two ends of the interval of all keys that begin with ``start``; no text holds the byte FF."""
    return F.array(F.struct(start.alias("at"), F.lit(1).alias("step")),
                   F.struct(F.concat(start, F.lit(b"\xff")).alias("at"), F.lit(-1).alias("step")))


def rules_by_host(rules: DataFrame) -> DataFrame:
    """For each host that has rules, those that hold there: ``site``, ``path``, ``rule`` and ``verdict``.

    A host takes over the rules of its parent domains.  Rules that a longer one around them
    always beats are left out, so that of the rules that fit a url the one with the longest
    path is the longest altogether.  Rules of equal length: the one of the longer host wins;
    of equal rules with different verdicts, ``block`` does.
    """
    labels = F.split("site", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    known = rules.select("host", "path", "verdict")
    taken = (known.select(F.col("host").alias("site")).distinct().select("site", F.explode(parents).alias("host"))
             .join(known, "host"))
    rule = F.concat("host", "path")
    best = taken.groupBy("site", "path").agg(
        F.max(F.struct(F.length(rule).alias("length"), F.col("verdict"), rule.alias("rule"))).alias("best"))
    best = best.select("site", "path", "best.*")
    around = best.select("site", F.col("path").alias("outer_path"), F.col("length").alias("outer_length"))
    inner = best.where("path != ''").select(
        "site", "path", "length", F.explode(F.sequence(F.lit(0), F.length("path") - 1)).alias("cut"))
    beaten = (inner.withColumn("outer_path", F.substr("path", F.lit(1), F.col("cut")))
              .join(around, ["site", "outer_path"]).where("outer_length >= length").select("site", "path").distinct())
    return best.join(beaten, ["site", "path"], "left_anti").select("site", "path", "rule", "verdict")


def _sweep(rows: DataFrame, group: list[str], at: str, step: str, label: str, into: str) -> DataFrame:
    """Add as ``into`` the ``label`` of the innermost interval that is open at each row, in the order of ``at``.

    Rows with a ``step`` of 1 open an interval, those with -1 close one.
    """
    def so_far(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(at, F.desc(step)).rowsBetween(Window.unboundedPreceding, 0)

    opened = F.when(F.col(step) == 1, F.col(label))
    return (rows.withColumn("depth", F.sum(step).over(so_far(*group)))
            .withColumn(into, F.last(opened, ignorenulls=True).over(so_far(*group, "depth"))).drop("depth"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest rule that fits wins; a page
    without one has a null ``rule`` and the verdict ``otherwise``.  Pages with a null url or id and
    repeated rows all stay; other columns are ignored.

    Pages are spread evenly over slices, whatever their hosts, and each slice has all rules.
    """
    slices = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col("url"))
    nothing = F.lit(None)
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).select(
        F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(slices)).cast("int").alias("slice"),
        F.struct("page_id", "host", "path").alias("page"),
        _host_key(F.col("host")).alias("host_at"), F.lit(0).alias("host_step"), nothing.cast("string").alias("site"),
        F.col("path").cast("binary").alias("path_at"), F.lit(0).alias("path_step"),
        nothing.cast("struct<rule: string, verdict: string>").alias("fits"))
    held = rules_by_host(rules.where("host != '' and path is not null"))
    sites = held.select("site").distinct().select("site", F.inline(_ends(_host_key(F.col("site")))))
    paths = held.select("site", F.struct("rule", "verdict").alias("fits"), F.inline(_ends(F.col("path").cast("binary"))))
    every_slice = F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")
    hosts_open = sites.select(every_slice, F.col("at").alias("host_at"), F.col("step").alias("host_step"), "site",
                              F.lit(0).alias("path_step"))
    paths_open = paths.select(every_slice, F.lit(0).alias("host_step"), "site", F.col("at").alias("path_at"),
                              F.col("step").alias("path_step"), "fits")
    rows = (urls.unionByName(hosts_open, allowMissingColumns=True).unionByName(paths_open, allowMissingColumns=True)
            .repartition(slices, "slice"))
    placed = _sweep(rows, ["slice"], "host_at", "host_step", "site", "around").where("host_step = 0")
    placed = placed.withColumn("site", F.coalesce("site", "around"))
    judged = _sweep(placed, ["slice", "site"], "path_at", "path_step", "fits", "decides").where("page is not null")
    return judged.select("page.*", "decides.rule", F.coalesce("decides.verdict", F.lit(otherwise)).alias("verdict"))


def verdicts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the urls of all pages by :data:`SITE_RULES`."""
    return judge_urls(read_table(spark, folder, "pages"),
                      spark.createDataFrame(SITE_RULES, "host string, path string, verdict string"))
