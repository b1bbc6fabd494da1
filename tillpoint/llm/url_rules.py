"""Allow and block rules for URLs by a sort-merge range join.

A host written backwards, label by label, begins like those of its parent
domains, so a rule covers an interval of the sorted hosts. Rules and URLs are
sorted together; a sweep keeps the rules that are open at each place, one per
level of nesting. Ranges of the order are swept in parallel, each starting with
what earlier ranges left open. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.key_filter import build_filter, with_membership
from tillpoint.llm.storage import written

#: Words of a host's name that mark advertising and spam where no rule decides.
SPAM_WORDS = ("bet", "bets", "casino", "escort", "jackpot", "loans", "pills", "poker", "porn", "replica", "sex", "slots", "viagra", "xxx")


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the path, A-Z in small letters; empty without ``://``."""
    return F.translate(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text from behind the host up to the query or fragment."""
    return F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _backwards(host: Column) -> Column:
    """``a.example.net`` as ``net.example.a.``; an empty host stays empty."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, "\\.", -1)), "."), F.lit(".")))


def _swept(points: DataFrame, depths: list[int]) -> DataFrame:
    """``points(part, host_key, rule, …)`` with ``open``: of the rules whose
    interval holds the point, the innermost. ``rule`` is filled for rules only."""
    order = ("part", "host_key", F.col("rule").isNull(), "row")
    # Written, so that ranges stay as they are when a lost task reads its files again.
    ranges = written(points.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    begun = [F.when(F.col("rule.depth") == d, F.col("rule")) for d in depths]
    place = F.struct("part", "host_key")
    left = ranges.where("rule is not null").groupBy("range").agg(*(F.max_by(b, F.when(b.isNotNull(), place)).alias(f"left{d}") for b, d in zip(begun, depths, strict=True)))
    # One row per range, at most as many as there are tasks.
    earlier = Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("range").distinct().join(left, "range", "left").select(
        F.col("range"), *(F.last(f"left{d}", ignorenulls=True).over(earlier).alias(f"left{d}") for d in depths))
    so_far = Window.partitionBy("range").orderBy(*order[:3]).rowsBetween(Window.unboundedPreceding, 0)
    swept = ranges.select("*", *(F.last(b, ignorenulls=True).over(so_far).alias(f"begun{d}") for b, d in zip(begun, depths, strict=True)))
    stack = [F.coalesce(f"begun{d}", f"left{d}") for d in depths]
    # A rule has ended once the hosts no longer begin like its own.
    still_open = [F.when((rule["part"] == F.col("part")) & F.startswith("host_key", rule["host_key"]), rule) for rule in reversed(stack)]
    return swept.join(F.broadcast(carried), "range").where("rule is null").withColumn("open", F.coalesce(*still_open))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", filter_bits: int = 20) -> DataFrame:
    """One row per row of ``pages``: ``id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules(host, path, verdict)`` fit their host and all its subdomains if the
    URL's path starts with theirs; an empty host fits all. The longest wins, of
    equally long ones that with the longer host; of contradictory ones ``block``.
    Without a rule, hosts named by ``SPAM_WORDS`` are blocked and others
    allowed. NULL and URLs without ``://`` have an empty host and path. Ids may
    be NULL or repeated, other columns have any names; an empty table of pages
    gives an empty result, one of rules leaves all to the words.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    known = written(rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        F.col("path").alias("part"), _backwards(F.col("host")).alias("host_key"), "verdict", F.concat("host", "path").alias("name"),
        F.when(F.col("host") == "", 0).otherwise(F.size(F.split("host", "\\.", -1))).alias("depth"), F.char_length("path").alias("path_length")), "rules")
    # Levels of nesting and lengths of paths, a few of each however many rules there are.
    depths, lengths = known.agg(F.sort_array(F.collect_set("depth")), F.sort_array(F.collect_set("path_length"))).first()
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    if not depths:
        return urls.select("id", "host", "path", F.lit(None).cast("string").alias("rule"), _by_words(F.col("host")).alias("verdict"))
    urls = written(urls, "urls")
    lengths = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.char_length("path"))
    begins = urls.select("row", "host", "path", F.explode(lengths).alias("n")).select(
        "row", _backwards(F.col("host")).alias("host_key"), F.expr("substring(path, 1, n)").alias("part")).withColumn("part_key", F.xxhash64("part"))
    parts = known.select(F.xxhash64("part").alias("part_key")).distinct()
    # Only beginnings that are the path of some rule take part in the sweep.
    likely = with_membership(begins, "part_key", build_filter(parts, "part_key", filter_bits), "likely", filter_bits).where("likely")
    rule = F.struct("part", "host_key", "depth", "name", "verdict")
    points = likely.select("part", "host_key", "row", F.lit(None).cast(known.select(rule.alias("r")).schema["r"].dataType).alias("rule")).union(
        known.select("part", "host_key", F.lit(-1).cast("long"), rule))
    best = _swept(points, depths).where("open is not null").groupBy("row").agg(
        F.max(F.struct(F.char_length("open.name").alias("length"), F.char_length("open.host_key").alias("host_length"), "open.name", "open.verdict")).alias("best"))
    return urls.join(best, "row", "left").select(
        "id", "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", _by_words(F.col("host"))).alias("verdict"))


def _by_words(host: Column) -> Column:
    return F.when(F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, SPAM_WORDS))), "block").otherwise("allow")
