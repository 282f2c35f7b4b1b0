"""Allowing and blocking pages by rules on host and path prefixes.

A rule such as ``example.org/en/`` fits the host, its subdomains and every path that begins with the
rule's. The longest fitting rule decides.

Written with the host's labels reversed (``org.example/en/``), a rule covers one interval of sorted
keys, and the intervals of two rules are nested or disjoint. Urls and rules are therefore matched by
one sweep over the sorted keys, which keeps a stack of the rules that are open at each point: a url
takes the rule on top. In Spark terms, a running sum over interval starts and ends is the height of
the stack, and the last start at that height is its top. As a rule also fits subdomains, a url is
swept once for each of its parent domains that has rules.

Urls are reduced to distinct (host, path) pairs first. The pairs of a domain are dealt to as many
sweeps as they need, each with a copy of the domain's rules and at least as many pairs as rules, so
the copies never outgrow the urls and no sweep grows with a popular domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored

ALLOW, BLOCK = "allow", "block"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SWEEP_PAIRS = 500

# Where keys are equal, a rule opens before the urls that equal it and closes after them.
OPENS, URL, CLOSES = 0, 1, 2


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to a ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _reversed(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def rule_segments(rules: DataFrame) -> DataFrame:
    """For each point where a rule opens or closes, the rule on top of the stack from there on.

    ``rules`` has ``rule`` (host and path) and ``verdict``. Rules without a host are left out; of
    rules given twice, a blocking one counts.
    """
    host = F.regexp_extract("rule", r"^[^/]*", 0)
    rules = (
        rules.groupBy("rule").agg(F.max("verdict").alias("verdict"))
        .select("rule", "verdict", host.alias("host"), F.regexp_extract("rule", r"^[^/]*(.*)$", 1).alias("path"))
        .where("host != ''")
    )
    domain = _reversed(F.split(F.translate("host", CAPITALS, CAPITALS.lower()), r"\."))
    key = F.encode(F.concat("domain", "path"), "utf-8")
    ends = F.explode(F.array(F.struct(key.alias("key"), F.lit(OPENS).alias("kind")), F.struct(F.concat(key, F.lit(b"\xff")).alias("key"), F.lit(CLOSES).alias("kind"))))
    sweep = Window.partitionBy("domain").orderBy("key", "kind")
    height = F.sum(F.when(F.col("kind") == OPENS, 1).otherwise(-1)).over(sweep)
    at_height = Window.partitionBy("domain", "height").orderBy("key", "kind")
    top = F.last(F.when(F.col("kind") == OPENS, F.struct("rule", "verdict")), ignorenulls=True).over(at_height)
    return (
        rules.withColumn("domain", domain)
        .select("domain", "rule", "verdict", ends.alias("end"))
        .select("domain", "rule", "verdict", "end.*")
        .withColumn("height", height)
        .select("domain", "key", "kind", F.when(F.col("height") > 0, top).alias("top"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, keep: list[str], url: str = "url", default: str = ALLOW) -> DataFrame:
    """Columns ``keep`` of ``pages`` as the struct ``row``, with ``host, path, rule, verdict``.

    A null url, or one without ``://``, has an empty host and path, which no rule fits. Where no
    rule fits, ``rule`` is null and ``verdict`` is ``default``. Repeated rows each get their result.
    """
    pages = pages.select(F.struct(*keep).alias("row"), F.coalesce(host_of(F.col(url)), F.lit("")).alias("host"), F.coalesce(path_of(F.col(url)), F.lit("")).alias("path"))
    segments = rule_segments(rules)

    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: _reversed(F.slice(labels, -n, n)))
    pairs = pages.select("host", "path").where("host != ''").distinct().select("host", "path", F.explode(parents).alias("domain"))
    # Only domains with rules matter from here on; a domain's pairs are dealt to enough sweeps.
    sizes = segments.groupBy("domain").agg(F.count(F.lit(1)).alias("n_ends"))
    loads = pairs.groupBy("domain").agg(F.count(F.lit(1)).alias("n_pairs")).join(sizes, "domain")
    sweeps = F.ceil(F.col("n_pairs") / F.greatest(F.lit(SWEEP_PAIRS), F.col("n_ends"))).cast("int")
    loads = stored(loads.select("domain", sweeps.alias("sweeps")), "sweeps")

    urls = pairs.join(loads, "domain").select(
        "domain", F.pmod(F.xxhash64("host", "path"), F.col("sweeps")).cast("int").alias("sweep"),
        F.encode(F.concat("domain", "path"), "utf-8").alias("key"), F.lit(URL).alias("kind"),
        F.lit(None).cast(segments.schema["top"].dataType).alias("top"), "host", "path",
    )
    opened = segments.join(loads, "domain").select(
        "domain", F.explode(F.sequence(F.lit(0), F.col("sweeps") - 1)).alias("sweep"), "key", "kind",
        F.struct("top").alias("state"), F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"),
    )
    urls = urls.withColumn("state", F.when(F.lit(False), F.struct("top"))).drop("top").select(opened.columns)
    order = Window.partitionBy("domain", "sweep").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    judged = (
        urls.unionByName(opened)
        .withColumn("top", F.last("state", ignorenulls=True).over(order)["top"])
        .where((F.col("kind") == URL) & F.col("top").isNotNull())
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("top.rule").alias("length"), "top.rule", "top.verdict")).alias("top"))
    )
    return pages.join(judged, ["host", "path"], "left").select(
        "row", "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict")
    )
