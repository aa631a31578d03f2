"""Judge URLs by allow and block rules on hosts and path prefixes: a sort-merge range join.

Hosts are written in reverse (``org/example/``), followed by the path, so that a rule's prefix
is an interval of sorted keys. Every URL is looked up under its host and each parent domain
that has rules. Keys and rules are sorted together, and one sweep keeps a stack of the nested
rules whose intervals are open; the top of the stack is the longest rule that fits.

Only distinct URLs are judged. The keys of one domain are dealt into as many parts as its URLs
fill, each of which sees that domain's rules, so a very common host does not end up in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.session import bounded_broadcast, ship_package, store

# URLs of one domain that are swept together, about; more if the domain has more rules than this.
SWEPT_URLS = 1000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _reversed(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each key the innermost open rule; rows are sorted by domain, deal and key, rules first."""
    place, open_rules = None, []
    for batch in batches:
        out = []
        for domain, deal, key, rule, verdict, url in zip(*(batch.column(k).to_pylist() for k in range(6))):
            if (domain, deal) != place:
                place, open_rules = (domain, deal), []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if rule is not None:
                open_rules.append((key, rule, verdict))
            elif open_rules:
                out.append((url, *open_rules[-1][1:]))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*out) if out else ([], [], []))], ["url", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains, for paths that begin with the rule's. Of several the longest text (host and
    path) wins, then the longest host, then the smallest verdict. Where none fits, ``rule``
    is null and the verdict is ``default``; that goes for null URLs and those without ``://``.
    Every row is kept, repeated ones too. Columns of ``pages`` with one of the four new names
    are replaced. Rules without a host are ignored and a missing path is ``/``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rules = rules.where("host IS NOT NULL AND host != '' AND verdict IS NOT NULL").select(
        F.lower("host").alias("domain"), F.coalesce("path", F.lit("/")).alias("path"), "verdict")
    rules = store(rules.groupBy("domain", "path").agg(F.min("verdict").alias("verdict")), "url-rules")

    urls = pages.select(F.col(url_col).alias("url")).where("url IS NOT NULL").distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).where("host != ''")
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    domains = rules.groupBy("domain").agg(F.count("*").alias("rules"))
    under = store(urls.select("url", "path", F.explode(parents).alias("domain")).join(bounded_broadcast(domains.select("domain")), "domain", "left_semi"), "ruled-urls")
    # A part has at least as many URLs as rules, so copies of rules never outnumber the URLs by much.
    part = F.ceil(F.col("urls") / F.greatest(F.lit(SWEPT_URLS), "rules"))
    parts_of = store(under.groupBy("domain").agg(F.count("*").alias("urls")).join(domains, "domain").select("domain", part.alias("parts")), "url-parts")
    parts_of = bounded_broadcast(parts_of)
    key = F.concat(_reversed(F.col("domain")), "path")
    deal = F.pmod(F.xxhash64("url"), "parts")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    nothing = F.lit(None).cast("string")
    rows = under.join(parts_of, "domain").select("domain", deal.alias("deal"), key.alias("key"), nothing.alias("rule"), nothing.alias("verdict"), "url").unionByName(
        rules.join(parts_of, "domain").select("domain", every.alias("deal"), key.alias("key"), F.concat("domain", "path").alias("rule"), "verdict", nothing.alias("url")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(parts, "domain", "deal").sortWithinPartitions("domain", "deal", "key", F.col("rule").asc_nulls_last())
    fitting = ordered.mapInArrow(_sweep, "url string, rule string, verdict string")
    # Of the rules under several parent domains the longest wins.
    longest = F.struct(F.length("rule"), F.length(F.substring_index("rule", "/", 1)))
    best = fitting.groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), longest).alias("best"))

    # Rows without a URL are dealt by their other columns; no rule can fit them.
    others = [f.name for f in pages.schema if f.dataType.typeName() in ("long", "integer", "string")]
    row = pages.select(F.struct("*").alias("row"), F.col(url_col).alias("url"), F.coalesce(F.col(url_col), F.xxhash64(*others).cast("string")).alias("key"))
    judged = row.join(best.withColumnRenamed("url", "key"), "key", "left")
    own = [F.col("row")[c].alias(c) for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return judged.select(*own, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
