"""Filter captured URLs against lists as they stood when each page was fetched.

Lists change: a domain is added, removed and perhaps added again.  The dated
changes become validity intervals, and an as-of join evaluates every capture
against the entries active at its fetch time, for its host and every parent
domain.  Only the hosts that occur are matched with the lists; captures then
join their host's intervals, so no capture is multiplied or regrouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

BROADCAST_ENTRIES = 500_000  # about 50 MB
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)"


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL, without port, user or final dot; NULL if there is none."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.$", "")
    return F.when(host != "", host)


def domains_of(host: Column) -> Column:
    """The host and its parent domains, most specific first."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals ``valid_from`` <= t < ``valid_to`` (NULL: still valid) of each listed domain and category.

    ``changes`` has ``domain``, ``category``, ``listed`` (true: added, false:
    removed) and ``changed_at``.  An addition wins over a removal at the same
    moment, repeated changes change nothing, and rows with a NULL are ignored.
    """
    moments = changes.select(F.lower("domain").alias("domain"), "category", "listed", "changed_at").dropna().groupBy(
        "domain", "category", "changed_at").agg(F.max("listed").alias("listed"))
    in_order = Window.partitionBy("domain", "category").orderBy("changed_at")
    turns = moments.withColumn("before", F.lag("listed", 1, False).over(in_order)).where("listed <> before")
    return turns.withColumn("valid_to", F.lead("changed_at").over(in_order)).where("listed").select(
        "domain", "category", F.col("changed_at").alias("valid_from"), "valid_to")


def evaluate(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every row of ``captures`` in a column ``capture``, with ``blocked`` and the ``entry`` that decides.

    ``captures`` has ``url`` and ``fetched_at``.  If several entries are active
    the most specific domain decides, then the entry valid longest.  Captures
    without a host or a fetch time are not blocked.  Repeated rows are judged like
    any other, and an empty table or list blocks nothing.
    """
    rows = captures.select(F.struct("*").alias("capture"), host_of(F.col("url")).alias("host"))
    hosts = rows.select("host").where("host is not null").distinct()
    entry = F.struct((-F.length("domain")).alias("specific"), "valid_from", "domain", "category", "valid_to")
    by_host = materialize(hosts.select("host", F.explode(domains_of(F.col("host"))).alias("domain")).join(
        validity_intervals(changes), "domain").groupBy("host").agg(F.collect_list(entry).alias("entries")))
    few = (by_host.agg(F.sum(F.size("entries"))).first()[0] or 0) <= BROADCAST_ENTRIES
    at = F.col("capture.fetched_at")
    active = F.filter("entries", lambda e: (e["valid_from"] <= at) & (e["valid_to"].isNull() | (at < e["valid_to"])))
    return rows.join(F.broadcast(by_host) if few else by_host, "host", "left").select("capture", "host", F.array_min(active).alias("entry")).select(
        "capture", "host", F.col("entry").isNotNull().alias("blocked"),
        F.col("entry.domain").alias("domain"), F.col("entry.category").alias("category"),
        F.col("entry.valid_from").alias("listed_since"))
