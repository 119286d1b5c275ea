"""URL lists whose entries come and go, applied as they stood when a page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(url)), _HOST, 1), F.lit(""))


def listed_periods(entries: DataFrame) -> DataFrame:
    """Turn dated entries (domain, dated, listed) into periods (domain, since, until) on the list.

    Each entry holds until the next one for its domain; of entries with one
    date, an addition wins. An open period has no end.
    """
    each = (entries.where("domain is not null and dated is not null")
            .groupBy(F.lower("domain").alias("domain"), "dated").agg(F.max("listed").alias("listed")))
    order = Window.partitionBy("domain").orderBy("dated")
    return (each.withColumn("until", F.lead("dated").over(order)).where("listed")
            .select("domain", F.col("dated").alias("since"), "until"))


def check_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``host``, ``listed``, ``listed_domain`` and ``listed_since`` to captures with ``url`` and ``fetched_at``.

    A capture is listed if its host, or a domain above it, was on the list
    when it was fetched; the closest such domain is named. The periods of a
    host are gathered once, whatever the number of its captures, so a host
    with very many pages costs no more than their own rows.

    Captures without a host or a fetch time are not listed. Repeated captures
    are checked each. Columns with the names of new ones are replaced.
    """
    captures = captures.withColumn("host", host_of(F.col("url")))
    hosts = captures.where("host is not null").select(F.col("host").alias("_host")).distinct()
    labels = F.split("_host", "[.]")
    names = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    periods = (hosts.select("_host", F.explode(names).alias("domain")).join(listed_periods(entries), "domain")
               .groupBy("_host").agg(F.collect_list(
                   F.struct(F.length("domain").alias("n"), "domain", "since", "until")).alias("_periods")))
    when = F.col("fetched_at")
    active = F.array_max(F.filter(
        "_periods", lambda p: (p["since"] <= when) & (p["until"].isNull() | (when < p["until"]))))
    return (captures.join(periods, F.col("host") == F.col("_host"), "left").withColumn("_active", active)
            .withColumns({"listed": F.col("_active").isNotNull(), "listed_domain": F.col("_active.domain"),
                          "listed_since": F.col("_active.since")})
            .drop("_host", "_periods", "_active"))
