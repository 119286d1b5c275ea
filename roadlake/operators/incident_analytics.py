"""Incident deduplication, episodes and hot spots.

The vendor repeats an incident in every poll while it lasts, and again under
the outer box when it lies in a nested one. An incident is identified by its
category, start text, from/to names and position (nulls equal).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.timeparts import slot_start

IDENTITY = ["category", "start_time", "from_location", "to_location", "lat", "lon"]


def dedupe_incidents(reports: DataFrame) -> DataFrame:
    """One row per slot (date_key, time_key) and identity.

    ``reports`` needs date_key, time_key, event_time, bbox_name, the identity
    columns, delay_seconds and length_meters. One aggregation: a hot
    identity is combined per task before the shuffle.
    """
    keys = ["date_key", "time_key", *IDENTITY]
    return reports.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("bbox_name").alias("boxes"),
        F.max("delay_seconds").alias("delay_seconds"),
        F.max("length_meters").alias("length_meters"),
        F.min("event_time").alias("first_seen"))


def incident_episodes(reports: DataFrame, gap_seconds: int = 1800, carry: tuple[str, ...] = ()) -> DataFrame:
    """Link sightings of one identity into episodes split by gaps over ``gap_seconds``.

    Sightings are first reduced to one row per identity and event time (so
    copies cost nothing in the ordered step); the gap rule is then a lag over
    those distinct times and a running sum of episode starts. Columns named in
    ``carry`` (such as the city of the reporting box) are kept as their
    smallest value per episode.
    """
    sightings = reports.groupBy(*IDENTITY, "event_time").agg(
        F.count(F.lit(1)).alias("_n"), F.max("delay_seconds").alias("_d"), *[F.min(c).alias(c) for c in carry])
    w = Window.partitionBy(*IDENTITY).orderBy("event_time")
    prev = F.lag("event_time").over(w)
    starts = sightings.withColumn(
        "_new", F.when(prev.isNull() | ((F.unix_seconds("event_time") - F.unix_seconds(prev)) > gap_seconds), 1)
        .otherwise(0))
    numbered = starts.withColumn("_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*IDENTITY, "_episode").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.countDistinct(slot_start(F.col("event_time"))).alias("polls"),
        F.sum("_n").alias("reports"), F.max("_d").alias("max_delay_seconds"), *[F.min(c).alias(c) for c in carry])
        .drop("_episode"))


def incident_duration_profile(episodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Episode durations per category group and city.

    ``episodes``: output of :func:`incident_episodes` carrying ``city``;
    ``groups``: category_raw, category_group. A duration is last minus first
    sighting in minutes (0 for an episode seen in one poll). Counts, mean and
    maximum are exact; the median and 90th percentile come from mergeable
    quantile sketches (rank error 1/10,000), so a hot group is combined per
    task before the one shuffle and never gathered into one task.
    """
    g = groups.groupBy(F.col("category_raw").alias("_cr")).agg(F.min("category_group").alias("_cg"))
    minutes = (F.unix_seconds("last_seen") - F.unix_seconds("first_seen")) / 60.0
    joined = (episodes.withColumn("_m", minutes)
              .join(g, F.col("category") == F.col("_cr"), "left"))
    return (joined.groupBy(F.coalesce(F.col("_cg"), F.lit("Unmapped")).alias("category_group"), "city")
            .agg(F.count(F.lit(1)).alias("episodes"),
                 F.sum(F.when(F.col("polls") == 1, 1).otherwise(0)).alias("single_poll_episodes"),
                 F.avg("_m").alias("avg_minutes"),
                 F.percentile_approx("_m", 0.5, 10000).alias("p50_minutes"),
                 F.percentile_approx("_m", 0.9, 10000).alias("p90_minutes"),
                 F.max("_m").alias("max_minutes"),
                 F.sum("reports").cast("long").alias("reports")))


def incident_hotspots(deduped: DataFrame, groups: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Deduplicated incidents per grid cell and category group ('Unmapped' without a seed row).

    ``groups``: category_raw, category_group.
    """
    g = groups.groupBy(F.col("category_raw").alias("_cr")).agg(F.min("category_group").alias("_cg"))
    located = deduped.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    joined = located.join(g, located["category"] == g["_cr"], "left")
    return (joined.groupBy(F.floor(F.col("lat") / cell_deg).cast("int").alias("cell_lat"),
                           F.floor(F.col("lon") / cell_deg).cast("int").alias("cell_lon"),
                           F.coalesce(F.col("_cg"), F.lit("Unmapped")).alias("category_group"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.sum("delay_seconds").cast("long").alias("total_delay_seconds")))
