"""Similarity join of texts on the Jaccard similarity of their word shingles.

Candidates come from PartEnum signatures. Two sets that are similar enough
differ in a bounded number of elements, and the bound follows from their
sizes. The element domain is cut into groups, and each group into a few parts,
so that in at least one group the two sets differ in no more than ``drop``
parts. Enumerating the subsets of parts that leave ``drop`` of them out then
gives both sets one equal signature. Sets are dealt into bands of size; a set
that may match a larger one of the next band signs for that band as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.llm.graphs import components, stage
from roadlake.llm.textarrays import SHINGLE_WORDS, lists, mixed, shingle_sets, signed, slices, words

PARTS, DROP = 2, 1
_SEEN = 100_000


def _edges() -> list[int]:
    """Upper ends of the size bands; each is half as large again as the one before."""
    edges = [2]
    while edges[-1] < 1 << 30:
        edges.append(edges[-1] + (edges[-1] + 1) // 2)
    return edges


BAND_EDGES = np.array(_edges())


def most_apart(a: int, b: int, percent: int) -> int:
    """In how many elements sets of ``a`` and ``b`` elements may differ at a similarity of ``percent``."""
    return (a + b) * (100 - percent) // (100 + percent)


def signatures(elements: np.ndarray, band: int, percent: int, parts: int = PARTS, drop: int = DROP) -> np.ndarray:
    """The set's signatures in one size band.

    A few groups more than the worst case needs make up for parts in which a
    set has no element; signatures of nothing are left out.
    """
    apart = most_apart(int(BAND_EDGES[band]), int(BAND_EDGES[band]), percent)
    groups = apart // (drop + 1) + 4 + apart // 40 + max(0, 10 - apart)
    spread = mixed(elements + np.uint64(band + 1))
    sums = np.zeros(groups * parts, dtype=np.uint64)
    np.add.at(sums, (spread % np.uint64(len(sums))).astype(np.int64), mixed(spread))
    sums = sums.reshape(groups, parts)
    found = []
    for k, chosen in enumerate(combinations(range(parts), parts - drop)):
        content = sums[:, chosen]
        place = np.arange(groups, dtype=np.uint64) * np.uint64(comb(parts, drop)) + np.uint64(k)
        code = mixed(place + np.uint64(band << 40))
        for j in range(len(chosen)):
            code = mixed(code ^ content[:, j])
        found.append(code[content.any(axis=1)])
    return np.concatenate(found)


def bands_of(size: int, percent: int) -> range:
    """The band of a set and, where a partner may lie there, the next one."""
    return range(int(np.searchsorted(BAND_EDGES, size)), int(np.searchsorted(BAND_EDGES, size * 100 // percent)) + 1)


def least_shared(size: int, band: int, count: int, percent: int, parts: int = PARTS, drop: int = DROP) -> int:
    """How many of its ``count`` signatures a set shares with any partner in the band."""
    partner = min(int(BAND_EDGES[band]), size * 100 // percent)
    return max(1, count - most_apart(size, partner, percent) * comb(parts - 1, drop))


def _set_id(elements: np.ndarray) -> np.uint64:
    return np.bitwise_xor.reduce(mixed(elements + np.uint64(len(elements))))


def _sets(shingle: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, n_shingles, set_id) of every row."""
    for batch in batches:
        sizes, ids = [], []
        for part in slices(batch.column(1)):
            for elements in shingle_sets(words(part), shingle):
                sizes.append(len(elements))
                ids.append(_set_id(elements) if len(elements) else 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signed(np.array(ids, dtype=np.uint64)))],
            ["doc_id", "n_shingles", "set_id"])


def _signed_sets(shingle: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(set_id, quota, signatures) of each set and band; sets met before in the task are left out.

    ``quota`` holds the band and the number of signatures that a partner shares.
    """
    seen: set[int] = set()
    for batch in batches:
        for part in slices(batch.column(0)):
            ids, quotas, found = [], [], []
            for elements in shingle_sets(words(part), shingle):
                if not len(elements) or (key := int(_set_id(elements))) in seen:
                    continue
                if len(seen) >= _SEEN:
                    seen.clear()
                seen.add(key)
                for band in bands_of(len(elements), percent):
                    found.append(signatures(elements, band, percent))
                    ids.append(key)
                    quotas.append(band << 40 | least_shared(len(elements), band, len(found[-1]), percent))
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(np.array(ids, dtype=np.uint64))), pa.array(quotas, pa.int64()), lists(found)],
                ["set_id", "quota", "signatures"])


def _contents(shingle: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(set_id, shingles) of every row."""
    for batch in batches:
        for part in slices(batch.column(0)):
            found = list(shingle_sets(words(part), shingle))
            ids = np.array([_set_id(x) if len(x) else 0 for x in found], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(signed(ids)), lists(found)], ["set_id", "shingles"])


def _similar(common: Column | str, size_a: Column | str, size_b: Column | str, percent: int) -> Column:
    """Whether sets with so many common elements are similar enough."""
    common, size_a, size_b = (F.col(x) if isinstance(x, str) else x for x in (common, size_a, size_b))
    return common * (100 + percent) >= (size_a + size_b) * percent


def _verified(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose exact similarity reaches the threshold."""
    side = lambda name: contents.select(F.col("set_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(_similar(common, F.size("of_a"), F.size("of_b"), percent)).select("a", "b"))


def _candidates(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(signature, set_id) of the sets that share as many signatures with others as a link needs."""
    rows = texts.select("text").mapInArrow(
        lambda batches: _signed_sets(shingle, percent, batches), "set_id long, quota long, signatures array<long>")
    rows = rows.select(F.explode("signatures").alias("signature"), "set_id", "quota")
    same = Window.partitionBy("signature")
    shared = stage(rows.withColumn("lo", F.min("set_id").over(same)).withColumn("hi", F.max("set_id").over(same))
                   .where("lo < hi").select("signature", "set_id", "quota").distinct(), "signatures")
    enough = (shared.groupBy("set_id", "quota").count()
              .where(F.col("count") >= F.col("quota").bitwiseAND((1 << 40) - 1)).select("set_id", "quota"))
    return shared.join(enough, ["set_id", "quota"]).select("signature", "set_id")


def _rarest(contents: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set: any two similar sets have one of theirs in common.

    ``rank`` counts from the rarest one, ``common`` is the mean number of sets
    that a set's shingles occur in. Shingles of one set only are left out, but
    for the first of each set.
    """
    rows = contents.select("set_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    rows = rows.withColumn("sets", F.count("*").over(Window.partitionBy("shingle")))
    own = Window.partitionBy("set_id")
    rows = rows.withColumn("rank", F.row_number().over(own.orderBy("sets", "shingle")))
    rows = rows.withColumn("common", F.avg("sets").over(own))
    return rows.where((F.col("size") * percent <= (F.col("size") - F.col("rank") + 1) * 100)
                      & ((F.col("sets") > 1) | (F.col("rank") == 1)))


def _labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add the component that each row's set belongs to as ``label``."""
    return (rows.join(components(links), F.col("set_id") == F.col("node"), "left")
            .withColumn("label", F.coalesce("root", "set_id")).drop("node", "root"))


def _links(members: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Links that join all similar sets into the right components.

    Comparing all pairs in a large group of near copies would take the square
    of its size, and most of that for sets long joined. So each set is first
    compared with one pivot among those it shares a signature with: the one
    whose shingles are the most common, which is the likeliest original.
    Sets left in other components are compared with one pivot for each of
    their rarest shingles, such as the copy with the fewest further edits.
    What is still apart then is compared in full, wherever two sets have one
    of their rarest shingles in common and enough others left.
    """
    rarest = stage(_rarest(contents, percent), "rarest")
    first_of = lambda by: F.min(F.struct((-F.col("common")).alias("order"), "set_id")).over(Window.partitionBy(by))["set_id"]
    sizes = rarest.where("rank = 1").select("set_id", "common")
    pivots = (members.join(sizes, "set_id").withColumn("pivot", first_of("signature"))
              .join(sizes.select(F.col("set_id").alias("pivot"), F.col("common").alias("of_pivot")), "pivot")
              .groupBy("set_id").agg(F.max(F.struct("of_pivot", "pivot"))["pivot"].alias("b"))
              .select(F.col("set_id").alias("a"), "b").where("a <> b"))
    links = stage(_verified(pivots, contents, percent), "links")

    rows = stage(_labelled(rarest.where("sets > 1"), links), "labelled")
    of_pivot = F.min(F.struct((-F.col("common")).alias("order"), "set_id", "label")).over(Window.partitionBy("shingle"))
    pairs = (rows.withColumn("pivot", of_pivot).where("label <> pivot.label")
             .select(F.col("set_id").alias("a"), F.col("pivot.set_id").alias("b")).distinct())
    links = stage(links.union(_verified(pairs, contents, percent)), "links")

    rows = _labelled(rows.drop("label"), links)
    rows = stage(rows.withColumn("main", F.min("label").over(Window.partitionBy("shingle"))), "labelled")
    most = F.least(F.col("x.size") - F.col("x.rank"), F.col("y.size") - F.col("y.rank")) + 1
    others = rows.join(rows.where("label <> main").select("shingle").distinct(), "shingle", "left_semi")
    pairs = (rows.where("label <> main").alias("x")
             .join(others.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label"))
                   & _similar(most, "x.size", "y.size", percent))
             .select(F.greatest("x.set_id", "y.set_id").alias("a"), F.least("x.set_id", "y.set_id").alias("b"))
             .distinct())
    pairs = stage(pairs, "pairs")
    return links.union(_verified(pairs, contents, percent))


def similar_texts(docs: DataFrame, percent: int = 80, shingle: int = SHINGLE_WORDS,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Components of texts linked by a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than ASCII white space, with A-Z taken
    as a-z; a text's set holds its distinct runs of ``shingle`` words, or all
    its words as one run if it has fewer. Returns one row for each input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    lead to, its own included.

    Null and empty texts have an empty set and link with nothing. Rows without
    an id get the component of their text's links, if it has an id, else null.
    Rows that repeat an id stay apart unless their texts link. Other columns
    are not read. Sets are told apart by 64-bit codes. That similar sets share
    no signature is possible only where a set leaves most parts of its band
    empty, with a chance below one in 100,000 for the smallest sets.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sets = stage(texts.mapInArrow(lambda batches: _sets(shingle, batches),
                                  "doc_id long, n_shingles long, set_id long"), "sets")
    members = stage(_candidates(texts, shingle, percent), "candidates")
    wanted = members.select("set_id").distinct()
    holders = sets.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    contents = (texts.join(holders.distinct().hint("shuffle_hash"), "doc_id").select("text")
                .mapInArrow(lambda batches: _contents(shingle, batches), "set_id long, shingles array<long>"))
    contents = stage(contents.join(wanted, "set_id").dropDuplicates(["set_id"]), "contents")

    linked = components(_links(members, contents, percent))
    rows = sets.join(linked, F.col("set_id") == F.col("node"), "left").withColumn(
        "class", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")))
    least = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each component, the one with the smallest id stays.

    Of rows that repeat both id and text, one stays. Rows without an id all stay.
    """
    alone = similar_texts(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(alone, "doc_id", "left_semi")
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    kept = kept.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")
    return kept.union(docs.where("doc_id is null"))


def document_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of near-duplicate documents over the whole documents table."""
    return similar_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
