"""Fuzzy line de-duplication by MinHash over character shingles.

A line's set holds its character shingles: the ``SHINGLE`` characters from each
start of a word, and from every character of a run longer than a shingle, such as
a sentence in a script without spaces.  Its signature is the row of its smallest
hashes, and every two neighbours in that row are a band.  Lines that share a band
are candidates; their full sets decide whether they are alike.  Where many lines
share a band, their rarest shingles tell which of them to compare.
Alike lines form components, of which only the first line stays.  All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.common import Scratch, broadcast_small, connected_components, read_table

SHINGLE = 12
SIMILARITY = 0.8
# Two lines alike at 0.8 miss each of seven bands with probability 0.007.
BANDS = 7
# All lines of a band of at most this many are compared with each other.
SMALL_BAND = 16
# Lines of a larger group are compared in blocks of about this many.
BLOCK = 256
# Lines with fewer words and fewer bytes are headings, labels or list items and always stay.
# Bytes, as scripts without spaces say more with each character and take more bytes for it.
LEAST_WORDS = 4
LEAST_BYTES = 12
STARTS = rf"(?s)(?=([^ ].{{0,{SHINGLE - 1}}}))(?:(?<![^ ])[^ ]{{1,{SHINGLE}}}+(?![^ ])|[^ ])"


def shingles(line: Column) -> Column:
    """Sorted distinct hashes of the line's shingles, letter case aside."""
    return F.sort_array(F.array_distinct(F.transform(
        F.regexp_extract_all(F.lower(line), F.lit(STARTS), F.lit(1)), lambda s: F.hash(s))))


def bands(hashes: Column) -> Column:
    """One key for every two neighbours among the smallest hashes; null where the set has no more."""
    return F.array(*[F.when(F.size(hashes) > k + 1, F.xxhash64(F.get(hashes, F.lit(k)), F.get(hashes, F.lit(k + 1))))
                     for k in range(BANDS)])


def split_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, at, line) for every line of every document."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))


def _meetings(scratch: Scratch, rows: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    """The lines to compare in each group of ``rows`` (set_id, group), and the lines of large groups.

    In a small group (a, b) are all pairs, in a larger one each line and the first.
    Most groups hold one line or two, so only those of more are looked up in ``rows`` again.
    """
    sizes = scratch.keep(rows.groupBy(group).agg(F.min("set_id").alias("head"), F.max("set_id").alias("last"),
                                                 F.count("*").alias("n")).where("n > 1"), "sizes")
    more = broadcast_small(scratch.keep(sizes.where("n > 2").select(group, "head", "n"), "more-than-two"))
    members = scratch.keep(rows.join(more, group), "members")
    small = members.where(F.col("n") <= SMALL_BAND)
    large = members.where(F.col("n") > SMALL_BAND)
    pairs = (small.select(group, F.col("set_id").alias("a")).join(small.select(group, F.col("set_id").alias("b")), group)
             .select("a", "b").unionByName(sizes.where("n = 2").select(F.col("last").alias("a"), F.col("head").alias("b")))
             .unionByName(large.select(F.col("set_id").alias("a"), F.col("head").alias("b"))).where("a > b").distinct())
    return pairs, large.select("set_id").distinct()


def alike(one: Column, other: Column) -> Column:
    """Whether two sets share at least ``SIMILARITY`` of all their shingles."""
    shared = F.size(F.array_intersect(one, other))
    return ((F.size(one) >= SIMILARITY * F.size(other)) & (F.size(other) >= SIMILARITY * F.size(one))
            & (shared >= SIMILARITY * (F.size(one) + F.size(other) - shared)))


def parities(hashes: Column) -> Column:
    """256 bits in four numbers: whether the set has an odd number of shingles whose hash ends in each of 256 ways.

    The bits in which two sets differ are at most as many as the shingles that only one of them has.
    """
    def part(k: int) -> Column:
        def flip(bits: Column, h: Column) -> Column:
            here = F.shiftrightunsigned(h, 6).bitwiseAND(F.lit(3)) == k
            return bits.bitwiseXOR(F.when(here, F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63))))
                                   .otherwise(F.lit(0).cast("long")))
        return F.aggregate(hashes, F.lit(0).cast("long"), flip).alias(f"p{k}")
    return F.struct(*[part(k) for k in range(4)])


def may_be_alike(one: Column, other: Column, n_one: Column, n_other: Column) -> Column:
    """False only for sets that are surely not alike, by their :func:`parities` and sizes.

    Alike sets differ in at most (1 - s) / (1 + s) of the sum of their sizes, s being ``SIMILARITY``.
    """
    apart = sum((F.bit_count(one[f"p{k}"].bitwiseXOR(other[f"p{k}"])) for k in range(1, 4)),
                F.bit_count(one["p0"].bitwiseXOR(other["p0"])))
    return apart <= (n_one + n_other) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6


def _links(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets in ``full`` (set_id, hashes) are alike."""
    one = full.select(F.col("set_id").alias("a"), F.col("hashes").alias("a_hashes"))
    other = full.select(F.col("set_id").alias("b"), F.col("hashes").alias("b_hashes"))
    return pairs.join(one, "a").join(other, "b").where(alike(F.col("a_hashes"), F.col("b_hashes"))).select("a", "b")


def rare_shingles(scratch: Scratch, full: DataFrame) -> DataFrame:
    """(set_id, rare): each set's rarest shingles, so many that any two alike sets have one of them in common.

    Alike sets differ in few shingles.  With all shingles in one order, rare ones
    first, a set that misses all of these would miss too many.
    """
    each = full.select("set_id", F.explode("hashes").alias("rare"))
    common = scratch.keep(each.groupBy("rare").agg(F.count("*").alias("n")).where(F.col("n") > SMALL_BAND), "common")
    ordered = (each.join(broadcast_small(common), "rare", "left").groupBy("set_id")
               .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "rare"))).alias("s")))
    n = F.size("s")
    # the small amount keeps a rounded product from asking for one shingle too many
    least = F.ceil(n * SIMILARITY - 1e-6).cast("int")
    return ordered.select("set_id", F.explode(F.slice("s", F.lit(1), n - least + 1)).alias("s")).select("set_id", "s.rare")


def _open_links(scratch: Scratch, keyed: DataFrame, full: DataFrame, groups: DataFrame,
                waiting: DataFrame | None) -> DataFrame:
    """(set_id, a, low, high, more): lines whose component ``a`` is alike to others in large groups of ``keyed`` (set_id, rare).

    ``low`` and ``high`` are the smallest and largest of these components; ``more`` says
    that there are others between them.  Lines in the component of their group's first
    line are only looked up, and so are lines not in ``waiting``, if given.  The group's
    lines are dealt over blocks, and every line that asks meets all blocks.
    """
    named = (keyed.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
             .select("rare", "set_id", F.coalesce("component", "set_id").alias("component")))
    named = (named.withColumn("asks", F.lit(True)) if waiting is None else
             named.join(waiting.withColumn("asks", F.lit(True)), "set_id", "left").fillna(False, ["asks"]))
    mixed = (named.groupBy("rare").agg(F.count("*").alias("n"), F.min_by("component", "set_id").alias("main"),
                                       F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.bit_xor("set_id").alias("members"), F.bool_or("asks").alias("asked"))
             .where((F.col("n") > SMALL_BAND) & (F.col("low") != F.col("high")) & F.col("asked"))
             # groups of the same lines need one comparison
             .dropDuplicates(["n", "members"]).select("rare", "main", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    members = scratch.keep(named.join(mixed, "rare").join(full.withColumn("odd", parities(F.col("hashes"))), "set_id"),
                           "open-groups")
    blocks = (members.groupBy("rare", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int").alias("block"))
              .agg(F.collect_list(F.struct("component", "odd", "hashes")).alias("others")))
    asking = (members.where("asks and component != main")
              .select("rare", "set_id", "component", "odd", "hashes", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    found = F.filter("others", lambda o: (o["component"] != F.col("component"))
                     & may_be_alike(F.col("odd"), o["odd"], F.size("hashes"), F.size(o["hashes"]))
                     & alike(F.col("hashes"), o["hashes"]))
    met = F.transform(F.array(F.array_distinct(F.transform(found, lambda o: o["component"]))), lambda c: F.struct(
        F.array_min(c).alias("low"), F.array_max(c).alias("high"), (F.size(c) > 2).alias("more")))[0]
    # lines that met none are left out after writing, as a filter would compare all lines twice
    links = scratch.keep(asking.join(blocks, ["rare", "block"]).select("set_id", F.col("component").alias("a"), met.alias("met"))
                         .select("set_id", "a", "met.*"), "open-links").where("low is not null")
    scratch.drop(members)
    return links


def alike_groups(scratch: Scratch, pairs: DataFrame, full: DataFrame, large: DataFrame) -> DataFrame:
    """(node, component) of the lines alike to another, from the ``pairs`` to compare and their sets.

    The lines in ``large`` bands are grouped anew by their rarest shingles, which misses no
    alike pair.  Where such a group is large too, all its lines that are not yet in one
    component are compared.  A line alike to many components joins two of them at a time,
    so that a large group gives few links, and asks again until no others are left.
    """
    crowded = scratch.keep(full.join(large, "set_id"), "crowded")
    direct = scratch.keep(_links(pairs, full), "links")
    for used in (pairs, full):
        scratch.drop(used)
    rare = scratch.keep(rare_shingles(scratch, crowded), "rare")
    groups = connected_components(scratch, direct.unionByName(_links(_meetings(scratch, rare, "rare")[0], crowded)))
    waiting = None
    while True:
        links = _open_links(scratch, rare, crowded, groups, waiting)
        if links.isEmpty():
            break
        groups = connected_components(scratch, groups.toDF("a", "b").unionByName(
            links.select("a", F.col("low").alias("b"))).unionByName(links.select("a", F.col("high").alias("b"))))
        waiting = links.where("more").select("set_id").distinct()
        if waiting.isEmpty():
            break
    for used in (direct, rare, crowded):
        scratch.drop(used)
    return groups


def repeated_lines(scratch: Scratch, docs: DataFrame) -> DataFrame:
    """(doc_id, at) of the lines to drop: all but the first of each component of alike lines.

    The first line is that of the smallest doc_id, then the smallest place.
    """
    place = F.struct("doc_id", "at")
    # lines that differ in letter case only are one from here on; short lines are left
    # out after writing, as a filter on the sets would compute them twice
    lines = split_lines(docs).where("doc_id is not null").select(
        "doc_id", "at", F.xxhash64(F.lower("line")).alias("set_id"), shingles(F.col("line")).alias("hashes"),
        F.when(F.col("line").rlike(r"(?U)\S"), F.octet_length(F.trim("line"))).alias("n_bytes"))
    lines = scratch.keep(lines.select("doc_id", "at", "set_id", "n_bytes", F.transform(F.array("hashes"), lambda h: F.struct(
        F.size(h).alias("n"), bands(h).alias("bands")))[0].alias("s")).select("doc_id", "at", "set_id", "n_bytes", "s.*"),
        "lines").where(F.col("n_bytes").isNotNull() & ((F.col("n") >= LEAST_WORDS) | (F.col("n_bytes") >= LEAST_BYTES)))
    sets = scratch.keep(lines.groupBy("set_id").agg(
        F.min(place).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands")), "sets")
    pairs, large = _meetings(scratch, sets.select("set_id", F.explode("bands").alias("band")).where("band is not null"), "band")
    pairs = scratch.keep(pairs, "pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    needed = scratch.keep(wanted.join(sets, "set_id").select("set_id", "first.*").groupBy("doc_id").agg(
        F.collect_set(F.struct("at", "set_id")).alias("wanted")), "needed")
    full = scratch.keep(
        docs.select("doc_id", "text").join(broadcast_small(needed, F.size("wanted")), "doc_id")
        .select(F.split("text", "\n").alias("lines"), "wanted")
        .select(F.explode(F.transform("wanted", lambda w: F.struct(
            w["set_id"].alias("set_id"), F.get("lines", w["at"]).alias("line")))).alias("w"))
        .where(F.xxhash64(F.lower("w.line")) == F.col("w.set_id"))
        .select("w.set_id", shingles(F.col("w.line")).alias("hashes")).dropDuplicates(["set_id"]), "full-sets")
    scratch.drop(needed)
    groups = scratch.keep(alike_groups(scratch, pairs, full, large), "groups")

    # a line that is neither repeated nor alike to another stays
    named = (sets.join(broadcast_small(groups.withColumnRenamed("node", "set_id")), "set_id", "left")
             .where("copies > 1 or component is not null")
             .select("set_id", "first", F.coalesce("component", "set_id").alias("component")))
    stays = named.groupBy("component").agg(F.min("first").alias("stays"))
    known = scratch.keep(named.join(stays, "component").select("set_id", "stays"), "repeated")
    return lines.join(broadcast_small(known), "set_id").where(place != F.col("stays")).select("doc_id", "at")


def cleaned_rows(docs: DataFrame) -> DataFrame:
    """(row, text, n_lines, n_dropped): each row of ``docs`` as it is, and its text without repeated lines.

    The row is packed, so that no column of ``docs`` can clash with those added here.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    drops = scratch.keep(repeated_lines(scratch, docs).groupBy("doc_id").agg(F.collect_set("at").alias("drop")),
                         "dropped-lines").withColumnRenamed("doc_id", "of_doc")
    packed = docs.select(F.struct("*").alias("row"))
    text = F.col("row")["text"]
    lines = F.split(text, "\n")
    rest = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("drop", i)), "\n")
    return packed.join(drops, F.col("row")["doc_id"] == F.col("of_doc"), "left").select(
        "row", F.when(F.col("drop").isNull(), text).otherwise(rest).alias("text"),
        F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first of all alike lines in the corpus; adds ``n_lines`` and ``n_dropped``.

    Lines are alike when their sets of character shingles share at least
    ``SIMILARITY`` of all their shingles, or when a chain of such lines joins
    them.  Lines of fewer than ``LEAST_WORDS`` different words and ``LEAST_BYTES``
    bytes always stay, and so do blank ones.  A text that loses all lines becomes
    empty; a null text stays null.  Repeated rows lose the same lines.  Rows without
    a doc_id are unchanged.
    Columns named like the added ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cleaned_rows(docs).select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in kept],
                                     "n_lines", "n_dropped")


def clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")
