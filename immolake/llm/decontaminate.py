"""Benchmark passages in training documents, found by winnowing.

Every run of ``GRAM`` words is hashed; of each ``WINDOW - GRAM + 1`` neighbouring
hashes the smallest is a fingerprint.  A window of ``WINDOW`` words contains
exactly such a row of hashes, so any window that two texts share gives both the
same fingerprint.  Documents and benchmark items are joined on fingerprints, and
each hit is extended to the windows around it, which are compared word by word.
All steps are DataFrame operations; documents aren't shuffled unless the
benchmark is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.common import Scratch, broadcast_small, read_table

WINDOW = 10
GRAM = 5
ROW = WINDOW - GRAM + 1
UPPER_HALF = -(2**32)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    text = F.coalesce(text, F.lit(""))
    # in ASCII text, lower() changes the same letters and is much faster
    small = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))
    return F.array_remove(F.split(small, NO_WORD), "")


def _places(n: Column) -> Column:
    """1 to n; nothing for n < 1."""
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def fingerprints(words_: Column) -> Column:
    """Distinct fingerprints of a word array: the upper half of the gram's hash over its place.

    A single number per fingerprint, and single elements instead of slices, keep
    the steps linear in the length of the text.
    """
    def over(array: Column, then) -> Column:
        """then(array), with the array computed once."""
        return F.transform(F.array(array), then)[0]

    def gram(h: Column, i: Column) -> Column:
        return F.xxhash64(*[F.get(h, i + (k - 1)) for k in range(GRAM)]).bitwiseAND(F.lit(UPPER_HALF)) + i

    return over(F.transform(words_, lambda w: F.xxhash64(w)), lambda h: over(
        F.transform(_places(F.size(h) - GRAM + 1), lambda i: gram(h, i)), lambda g: F.array_distinct(
            F.transform(_places(F.size(g) - ROW + 1), lambda i: F.least(*[F.get(g, i + (k - 1)) for k in range(ROW)])))))


def _mark(fingerprint: str) -> Column:
    return F.shiftright(fingerprint, 32)


def item_windows(scratch: Scratch, items: DataFrame) -> DataFrame:
    """(window, items): each window of words in the benchmark with the items that hold it."""
    rows = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    windows = rows.select("item_id", F.explode(F.transform(
        _places(F.greatest(F.size("words") - WINDOW + 1, F.lit(1))),
        lambda i: F.slice("words", i, WINDOW))).alias("window")).distinct()
    return scratch.keep(windows.groupBy("window").agg(F.array_sort(F.collect_list("item_id")).alias("items")), "windows")


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for every row of ``docs``.

    A window is ``WINDOW`` consecutive words of an item, or all words of a shorter
    item.  ``n_hit`` counts the document's words inside occurrences of windows,
    ``item_ids`` lists the items these belong to.  Null and empty texts have no
    words; items without words are found nowhere.  Repeated rows get the same
    answer; rows without a doc_id have no hits.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    windows = item_windows(scratch, items)
    full = windows.where(F.size("window") == WINDOW)
    marks = scratch.keep(full.select(F.explode(fingerprints(F.col("window"))).alias("f")).select(_mark("f").alias("mark")).distinct(),
                         "marks")
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    prints = scratch.keep(texts.select("doc_id", F.size("words").cast("long").alias("n_words"),
                                       fingerprints(F.col("words")).alias("prints")), "fingerprints")

    # documents with hits, without their words: an exploded row would copy the whole text
    hit = (prints.select("doc_id", F.explode("prints").alias("f"))
           .select("doc_id", _mark("f").alias("mark"), F.col("f").bitwiseAND(2**32 - 1).cast("int").alias("at"))
           .join(broadcast_small(marks), "mark").groupBy("doc_id").agg(F.collect_set("at").alias("places")))
    hit = scratch.keep(hit, "hit-documents")
    # a fingerprint's gram lies in up to ROW windows of its document
    starts = F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(
        F.greatest(at - ROW + 1, F.lit(1)), F.least(at, F.size("words") - WINDOW + 1)))))
    hits = (docs.select("doc_id", "text").join(broadcast_small(hit), "doc_id")
            .select("doc_id", words(F.col("text")).alias("words"), "places")
            .select("doc_id", "words", starts.alias("starts"))
            .select("doc_id", F.explode(F.transform("starts", lambda i: F.struct(
                i.alias("start"), F.slice("words", i, WINDOW).alias("window")))).alias("w"))
            .select("doc_id", "w.start", "w.window"))
    # shorter items are looked up at each occurrence of their longest word
    short = scratch.keep(windows.where(F.size("window") < WINDOW).select(
        F.col("window").alias("short"), F.array_max(F.transform(
            "window", lambda w, i: F.struct(F.length(w), w.alias("word"), i.alias("at")))).alias("m"))
        .select("short", F.col("m.word").alias("word"), F.col("m.at").alias("before")), "short-items")
    if not short.isEmpty():
        # each word with those around it; ``left`` of them stand before it
        around = F.transform("words", lambda w, i: F.struct(
            w.alias("word"), (i + 1).alias("at"), F.least(i, F.lit(WINDOW)).alias("left"),
            F.slice("words", F.greatest(i - WINDOW + 1, F.lit(1)), 2 * WINDOW).alias("near")))
        found = (texts.select("doc_id", F.explode(around).alias("a")).select("doc_id", "a.*")
                 .join(broadcast_small(short), "word").where(F.col("left") >= F.col("before"))
                 .where(F.slice("near", F.col("left") - F.col("before") + 1, F.size("short")) == F.col("short"))
                 .select("doc_id", (F.col("at") - F.col("before")).alias("start"), F.col("short").alias("window")))
        hits = hits.unionByName(found)

    found = scratch.keep(hits.join(broadcast_small(windows), "window")
                         .select("doc_id", "start", F.size("window").alias("length"), "items").distinct(), "hits")
    # hit words: what each window, in order, adds to those before it
    spans = F.array_sort(F.collect_set(F.struct("start", "length")))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, w: F.struct(
            F.greatest(s["end"], w["start"] + w["length"]).alias("end"),
            (s["n"] + F.greatest(w["start"] + w["length"] - F.greatest(s["end"], w["start"]), F.lit(0))).alias("n")),
        lambda s: s["n"])
    by_doc = found.groupBy("doc_id").agg(
        covered.alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids"))
    counts = prints.select("doc_id", "n_words")
    return (counts.join(by_doc, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast(by_doc.schema["item_ids"].dataType)).alias("item_ids")))


def check_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, how many of their words, and of which items."""
    found = find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
