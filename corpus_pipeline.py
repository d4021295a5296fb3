"""The corpus pipeline: raw documents to clean, de-duplicated and tokenised text.

Each stage works on what the stage before it kept and returns a table that is
written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm import bpe, decontaminate, line_dedup, similar_documents, toxicity
from immolake.llm.common import Scratch, read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``rejected``; rows without a doc_id stay."""
    gone = rejected.select(F.col("doc_id").alias("rejected_doc")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["rejected_doc"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted to be toxic; repeated rows go or stay together."""
    scored = toxicity.score_texts(docs, toxicity.fit(spark, sf_dir))
    return _without(docs, scored.where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; a document that loses every line goes.

    ``n_chars`` follows the text, other columns stay as they are.  Null and empty texts stay.
    """
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    cleaned = line_dedup.cleaned_rows(docs).where("n_dropped < n_lines or n_dropped = 0")
    return cleaned.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    Of rows with the same doc_id and text one stays.  Documents without words and rows
    without a doc_id stay.
    """
    groups = similar_documents.near_duplicates(docs)
    left = _without(docs, groups.where("not kept"))
    return left.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(left.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _without(docs, decontaminate.find_passages(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's cleaned text and its token ids, with digests of the ids and of the bytes they decode to.

    The ids are packed as little-endian unsigned 32-bit integers.  Null and empty texts have none.
    """
    return bpe.token_digests(docs, with_tokens=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
