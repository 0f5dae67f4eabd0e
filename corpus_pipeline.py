"""From raw documents to token ids: five stages, each saved before the next one reads it.

Every stage takes (spark, docs, sf_dir), docs being what the stage before it kept, and returns the
columns of ``documents``; the last one returns token ids instead of texts, and the place of each
document in the mixture. Null texts have no language, so the first stage drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrail.llm import byte_bpe, language_id, mixing, ngram_join, secrets
from tabletrail.session import save_and_reload

#: A text that fits its best language less than this is in none of them. Texts in a language reach 0.4
#: and more, random letters and numbers stay under 0.05, however many languages there are.
LEAST_LANGUAGE_FIT = 0.25


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that aren't in one of the labelled languages, and fill in missing labels.

    A text without a letter is in none. Repeated rows are judged alike.
    """
    model = language_id.fit_language_filters(docs)
    # The documents travel as one value, so that their columns can have any names.
    found = language_id.identify_language(docs.select(F.struct("*").alias("row"), "text", "lang"), model).filter(
        (F.col("lang_pred") != "und") & (F.col("fit") >= LEAST_LANGUAGE_FIT))
    lang = F.coalesce("lang", "lang_pred").alias("lang")
    return found.select(*[lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of similar ones.

    Rows without a doc_id can't be compared and stay. Of rows that share a doc_id, one stays: that
    whose values have the smallest hash.
    """
    groups = ngram_join.ngram_jaccard_join(docs, n=5, percent=80)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    rows = docs.select("doc_id", F.struct("*").alias("row"), F.xxhash64("*").alias("hash")).join(first, "doc_id", "left_semi")
    kept = rows.groupBy("doc_id").agg(F.min_by("row", "hash").alias("row")).select("row.*")
    return kept.unionByName(docs.filter("doc_id is null"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and other secrets in the texts. Every row stays, and a null text stays null."""
    return secrets.mask_secrets(docs)


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order in which the sources keep their weights throughout.

    The order is that of the saved files, by number, and of the rows in them. Every row stays; of
    equal ones, either may come first. Documents without a source are a source of their own.
    """
    return mixing.mix_sources(docs).drop("mix_slot")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, in the order in which ``docs`` was saved.

    Spark reads files by size and not by name, so the saved order is restored here. ``slot`` rises
    with it, with gaps, and the rows are sorted by it. A null text has no ids. Columns ``slot``,
    ``n_tokens`` and ``ids`` are replaced.
    """
    # One task can write several files: part-<task>-<id>-c<file>.
    task, file = (F.regexp_extract("_metadata.file_name", p, 1).cast("bigint") for p in (r"^part-(\d+)", r"-c(\d+)\."))
    slot = task * F.lit(1 << 41) + file * F.lit(1 << 30) + F.col("_metadata.row_index")
    placed = docs.select(*[c for c in docs.columns if c != "slot"], slot.alias("slot")).repartitionByRange("slot").sortWithinPartitions("slot")
    return byte_bpe.encode_documents(placed).drop("text")


STAGES = [
    ("known languages", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("secrets", hide_secrets),
    ("source mix", interleave_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_and_reload(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
