"""The corpus operators applied to a folder of tables, with the settings for production."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrail.llm import (
    byte_bpe, chat_format, embedding_links, language_id, long_repeats, manifest, mixing, ngram_join, prefix_trie, quality_rules, secrets,
    sentence_spans, token_files,
)


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def repeated_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the sentences that an earlier document has in the same succession."""
    return sentence_spans.remove_repeated_sentences(_documents(spark, sf_dir))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, interleaved so that small sources are raised evenly throughout."""
    return mixing.mix_sources(_documents(spark, sf_dir))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's ids start in the written files, their number and checksum."""
    docs = _documents(spark, sf_dir)
    read = token_files.read_token_ids(docs.select("doc_id"), token_files.write_token_files(docs))
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents linked by the similarity of their four-word phrases, from 85 per cent on."""
    return ngram_join.ngram_jaccard_join(_documents(spark, sf_dir), n=4, percent=85)


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings of one label linked from a cosine of 0.93 on."""
    return embedding_links.link_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), threshold=0.93)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = _documents(spark, sf_dir)
    model = language_id.fit_language_filters(docs.filter(~_held_out()))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    found = quality_rules.apply_quality_rules(_documents(spark, sf_dir))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *[c for c in found.columns if c not in first])


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text decoded from them."""
    return byte_bpe.encode_round_trip(_documents(spark, sf_dir))


def long_repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur twice."""
    found = long_repeats.remove_long_repeats(_documents(spark, sf_dir), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return secrets.secret_report(_documents(spark, sf_dir))


#: Ids that are joined to one text before their digest is taken; a text holds ids of one such range.
_ID_RANGE = 256


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each run of rows of a node, over their texts with commas between."""
    node, digest = None, None
    for batch in batches:
        found = []
        for conv_id, depth, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (conv_id, depth) == node:
                digest.update(b"," + ids.encode())
            else:
                if node:
                    found.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(ids.encode())
        yield _end_rows(found)
    if node:
        yield _end_rows([(*node, digest.hexdigest())])


def _end_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      names=["conv_id", "depth", "ends_sha256"])


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct start of the conversations, with what sharing it saves and who ends there."""
    trie = prefix_trie.build_trie(turns, conversations)
    # The ids of many copies are joined range by range first, then hashed as a stream.
    ranges = (trie.ends.groupBy("conv_id", "depth", F.floor(F.col("member") / _ID_RANGE).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("member")).cast("array<string>"), ",").alias("ids")))
    digests = (ranges.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range")
               .select("conv_id", "depth", "ids").mapInArrow(_end_digests, "conv_id bigint, depth bigint, ends_sha256 string"))
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def checked_manifest(docs: DataFrame, received: DataFrame) -> DataFrame:
    """Whether each document of ``docs`` still is what the manifest says, going by the rows ``received``."""
    return manifest.verify_documents(manifest.build_manifest(docs), received)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the turns and of the learnt texts, read from formatted conversations in order."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def row() -> pa.RecordBatch:
        values = (conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=names)
    conv_id = None
    for batch in batches:
        for formatted in batch.to_pylist():
            if formatted["part"] == 0:
                if conv_id is not None:
                    yield row()
                conv_id, turns, loss, n_turns, loss_chars, chars = formatted["conv_id"], hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for role, text in chat_format.parse_turns(formatted["text"]):
                turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in formatted["loss"]:
                learnt = chat_format.unescape(formatted["text"][span["start"]:span["end"]])
                loss.update(learnt.encode())
                loss_chars += len(learnt)
            chars += len(formatted["text"])
    if conv_id is not None:
        yield row()


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation as a training text, told by what can be read back from it."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    return chat_format.format_conversations(turns).mapInArrow(
        _read_back, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
