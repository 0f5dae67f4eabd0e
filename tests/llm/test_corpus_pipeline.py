"""The stages from raw documents to token ids, on small texts invented here."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tabletrail.llm import byte_bpe
from tabletrail.session import save_and_reload


def test_token_ids_come_in_mixed_order(spark):
    # Later files are larger, and Spark reads the largest first.
    rows = [(i, f"{i} " * (1 + i), "ab"[i % 2]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    saved = save_and_reload(docs.repartitionByRange(12, "doc_id").sortWithinPartitions("doc_id"), "in-order")
    ids = corpus_pipeline.encode_texts(spark, saved, "").collect()
    assert [r["doc_id"] for r in ids] == list(range(400))
    assert all(a["slot"] < b["slot"] for a, b in zip(ids, ids[1:]))


def test_clean_texts_stay_however_many_languages(spark):
    # Made-up languages: half of the words are common to all, half are their own.
    rng = random.Random(6)
    words = [["".join(rng.choice("abcdefghilmnorstu") for _ in range(6)) for _ in range(20)] for _ in range(25)]
    rows = [(i, " ".join(rng.choice(words[rng.choice((0, 1 + i % 24))]) for _ in range(60)), f"l{i % 24}") for i in range(240)]
    rows.append((999, "".join(rng.choice("jkpqvwxyz ") for _ in range(400)), None))
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(240))


# Names that the stages might use themselves.
OTHER_COLUMNS = ["score", "fit", "has_letter", "lang_pred", "base", "secrets", "mask", "reach", "unknown", "kept", "row", "hash", "component_id",
                 "part", "before", "slots", "of", "slices", "mix_slots", "chars", "class", "n_links"]


def made_up_documents(n: int) -> list[tuple]:
    """Invented prose in two languages, with a copy, a credential (made up) and odd rows."""
    rng = random.Random(3)
    words = {lang: ["".join(rng.choice(letters) for _ in range(5)) for _ in range(60)] for lang, letters in (("aa", "abcdefgh"), ("bb", "mnopqrst"))}
    rows = [(i, " ".join(rng.choice(words["ab"[i % 2] * 2]) for _ in range(40)), "ab"[i % 2] * 2 if i % 5 else None, "hot" if i % 3 else None) for i in range(n)]
    return rows + [(n, rows[1][1], "bb", "hot"), (n + 1, " ".join(words["aa"]) + " password=Zx81kQpL0vBn4R", "aa", "new"), (n + 2, None, "aa", "hot"),
                   (n + 3, "", None, None), (n + 4, "12 34", "aa", "hot")]


def test_whole_run_keeps_other_columns(spark, tmp_path):
    rows = made_up_documents(60)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    docs.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in OTHER_COLUMNS]).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "lang", "source", *OTHER_COLUMNS, "slot", "n_tokens", "ids"]
    result = {r["doc_id"]: r for r in found.collect()}
    # The copy goes, as do texts without letters; nothing else does.
    assert sorted(result) == [*range(60), 61]
    assert all(r[c] == f"{c}{i}" for i, r in result.items() for c in OTHER_COLUMNS)
    texts = {r["doc_id"]: r["text"] for r in byte_bpe.decode_documents(found).collect()}
    assert texts == {i: t for i, t, *_ in rows[:60]} | {61: rows[61][1].replace("password=Zx81kQpL0vBn4R", "<secret>")}
    assert all(r["lang"] == "ab"[i % 2] * 2 for i, r in result.items() if i < 60)


def test_whole_run_of_nothing(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
