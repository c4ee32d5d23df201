import random

from pyspark.sql import functions as F

from stratum.llm import language

#: Made-up words of three invented languages.
PARTS = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ei", "ver"], "cc": ["ção", "é", "ou", "x"]}


def rows(seed, n):
    rng = random.Random(seed)
    word = lambda lang: "".join(rng.choices(PARTS[lang], k=3))
    return [(i, " ".join(word(lang) for _ in range(rng.randint(3, 30))), lang) for i in range(n) for lang in [rng.choice(list(PARTS))]]


def test_held_out_accuracy_and_unknown_texts(spark, odd_documents):
    schema = "doc_id long, text string, lang string"
    model = language.fit_languages(spark.createDataFrame(rows(1, 400) + [(None, "x", "aa"), (1, None, "aa"), (2, "x", None)], schema))
    test = {i: lang for i, _, lang in rows(2, 200)}
    found = language.detect_languages(spark.createDataFrame(rows(2, 200), schema), model).collect()
    assert sum(r.lang_pred == test[r.doc_id] for r in found) >= 196 and sum(r.accepted for r in found) >= 196
    odd = language.detect_languages(odd_documents, model).join(odd_documents.select("doc_id", "text").distinct(), "doc_id").collect()
    for r in odd:
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred != "und") == letters and 0 <= r.score <= 1 and (letters or not r.accepted)


def test_rejects_an_unlearned_language_and_keeps_clean_texts_despite_wrong_labels(spark):
    schema, rng = "doc_id long, text string, lang string", random.Random(4)
    clean = spark.createDataFrame(rows(2, 300), schema)
    # Made up: words of a fourth language that is not in the training rows.
    other = spark.createDataFrame([(i, " ".join("".join(rng.choices(["zhu", "qi", "wbl", "yy"], k=3)) for _ in range(20)), "dd") for i in range(200)], schema)
    for wrong in (0, 0.06):
        labelled = [(i, t, rng.choice(list(PARTS)) if rng.random() < wrong else lang) for i, t, lang in rows(1, 1000)]
        model = language.fit_languages(spark.createDataFrame(labelled, schema))
        accepted = lambda df: language.detect_languages(df, model).where("accepted").count()
        assert accepted(clean) >= 285 and accepted(other) <= 40


def test_without_labels_or_rows(spark, no_documents, odd_documents):
    assert language.fit_languages(no_documents) is None
    assert {r.lang_pred for r in language.detect_languages(odd_documents, None).collect()} == {"und"}
    assert language.detect_languages(no_documents, None).count() == 0


def test_held_out_documents_of_the_table(spark, data_dir):
    known = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, f"{data_dir}/sf0.01").join(known, "doc_id")
    r = found.where("held_out").agg(F.count("*").alias("n"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).first()
    assert r.n > 150 and r.right > 0.95
