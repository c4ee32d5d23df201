import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "stage")
        assert docs.columns == columns, name
        assert 0.7 * kept <= docs.count() <= kept, name
        kept = docs.count()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert last.select("doc_id").distinct().count() == kept


def test_stages_take_odd_and_no_documents(spark, data_dir, odd_documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_documents.where("false"), f"{data_dir}/sf0.001").count() == 0
        assert stage(spark, odd_documents, f"{data_dir}/sf0.001").count() > 0


def test_rows_with_repeated_or_missing_ids_are_judged_one_by_one(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    table = spark.read.parquet(f"{root}/documents.parquet")
    first, second, third, fourth = (r.asDict() for r in table.where("length(text) > 300").orderBy("doc_id").limit(4).collect())
    changed = [first, second | {"doc_id": first["doc_id"]}, third | {"doc_id": None}, fourth | {"doc_id": None}]
    rest = table.where(~table.doc_id.isin([r["doc_id"] for r in (first, second, third, fourth)]))
    docs = rest.unionByName(spark.createDataFrame([tuple(r[c] for c in table.columns) for r in changed + changed[:1]], table.schema))
    own = corpus_pipeline.with_own_ids(docs)
    assert own.count() == own.select("doc_id").distinct().count() == docs.distinct().count() and own.where("doc_id is null").count() == 0
    assert own.where(own.doc_id == first["doc_id"]).count() == 1
    texts = lambda df: sorted(r.text for r in df.select("text").collect())
    assert texts(own) == texts(docs.distinct())
    kept = corpus_pipeline.known_language(spark, docs, root)
    assert kept.count() == kept.select("doc_id").distinct().count() and kept.where(kept.doc_id >= 1 << 62).count() > 0


def test_stages_take_extra_columns_with_names_used_inside(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    docs = table.selectExpr("*", *[f"'kept' AS {c}" for c in ("_row", "_keeps", "_doc_id", "_text")])
    for stage in (corpus_pipeline.known_language, corpus_pipeline.new_text):
        out = stage(spark, docs, f"{data_dir}/sf0.001")
        assert out.columns == docs.columns
        assert {tuple(r) for r in out.select("_row", "_keeps", "_doc_id", "_text").distinct().collect()} == {("kept",) * 4}
