"""The pipeline on the smallest tables."""

import corpus_pipeline
from cabflow.llm import jobs, mixing


def test_stages_keep_columns_and_cut_rows(spark, tables, tmp_path):
    docs = jobs.table(spark, tables, "documents")
    columns, before = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert 0 < docs.count() <= before
        before = docs.count()
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert docs.select("doc_id").distinct().count() == before


def test_stages_take_odd_and_empty_tables(spark, data_root):
    odd = f"{data_root}/odd"
    docs = jobs.table(spark, odd, "documents").limit(60)
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs, odd).collect()
        stage(spark, docs.limit(0), odd).collect()


def test_copies_add_up_to_the_rates(spark, tables, monkeypatch):
    rate = "element_at(array(0.3D, 1.3D, 2D, 0D), int(id % 4) + 1) as rate"
    rates = spark.range(8000).selectExpr("id as doc_id", "id % 90 as n_words", rate)
    monkeypatch.setattr(mixing, "mix", lambda *_: rates)
    got = corpus_pipeline.training_mix(spark, jobs.table(spark, tables, "documents"), tables)
    copies = {0.3: [], 1.3: [], 2.0: []}
    for row in got.collect():
        copies[row.rate].append(row.copies)
    assert set(copies[0.3]) == {1} and set(copies[1.3]) == {1, 2} and copies[2.0] == [2] * 2000
    assert abs(sum(copies[0.3]) - 600) < 80 and abs(sum(copies[1.3]) - 2600) < 80


def test_documents_without_an_id_stay_once(spark, tables):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "green", "blue"))
    rows = [(1, one), (2, one), (None, one), (None, two), (None, two), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, docs, tables).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, one), (0, two), (0, three)])
