from corpus_rows import odd_texts, prose
import corpus_pipeline
from quillspark.llm.tables import stored


def test_stages_take_effect_on_odd_rows(spark, odd_texts, tmp_path):
    passage = odd_texts[9][1].split("\n")[1]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, t, "en" if i != 7 else None, "s", len(t or ""), "x") for i, t in odd_texts]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, lang_pred string"), "docs")
    left = []
    for _, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, str(tmp_path)), "stage")
        left.append(sorted(r[0] or 0 for r in docs.select("doc_id").collect()))
        if len(left) < len(corpus_pipeline.STAGES):
            assert docs.columns == columns
    assert left[0] == [0, 1, 2, 3, 7, 8, 9, 10, 10, 11, 12, 13]
    assert left[1] == [0, 1, 3, 7, 8, 9, 10, 10, 11, 12, 13]
    assert left[2] == [0, 1, 7, 8, 9, 10, 11, 12]
    assert left[3] == left[4] == [0, 1, 7, 8, 10, 11, 12]
    assert docs.where("decodes_to_text").count() == len(left[4]) - 1  # a text with the blank mark itself decodes to blanks


def test_texts_stay_when_there_is_no_label_to_learn_from(spark):
    texts = ["A made-up text.", "Noch ein erfundener Text.", "12 + 34", "", None]
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    for rows, langs in (([(i, t, None, "s", 0) for i, t in enumerate(texts)], [None, None]), ([(None, t, "xx", "s", 0) for t in texts], ["xx", "xx"])):
        docs = spark.createDataFrame(rows, kind)
        left = sorted(corpus_pipeline.keep_known_languages(spark, docs, "").collect(), key=lambda r: r.text)
        assert [(r.text, r.lang) for r in left] == list(zip(texts[:2], langs))


def test_the_same_documents_stay_when_files_are_split_otherwise_later(spark, odd_texts):
    rows = [(10 * k + j, f"{prose(100 + k, 40)} {'again ' * (j % 2)}", "en", "s", 0) for k in range(60) for j in range(4)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(6), "docs")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert sorted(r.doc_id for r in left.select("doc_id").collect()) == [10 * k for k in range(60)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_all_stages_run_on_an_empty_table(spark, tmp_path):
    for name, kind in (("documents", "doc_id long, text string, lang string, source string, n_chars long"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], kind).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
