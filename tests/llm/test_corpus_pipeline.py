from collections import Counter

import corpus_pipeline
from corpus_pipeline import STAGES, drop_copies, drop_near_copies, mix, run


def test_each_stage_keeps_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables('odd')}/documents.parquet")
    labels = spark.read.parquet(f"{tables('odd')}/labels.parquet")
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    for name, stage in STAGES[:3]:
        kept = corpus_pipeline.stored(stage(spark, docs, tables("odd")), "kept")
        assert kept.columns == docs.columns
        after = {r.doc_id: r.text for r in kept.collect()}
        gone = before.keys() - after.keys()
        if name == "toxicity":
            assert len(gone & toxic) >= 0.6 * len(toxic) and len(gone) <= 0.15 * len(before)
        if name == "exact dedup":
            assert sorted({t or "" for t in before.values()}) == sorted(t or "" for t in after.values())
        docs, before = kept, after
    mixed = Counter(r.doc_id for r in mix(spark, docs, tables("odd")).collect())
    assert mixed.keys() <= before.keys() and max(mixed.values()) <= 3


def test_the_mix_takes_rows_with_null_or_repeated_ids_once(spark):
    rows = [(i if i > 8 else None if i > 4 else 1, f"word{i} " * 64, "web") for i in range(20)]
    mixed = mix(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    assert Counter(r.text for r in mixed) == Counter(text for _, text, _ in rows)


def test_copies_go_by_row_where_ids_are_null_or_repeated(spark):
    rows = [(1, "same text"), (1, "a text of its own"), (5, "same text"), (None, "no name"), (None, "no name"), (7, "twice"),
            (7, "twice"), (8, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage, texts in ((drop_copies, ["", "a text of its own", "no name", "same text", "twice"]),
                         (drop_near_copies, ["", "", "a text of its own", "no name", "same text", "twice"])):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(r.text or "" for r in kept.collect()) == texts


def test_the_whole_pipeline_packs_documents(spark, tables):
    pieces = run(spark, tables("sf0.001"))
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()
    assert pieces.count() > 0
