import corpus_pipeline
from wastelytics.llm import samples


def test_stages_filter_and_keep_columns(spark, sf001, scratch):
    docs = samples.table(spark, sf001, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf001).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        sizes.append(docs.count())
        assert docs.columns == (["doc_id", "ids"] if name == "pieces" else columns)
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.6 * sizes[0] and sizes[3] < sizes[2]


def test_stages_take_odd_and_empty_tables(spark, sf001, odd_docs, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs, sf001).count() <= odd_docs.count()
        assert stage(spark, no_docs, sf001).count() == 0


def test_short_benchmark_items_drop_documents_unless_common(spark, scratch):
    items = ["which river runs past the old mill in Arden", "good morning", "one two three four five six seven eight nine ten eleven", None, ""]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [f"good morning dear reader number {n}" for n in range(20)]
    texts += ["He asked: Which river runs past the old mill in Arden? Nobody knew.", "which river runs past the old mill", None, "two three four five six seven eight nine ten eleven"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"] for r in corpus_pipeline.drop_benchmark_passages(spark, docs, scratch).collect()}
    assert kept == set(range(24)) - {20, 23}


def test_odd_documents_that_each_stage_keeps(spark, sf001, odd_docs):
    """Rows are judged alone, so repeated ones stay or go together; of near copies one stays."""
    kept = lambda stage: sorted((r["doc_id"] or 0, (r["text"] or "")[:9]) for r in dict(corpus_pipeline.STAGES)[stage](spark, odd_docs, sf001).collect())
    assert (2, "") not in kept("language") and (5, "?!... ---") not in kept("language")
    assert len(kept("near_duplicates")) == odd_docs.count() - 2 and (10, "The quick") not in kept("near_duplicates")
    assert len(kept("benchmark")) == odd_docs.count()
