import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import to_multiset
from wordkin.llm import queries
from wordkin.sources.scratch import materialize

# Fake credential for testing.
SECRET = "password = madeUpValue1"


def test_stages_filter_deduplicate_and_redact(spark, corpus_dir, sample_rows, labels):
    high_quality_texts = [
        text
        for i, text in sample_rows
        if labels.get(i, {}).get("quality") and 3000 < len(text) < 9000
    ]
    first, second, third = list(dict.fromkeys(high_quality_texts))[:3]
    repetitive_text = " ".join(f"{word}!! {word}!! {word}!!" for word in third.split())
    rows = [
        (1, first),
        (1, first),
        (2, first.replace(" ", "  ")),
        (None, f"{second} {SECRET}"),
        (4, repetitive_text),
    ]
    docs, ids_by_stage = documents(spark, rows + EDGE_CASE_ROWS[:5]), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        ids_by_stage[name] = sorted(
            row.doc_id or 0 for row in docs.select("doc_id").collect()
        )
    assert list(ids_by_stage.values()) == [
        [0, 1, 1, 2, 4],
        [0, 1, 1, 2],
        [0, 1],
        [0, 1],
    ]
    assert to_multiset(docs.select("text", "n_chars")) == to_multiset(
        (text, len(text)) for text in (first, f"{second} [REDACTED]")
    )


def test_run_packs_deduplicated_high_quality_documents(
    spark, corpus_dir, sample_rows, labels
):
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    texts = [text for doc_id, text in sample_rows if doc_id in packed_doc_ids]
    assert len(set(texts)) == len(texts) > 0.7 * len(sample_rows)
    assert all(labels[doc_id]["quality"] for doc_id in packed_doc_ids & labels.keys())


def test_empty_input_returns_no_rows(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, corpus_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
