"""Tests for Python worker memory usage. All texts are synthetic."""

import os
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from wordkin.llm import quality_classifier, tasks


def test_training_peak_memory_is_bounded_relative_to_input_size(monkeypatch):
    monkeypatch.setattr(quality_classifier, "CHUNK_BYTES", 8 << 10)
    numbers = np.random.default_rng(1).integers(1 << 32, size=(600, 200))
    texts = pa.array(
        [" ".join(np.base_repr(number, 36) for number in row) for row in numbers]
    )
    config = quality_classifier.TrainingConfig(
        bucket_bits=16, dimensions=2, epochs=1, min_steps=1
    )
    tracemalloc.start()
    try:
        quality_classifier._train_sgd(texts, np.arange(len(texts)) % 2, config)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 16 * texts.nbytes


def test_high_frequency_word_is_weighted_correctly():
    features = quality_classifier._Features(pa.array(["again " * 70_000 + "once"]), 18)
    table = np.random.default_rng(2).random(1 << 18)
    buckets, weights = quality_classifier._compute_bucket_weights(
        next(features.tallies()), 18
    )
    assert weights @ table[buckets] == pytest.approx(features.means(table)[0])


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_worker_releases_freed_memory_after_task(spark):
    def get_rss_bytes(pid: int) -> int:
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    cache = tasks.share(spark, [])

    def fragment_heap(chunk: pa.RecordBatch) -> tuple:
        arrays = [np.ones(4096) for _ in range(6400)]
        cache.value.extend(arrays[99::100])
        return [os.getpid()], [get_rss_bytes(os.getpid())]

    [worker] = tasks.map_chunks(
        spark.range(1, numPartitions=1), fragment_heap, "pid LONG, peak LONG"
    ).collect()
    assert get_rss_bytes(worker.pid) < worker.peak - (100 << 20)


def test_pipeline_limits_arrow_batch_size(spark, settings):
    settings(execution_arrow_maxBytesPerBatch="64m")
    corpus_pipeline.drop_near_duplicates(
        spark, spark.range(1).selectExpr("id AS doc_id", "'one text' AS text"), ""
    )
    texts = spark.range(2000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n LONG",
    )
    assert max(row.n for row in sizes.collect()) < 2 * tasks.CHUNK_BYTES
