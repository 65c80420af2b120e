"""Fit a classifier on a bounded sample of labelled documents."""

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from wordkin.llm import documents, tasks


def draw_sample(docs: DataFrame, labels: DataFrame, max_documents: int) -> DataFrame:
    """Return ``(doc_id, target, text)`` for the labelled documents with the lowest id hashes.

    ``labels`` holds ``(doc_id, label)`` rows. Labels other than 0 and 1, and labels for null or unmatched ids, are
    ignored. For duplicate ids, the labels are averaged and the lexicographically largest text is used.
    """
    targets = labels.select(documents.doc_id(), col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    targets = targets.groupBy("doc_id").agg(avg("label").alias("target"))
    targets = targets.join(docs.select(documents.doc_id()).distinct(), "doc_id")
    sampled_targets = targets.orderBy(xxhash64("doc_id")).limit(max_documents)
    sampled_docs = documents.texts(docs).join(broadcast(sampled_targets), "doc_id")
    return sampled_docs.groupBy("doc_id", "target").agg(F.max("text").alias("text"))


def fit_on_sample(
    sample: DataFrame,
    fit_func: Callable[[pa.Array, np.ndarray], dict[str, np.ndarray]],
    max_bytes: int,
) -> dict[str, np.ndarray]:
    """Run ``fit_func(texts, targets)`` in one task, on as many whole texts as fit in ``max_bytes`` (possibly none)."""

    def fit_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        texts = [pa.array([], pa.string())]
        targets = [np.empty(0)]
        remaining_bytes = max_bytes
        for chunk in chunks:
            within_budget = []
            for size in pc.binary_length(chunk["text"]).to_pylist():
                within_budget.append(size <= remaining_bytes)
                remaining_bytes -= size * within_budget[-1]
            texts.append(chunk["text"].filter(within_budget).cast(pa.string()))
            targets.append(chunk["target"].to_numpy()[within_budget])
        buffer = io.BytesIO()
        np.savez(buffer, **fit_func(pa.concat_arrays(texts), np.concatenate(targets)))
        yield ([buffer.getvalue()],)

    sorted_sample = sample.repartition(1).sortWithinPartitions(xxhash64("doc_id"))
    models = tasks.map_partitions(
        sorted_sample, fit_partition, "model BINARY"
    ).collect()
    # Spark launches no task if it knows the sample is empty, so fit on the driver in that case.
    return (
        dict(np.load(io.BytesIO(models[0]["model"])))
        if models
        else fit_func(pa.array([], pa.string()), np.empty(0))
    )
