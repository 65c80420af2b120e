"""Read and write a corpus as Huffman-encoded token ids, sorted by ascending ``doc_id``.

The directory holds two Parquet tables, so Spark commits the files on any file system and task retries are safe.

``code``    ``(id, bits)``: code lengths computed from corpus-wide token counts. They define the canonical Huffman code.
``frames``  One file per document id range, numbered by ``part``. Each row holds consecutive documents: their
            ``doc_ids`` and ``lengths``, the encoded ``bits``, and ``checkpoints`` with the bit offset of each block of
            ``block_ids`` tokens. ``start`` is the row's token offset within its part.

The codebook is written last, so its presence marks the output as complete. Null text is treated as empty and still gets
an end token. Null ids sort first. Rows with the same id are all written, ordered by text hash. Empty input produces
empty files.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from wordkin.llm import documents, ragged, tasks
from wordkin.llm.huffman import HuffmanCode, compute_code_lengths
from wordkin.llm.tokenizing import ID_TYPE, Tokenizer
from wordkin.sources.scratch import scratch_path

MAX_BITS = 20
BLOCK_IDS = 512
FILE_IDS = 1 << 24

CODEBOOK_SCHEMA = "id LONG, bits LONG"
FRAME_SCHEMA = (
    "part INT, start LONG, n_ids LONG, first_doc_id LONG, last_doc_id LONG, doc_ids ARRAY<LONG>, lengths ARRAY<LONG>, "
    "block_ids INT, checkpoints ARRAY<LONG>, bits BINARY"
)
# Frame rows are few, large and already compressed.
FRAME_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def write(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    max_bits: int = MAX_BITS,
    tokens_per_block: int = BLOCK_IDS,
    file_ids: int = FILE_IDS,
) -> None:
    """Tokenize each text, append ``end_id`` and write files of about ``file_ids`` tokens. ``path`` must not exist.

    Code lengths are capped at ``max_bits``. Building the codebook requires global token counts, so the tokens are
    staged in the shared checkpoint directory between the counting and encoding passes.
    """
    spark = docs.sparkSession
    id_type = np.min_scalar_type(max(tokenizer.greatest_id, end_id))
    tokenized = _tokenize_docs(docs, tokenizer, end_id, id_type)
    ids, counts = _count_ids(tokenized, id_type)
    lengths = compute_code_lengths(counts, max_bits)
    code_bc = tasks.share(spark, HuffmanCode(ids, lengths))

    def encode(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        start = 0
        for chunk in chunks:
            tokens, bounds = ragged.from_binary(chunk["ids"], id_type)
            bits, checkpoints = code_bc.value.encode(tokens, tokens_per_block)
            doc_ids = chunk["doc_id"]
            header = (
                chunk["part"][0].as_py(),
                start,
                len(tokens),
                pc.min(doc_ids).as_py(),
                pc.max(doc_ids).as_py(),
            )
            yield [
                [value]
                for value in (
                    *header,
                    doc_ids.to_pylist(),
                    np.diff(bounds),
                    tokens_per_block,
                    checkpoints,
                    bits,
                )
            ]
            start += len(tokens)

    n_files = max(-(-int(counts.sum()) // file_ids), 1)
    sorted_docs = tokenized.repartitionByRange(
        n_files, "doc_id", "digest"
    ).sortWithinPartitions("doc_id", "digest")
    frames = tasks.map_partitions(
        sorted_docs.withColumn("part", spark_partition_id()), encode, FRAME_SCHEMA
    )
    frames.write.options(**FRAME_WRITE_OPTIONS).parquet(f"{path}/frames")
    spark.createDataFrame(
        pa.table({"id": ids, "bits": lengths}), CODEBOOK_SCHEMA
    ).coalesce(1).write.parquet(f"{path}/code")


def read(spark: SparkSession, path: str, doc_ids: range | None = None) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` per document, optionally filtered to a contiguous ``doc_ids`` range.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned 32-bit integers.
    """
    codebook = spark.read.schema(CODEBOOK_SCHEMA).parquet(f"{path}/code").toArrow()
    code_bc = tasks.share(
        spark, HuffmanCode(codebook["id"].to_numpy(), codebook["bits"].to_numpy())
    )
    frames = spark.read.schema(FRAME_SCHEMA).parquet(f"{path}/frames")
    # Safe to collect: one count per file is smaller than Spark's own file listing.
    sizes = (
        frames.groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
        .toArrow()
        .sort_by("part")
    )
    parts_bc = tasks.share(
        spark,
        (sizes["part"].to_numpy(), ragged.lengths_to_bounds(sizes["n_ids"].to_numpy())),
    )
    if doc_ids is not None:
        frames = frames.filter(
            (col("last_doc_id") >= doc_ids.start) & (col("first_doc_id") < doc_ids.stop)
        )

    def decode(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        part_ids, part_starts = parts_bc.value
        for frame in (frame for chunk in chunks for frame in chunk.to_pylist()):
            frame_doc_ids = frame["doc_ids"]
            if selected := [
                i
                for i, doc_id in enumerate(frame_doc_ids)
                if doc_ids is None or (doc_id is not None and doc_id in doc_ids)
            ]:
                bounds = ragged.lengths_to_bounds(frame["lengths"])[
                    selected[0] : selected[-1] + 2
                ]
                checkpoints = np.array(frame["checkpoints"])
                tokens = code_bc.value.decode(
                    frame["bits"],
                    checkpoints,
                    frame["block_ids"],
                    bounds[0],
                    bounds[-1],
                )
                starts = (
                    part_starts[np.searchsorted(part_ids, frame["part"])]
                    + frame["start"]
                    + bounds[:-1]
                )
                ids = ragged.to_binary(
                    tokens.astype(ID_TYPE, copy=False), bounds - bounds[0]
                )
                yield frame_doc_ids[selected[0] : selected[-1] + 1], starts, np.diff(
                    bounds
                ), ids

    return tasks.map_partitions(
        frames, decode, "doc_id LONG, start LONG, n_tokens LONG, ids BINARY"
    )


def _tokenize_docs(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize documents into a ``(doc_id, digest, ids)`` staging table, with token ids packed as ``id_type``."""
    spark = docs.sparkSession
    schema = "doc_id LONG, digest LONG, ids BINARY"
    tokenizer_bc = tasks.share(spark, tokenizer)
    path = scratch_path(spark, "ids")

    def tokenize(chunk: pa.RecordBatch) -> tuple:
        ids, bounds = tokenizer_bc.value.encode(chunk["text"], end_id)
        return (
            chunk["doc_id"],
            chunk["digest"],
            ragged.to_binary(ids.astype(id_type), bounds),
        )

    tokenized = tasks.map_chunks(
        documents.texts(docs).withColumn("digest", xxhash64("text")), tokenize, schema
    )
    tokenized.write.parquet(path, compression="zstd")
    return spark.read.schema(schema).parquet(path)


def _count_ids(
    tokenized: DataFrame, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct token ids and their counts. The result is bounded by the vocabulary size."""

    def count(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        totals = np.zeros(0, np.int64)
        for chunk in chunks:
            counts = np.bincount(
                ragged.from_binary(chunk["ids"], id_type)[0], minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts = tasks.map_partitions(
        tokenized.select("ids"), count, "id LONG, n LONG"
    )
    totals = (
        partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow().sort_by("id")
    )
    return totals["id"].to_numpy(), totals["n"].to_numpy()
