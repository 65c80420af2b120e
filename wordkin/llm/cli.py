"""Apply one corpus operator to a Parquet table, and write the result to a new folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wordkin.llm import (
    byte_bpe,
    embedding_dedup,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    token_files,
    toxicity,
)
from wordkin.llm.tokenizing import Tokenizer
from wordkin.session import build_session


def dedup(rows: DataFrame, output: str, radius: int = simhash.RADIUS) -> None:
    """Remove near-duplicate documents, keeping one per group."""
    simhash.deduplicate(rows, radius=radius).write.parquet(output)


def group_embeddings(
    rows: DataFrame,
    output: str,
    min_cosine: float = embedding_dedup.MIN_COSINE_SIMILARITY,
) -> None:
    """Group near-duplicate embeddings within each label."""
    embedding_dedup.find_near_duplicates(rows, min_cosine).write.parquet(output)


def filter_by_rules(
    rows: DataFrame, output: str, fence: float = quality_rules.Rules.fence
) -> None:
    """Filter out documents that are outliers for their language and source."""
    quality_rules.keep_good(rows, quality_rules.Rules(fence=fence)).write.parquet(
        output
    )


def filter_by_classifier(
    rows: DataFrame,
    output: str,
    labels: str,
    column: str = "quality",
    min_score: float = quality_classifier.MIN_SCORE,
) -> None:
    """Train a quality classifier on a column of the labels table, and filter out low-scoring documents."""
    model = quality_classifier.fit(rows, _read_labels(rows, labels, column))
    quality_classifier.filter_documents(rows, model, min_score).write.parquet(output)


def score_toxicity(
    rows: DataFrame, output: str, labels: str, column: str = "toxic"
) -> None:
    """Train a toxicity model on a column of the labels table, and score every document."""
    toxicity.score(
        rows, toxicity.fit(rows, _read_labels(rows, labels, column))
    ).write.parquet(output)


def redact_secrets(rows: DataFrame, output: str) -> None:
    """Replace credentials with a placeholder."""
    secret_scan.redact(rows).write.parquet(output)


def sanitise(
    rows: DataFrame, output: str, max_disclosure: float = pii.Policy.max_disclosure
) -> None:
    """Redact PII and the terms that could disclose it."""
    pii.sanitise(rows, pii.Policy(max_disclosure)).write.parquet(output)


def encode(rows: DataFrame, output: str, ranks: str) -> None:
    """Encode text as byte-level BPE token ids with their offsets."""
    byte_bpe.encode(rows, byte_bpe.Vocabulary.from_ranks_file(ranks)).write.parquet(
        output
    )


def decode(rows: DataFrame, output: str, ranks: str) -> None:
    """Decode byte-level BPE token ids to text."""
    byte_bpe.decode(rows, byte_bpe.Vocabulary.from_ranks_file(ranks)).write.parquet(
        output
    )


def write_tokens(rows: DataFrame, output: str, tokenizer: str, end_id: int) -> None:
    """Write the documents as Huffman-coded token ids."""
    token_files.write(rows, output, Tokenizer.from_file(tokenizer), end_id)


def pack(
    rows: DataFrame,
    output: str,
    tokenizer: str,
    end_id: int,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
) -> None:
    """Write the documents as packed training sequences."""
    pieces = packing.split_into_pieces(
        rows, Tokenizer.from_file(tokenizer), end_id, capacity
    )
    packing.build_sequences(packing.pack(pieces, capacity)).write.parquet(output)


COMMANDS = (
    *(dedup, group_embeddings, filter_by_rules, filter_by_classifier, score_toxicity),
    *(redact_secrets, sanitise, encode, decode, write_tokens, pack),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command. Each command's parameters after the first two become its CLI options."""
    parser = argparse.ArgumentParser(prog="wordkin.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="folder to create")
        for option in list(inspect.signature(command).parameters.values())[2:]:
            flag = f"--{option.name.replace('_', '-')}"
            is_required = option.default is option.empty
            subparser.add_argument(
                flag,
                type=option.annotation,
                default=option.default,
                required=is_required,
            )
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    command(
        build_session(f"wordkin {command.__name__}").read.parquet(options.pop("input")),
        **options,
    )


def _read_labels(rows: DataFrame, path: str, column: str) -> DataFrame:
    return (
        rows.sparkSession.read.parquet(path)
        .select("doc_id", column)
        .toDF("doc_id", "label")
    )
