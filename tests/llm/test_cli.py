import pytest

from tests.support import to_multiset
from wordkin.llm import cli


def test_encode_decode_round_trip_preserves_text(
    spark, samples, tokenizer_dir, tmp_path
):
    source_path = str(samples / "sf0.001/documents.parquet")
    encoded_path = str(tmp_path / "ids")
    decoded_path = str(tmp_path / "texts")
    ranks_args = ["--ranks", str(tokenizer_dir / "byte_bpe_50k.tiktoken")]
    cli.main(["encode", source_path, encoded_path, *ranks_args])
    cli.main(["decode", encoded_path, decoded_path, *ranks_args])
    original, decoded = (
        to_multiset(spark.read.parquet(path).select("doc_id", "text"))
        for path in (source_path, decoded_path)
    )
    assert original == decoded


def test_required_options_match_command_signature(capsys):
    with pytest.raises(SystemExit):
        cli.main(["pack", "in", "out", "--capacity", "512"])
    assert "required: --tokenizer, --end-id" in capsys.readouterr().err
