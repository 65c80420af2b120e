import bz2
import io
import json
import tarfile
from collections import Counter
from contextlib import suppress

import pytest

from tests.support import make_arrow_table, to_multiset, make_df, read_rows
from wordkin.jobs import archiving
from wordkin.plans import archives as queries
from wordkin.plans import common_sql as sql
from wordkin.sources import archives, unpacking
from wordkin.sources.corpus import TABLES

BZ2_CONTENT = bz2.compress(b"one\r\n\n  \ntwo\rstill two\r\r\n\xff last")


def make_tar(*members: tuple[str, bytes | None]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.type, info.size = (
                (tarfile.DIRTYPE, 0) if data is None else (tarfile.REGTYPE, len(data))
            )
            tar.addfile(info, io.BytesIO(data or b""))
    return buffer.getvalue()


# Synthetic test data; several members and two of the archives are intentionally corrupt.
TAR_FILES = {
    "a +%.tar": make_tar(
        ("folder.bz2", None),
        ("1.bz2", BZ2_CONTENT),
        ("../_two: streams.bz2", bz2.compress(b"thr") + bz2.compress(b"ee\n")),
        ("cut.bz2", BZ2_CONTENT + BZ2_CONTENT[:-9]),
        ("nothing.bz2", bz2.compress(b"")),
        ("upper.BZ2", BZ2_CONTENT),
    ),
    "broken.tar": make_tar(
        ("ok.bz2", bz2.compress(b"four")), ("lost.bz2", BZ2_CONTENT * 2)
    )[: 1536 + len(BZ2_CONTENT)],
    "page.tar": b"<html>not found</html>",
}
EXPECTED_LINES = [
    ("a +%.tar", "1.bz2", 1, "one"),
    ("a +%.tar", "1.bz2", 3, "  "),
    ("a +%.tar", "1.bz2", 4, "two\rstill two\r"),
    ("a +%.tar", "1.bz2", 5, "� last"),
    ("a +%.tar", "../_two: streams.bz2", 1, "three"),
    ("broken.tar", "ok.bz2", 1, "four"),
]


def make_archives_df(spark, contents: dict, month: int = 1):
    return make_df(
        spark,
        [(name, 2015, month, content) for name, content in contents.items()],
        TABLES["archives"],
    )


def make_single_archive_df(spark, month: int, text: str):
    return make_archives_df(
        spark, {f"{month}.tar": make_tar(("0.bz2", bz2.compress(text.encode())))}, month
    )


@pytest.mark.parametrize("on_disk", [False, True])
def test_read_skips_only_corrupt_members(spark, tmp_path, on_disk):
    for name, content in TAR_FILES.items():
        (tmp_path / name).write_bytes(content)
    archives_df = (
        archives.find_archives(spark, f"{tmp_path}/*.tar", 2015, 1)
        if on_disk
        else make_archives_df(spark, TAR_FILES)
    )
    records_df = archives.read_archive_records(archives_df)
    assert to_multiset(
        archives.select_lines(records_df).drop(*archives.MONTH_COLUMNS)
    ) == to_multiset(EXPECTED_LINES)
    assert to_multiset(archives.count_by_month(records_df)) == to_multiset(
        [(2015, 1, 3, 1, 4, 2, 6)]
    )


def test_unpack_prevents_path_traversal_and_preserves_lines(spark, tmp_path):
    root = tmp_path / "the tree"
    archives.unpack(make_archives_df(spark, TAR_FILES), str(root))
    lines_df = archives.select_lines(archives.read_tree(spark, str(root)))
    assert to_multiset(lines_df) == to_multiset(
        (f"{name}/{member}", line_no, line)
        for name, member, line_no, line in EXPECTED_LINES
    )
    assert all(entry.is_dir() for entry in root.iterdir())


def test_large_members_are_validated_before_streaming(monkeypatch):
    monkeypatch.setattr(unpacking, "IN_MEMORY_BYTES", 4)
    monkeypatch.setattr(unpacking, "BLOCK_BYTES", 6)

    def read_records(data: bytes) -> list[tuple]:
        member = {"kind": "file", "data": data, "size": len(data)}
        return [tuple(record.values()) for record in unpacking.read_blocks(member)]

    expected_blocks = [
        ("line", 1, "one\r\n\n  \n"),
        ("line", 4, "two\rstill two\r\r\n"),
        ("line", 5, "\ufffd last"),
    ]
    assert (
        read_records(BZ2_CONTENT),
        read_records(BZ2_CONTENT + BZ2_CONTENT[:-9]),
    ) == ([("file",), *expected_blocks], [("bad_file",)])


def test_partition_count_scales_with_compressed_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "COMPRESSED_BYTES_PER_TASK", len(BZ2_CONTENT))
    monkeypatch.setattr(unpacking, "BLOCK_BYTES", 6)
    (tmp_path / "a.tar").write_bytes(
        make_tar(*((f"{n}.bz2", BZ2_CONTENT) for n in range(12)))
    )
    records_df = archives.read_archive_records(
        archives.find_archives(spark, str(tmp_path), 2015, 1)
    )
    assert records_df.rdd.getNumPartitions() == 12
    assert to_multiset(
        archives.select_lines(records_df).select("line_no", "line")
    ) == to_multiset(line[2:] for line in EXPECTED_LINES[:4] * 12)


def test_restarted_ingest_loads_remaining_months_exactly_once(
    spark, store, monkeypatch
):
    archives_df = make_single_archive_df(spark, 1, "january").union(
        make_single_archive_df(spark, 2, "february")
    )
    original_land = archiving.land

    def interrupt_on_february(source_df, target, months):
        if months == [(2015, 2)]:
            raise KeyboardInterrupt
        original_land(source_df, target, months)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(archiving, "land", interrupt_on_february)
        archiving.ingest(archives_df, store, months_per_load=1)
    assert [
        row.archive_month for row in archiving.ingest(archives_df, store).collect()
    ] == [2]
    assert archiving.ingest(archives_df, store).isEmpty()
    assert to_multiset(
        archiving.read_stored_lines(store).select("line")
    ) == to_multiset([("january",), ("february",)])


def test_reload_clears_month_when_all_lines_are_filtered_out(spark, store):
    archives_df = make_single_archive_df(spark, 1, "junk").union(
        make_single_archive_df(spark, 11, "junk")
    )
    archiving.ingest(archives_df, store)
    archiving.land(
        archives_df, store, [(2015, 1)], load_no=2, clean=archiving.only_posts
    )
    assert to_multiset(archiving.describe_months(store)) == to_multiset(
        [(2015, 11, 1, 1, 4)]
    )


def test_reload_is_idempotent_and_preserves_error_records(spark, store):
    for load_no in (1, 2, 2):
        archiving.land(make_archives_df(spark, TAR_FILES), store, [(2015, 1)], load_no)
    assert to_multiset(archiving.describe_months(store).drop("n_bytes")) == to_multiset(
        [(2015, 1, 2, len(EXPECTED_LINES))]
    )
    assert to_multiset(
        archiving.read_archive_errors(store).select("member")
    ) == to_multiset([(None,), ("cut.bz2",), ("lost.bz2",)])


@pytest.fixture(scope="module")
def unpacked(data_dir, duck) -> Counter:
    """Unpack the sample archives in pure Python into the DuckDB view ``lines`` and return per-month counts."""
    lines, counts = [], Counter()
    for name, year, month, content in (
        row.values() for row in read_rows(data_dir, "archives")
    ):
        counts[year, month, "n_archives"] += 1
        counts[year, month, "bad_archives"] += not tarfile.is_tarfile(
            io.BytesIO(content)
        )
        with (
            suppress(tarfile.ReadError),
            tarfile.open(fileobj=io.BytesIO(content)) as tar,
        ):
            for member in filter(
                lambda member: member.isfile() and member.name.endswith("bz2"), tar
            ):
                try:
                    text = bz2.decompress(tar.extractfile(member).read()).decode(
                        errors="replace"
                    )
                except (ValueError, OSError, tarfile.ReadError):
                    counts[year, month, "bad_files"] += 1
                    continue
                numbered_lines = enumerate(
                    (line.removesuffix("\r") for line in text.split("\n")), start=1
                )
                records = [
                    (name, year, month, "line", member.name, line_no, line)
                    for line_no, line in numbered_lines
                    if line
                ]
                counts.update(
                    {
                        (year, month, "n_files"): 1,
                        (year, month, "n_lines"): len(records),
                    }
                )
                lines += records
    duck.register("lines", make_arrow_table(lines, archives.RECORD_SCHEMA))
    return counts


@pytest.mark.parametrize(
    "query, skips_landed",
    [(queries.archive_ingest_job, True), (queries.ingest_file_counts, False)],
)
def test_monthly_counts(spark, data_dir, unpacked, query, skips_landed):
    landed_months = {
        tuple(row.values())
        for row in read_rows(data_dir, "landed_months")
        if skips_landed
    }
    result_df = query(spark, data_dir)
    months = {key[:2] for key in unpacked} - landed_months
    assert to_multiset(result_df) == to_multiset(
        (*month, *(unpacked[*month, name] for name in result_df.columns[2:]))
        for month in months
    )


POSTS_SQL = sql.parse_posts("lines", "line")
AUTHOR_KEY_COLUMNS = "archive_year, archive_month, uid"
REFERENCE_QUERIES = {
    queries.archive_expand: "SELECT archive_name, member, line_no, line FROM lines",
    queries.bz2_tree_scan: f"""
        SELECT archive_name || '/' || member, tid, uid, lang, tweet FROM {POSTS_SQL} WHERE tid NOTNULL""",
    queries.land_by_month: "SELECT archive_year, archive_month, count(*), sum(strlen(line)) FROM lines GROUP BY ALL",
    queries.archive_month_reload: f"""
        SELECT archive_year, archive_month, 1 + latest::INT, count(*), sum(strlen(line))
        FROM (SELECT *, rank() OVER (ORDER BY archive_year DESC, archive_month DESC) = 1 AS latest FROM {POSTS_SQL})
        WHERE has_text OR NOT latest GROUP BY ALL""",
    queries.archive_to_index: f"""
        SELECT {AUTHOR_KEY_COLUMNS}, words, n
        FROM {sql.build_forward_index(sql.edges(sql.term_counts(sql.tokenize_posts(POSTS_SQL), AUTHOR_KEY_COLUMNS), AUTHOR_KEY_COLUMNS), AUTHOR_KEY_COLUMNS)}
        JOIN (SELECT {AUTHOR_KEY_COLUMNS}, count(*) AS n FROM {sql.tokenize_posts(POSTS_SQL)} GROUP BY ALL) USING ({AUTHOR_KEY_COLUMNS})""",
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES)
def test_query_matches_reference_implementation(spark, data_dir, duck, unpacked, query):
    assert to_multiset(query(spark, data_dir)) == to_multiset(
        duck.sql(REFERENCE_QUERIES[query]).fetchall()
    )


def test_cleaning_keeps_posts_with_null_text(spark):
    text = "\n".join(map(json.dumps, [{"text": None}, {"limit": {}}, "text"]))
    cleaned_df = archives.select_lines(
        archiving.only_posts(
            archives.read_archive_records(make_single_archive_df(spark, 1, text))
        )
    )
    assert [row.line_no for row in cleaned_df.collect()] == [1]
