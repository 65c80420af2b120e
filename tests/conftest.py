import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import odd_rows
from tests.support import make_arrow_table, read_rows
from wordkin.session import build_session
from wordkin.sources.corpus import TABLES
from wordkin.sources.store import Store

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        # Use a large UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("wordkin tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(spark, samples, tmp_path_factory) -> str:
    """Return a directory of the sample tables with edge-case rows appended."""
    source_dir = samples / "sf0.01"
    target_dir = tmp_path_factory.mktemp("tables")
    for name, schema in TABLES.items():
        edge_cases = make_arrow_table(odd_rows.TABLES.get(name, []), schema)
        sample = pq.read_table(source_dir / f"{name}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


@pytest.fixture(scope="session")
def vocabularies(data_dir) -> dict[str, set[str]]:
    """Return the non-empty stored vocabularies, keyed by user id."""
    rows = read_rows(data_dir, "stored_user_vocab")
    words_by_uid = {
        row["uid"]: set((row["words"] or "").split("|")) - {""} for row in rows
    }
    return {uid: words for uid, words in words_by_uid.items() if words}


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_values = {}

    def override_conf(**options):
        for name, value in options.items():
            key = "spark.sql." + name.replace("_", ".")
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
