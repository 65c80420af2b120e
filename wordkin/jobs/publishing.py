"""Publish the post history and the vocabulary as tables that plain Spark SQL can read.

Each snapshot is registered as external Parquet tables that point to exactly its data directories. The views ``tweets``
and ``user_vocab`` are then each switched to those tables atomically, so readers never see a partial load.
"""

from pyspark.sql import DataFrame

from wordkin import tables
from wordkin.jobs.daily import ingest_posts_by_day
from wordkin.sources import files
from wordkin.sources.store import Snapshot, Store, Table

PUBLISHED_TABLES = {"tweets": tables.POSTS_BY_DAY, "user_vocab": tables.DAILY_VOCAB}


def publish(
    store: Store,
    database: str,
    load_name: str,
    posts: DataFrame,
    vocabularies: DataFrame | None = None,
) -> str:
    """Add ``posts`` to ``tweets``, replacing any earlier load of the same name, and replace ``user_vocab`` if given.

    Registers the tables in this session's catalog. Returns the path of a SQL script that registers them in others.
    """
    ingest_posts_by_day(posts, store, load_name)
    if vocabularies is not None:
        with store.load() as txn:
            txn.replace(tables.DAILY_VOCAB, vocabularies)

    version = store.latest_version()
    root = files.qualify_path(store.spark, store.root)
    snapshot = store.snapshot(version)
    schema = f"`{database.replace('`', '``')}`"
    statements = [
        f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION {_quote_sql_string(f'{root}/_sql')}"
    ]
    for name, table in PUBLISHED_TABLES.items():
        statements += _build_table_ddl(
            f"{schema}.{name}_{version}", table, snapshot, f"{root}/{table.name}"
        )
        statements.append(
            f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM {schema}.{name}_{version}"
        )

    script_path = f"{store.root}/_sql/{version:012d}.sql"
    files.write_text_atomic(
        store.spark, script_path, "".join(f"{statement};\n" for statement in statements)
    )
    for statement in statements:
        store.spark.sql(statement)
    return script_path


def _build_table_ddl(
    name: str, table: Table, snapshot: Snapshot, table_path: str
) -> list[str]:
    """Build the DDL statements for a table that is partitioned or whose last write was a full overwrite."""
    folders = snapshot.folders(table)
    if not folders:
        nulls = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in table.fields
        )
        return [f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {nulls} LIMIT 0"]
    create_sql = f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet"
    if not table.partition_by:
        return [
            f"{create_sql} LOCATION {_quote_sql_string(f'{table_path}/{folders[0]}')}"
        ]

    def build_partition_clause(folder: str) -> str:
        values = (level.split("=") for level in folder.split("/")[1:])
        spec = ", ".join(
            f"{column} = {_quote_sql_string(value)}" for column, value in values
        )
        return f"\n  PARTITION ({spec}) LOCATION {_quote_sql_string(f'{table_path}/{folder}')}"

    return [
        f"{create_sql} PARTITIONED BY ({', '.join(table.partition_by)}) LOCATION {_quote_sql_string(table_path)}",
        f"ALTER TABLE {name} ADD IF NOT EXISTS{''.join(map(build_partition_clause, folders))}",
    ]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
