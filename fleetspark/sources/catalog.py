"""Expose a store's tables to SQL clients through the catalog.

Each table is registered as a view over its committed data directories. The view rereads the
manifests (``listings``) on every query, so it never needs refreshing and changes appear atomically.
"""

from fleetspark.schemas import column_types
from fleetspark.sources.store import FLEET_TABLES, Store
from fleetspark.sources.tables import UNDATED

# Reference the manifests first so that they are never newer than the list of data files.
VIEW_TEMPLATE = """
    CREATE OR REPLACE VIEW {name} AS
    WITH listing AS (
        SELECT inline(array(
            from_json(value, 'version long, is_whole boolean, folders array<string>')))
        FROM text.{listings}
    ), published AS (
        SELECT flatten(collect_list(folders)) AS folders
        FROM listing
        WHERE version >= (SELECT coalesce(max(version), 0) FROM listing WHERE is_whole)
    )
    SELECT {columns}, try_cast(day AS date) AS row_date
    FROM parquet.{data}
    WHERE array_contains((SELECT folders FROM published),
        concat('data/write=', write, '/day=', day))
"""


def publish_tables(store: Store, database: str) -> None:
    """Register the fleet tables as catalog views, creating the database and tables if missing.

    Each view adds ``row_date`` to the declared columns; filtering on it enables partition pruning.
    """
    spark = store.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :folder",
        {"folder": f"{store.path}/catalog"},
    )
    store.create_tables()
    for name, spec in FLEET_TABLES.items():
        table_dir = f"{store.path}/{name}"
        # An empty, never-committed file provides the schema while the table has no data files.
        store.read(name, []).write.parquet(
            f"{table_dir}/data/write=columns/day={UNDATED}", "ignore"
        )
        view_ddl = VIEW_TEMPLATE.format(
            name=f"{_quote_identifier(database)}.{name}",
            listings=_quote_identifier(f"{table_dir}/listings/*/*"),
            columns=", ".join(map(_quote_identifier, column_types(spec.schema))),
            data=_quote_identifier(f"{table_dir}/data"),
        )
        spark.sql(view_ddl)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
