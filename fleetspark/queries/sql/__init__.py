"""Reference implementations of the queries in plain DuckDB SQL over an extract's tables.

The statements favour clarity over performance; tests validate the Spark jobs against them.
``<query>.sql`` may use the relations defined in ``_shared.sql``.
"""

from importlib.resources import files

SHARED_SQL_FILE = "_shared.sql"
# Streaming queries whose final output must exactly match that of a batch query.
BATCH_EQUIVALENTS = {
    "stream_alert_histogram": "alert_histogram",
    "stream_route_alerts": "route_alerts",
}


def load_statements() -> dict[str, str]:
    """Load the available reference queries as self-contained SQL, keyed by query name."""
    sql_dir = files(__name__)
    shared_sql = (sql_dir / SHARED_SQL_FILE).read_text("utf-8")
    statements = {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{file.read_text('utf-8')})"
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and file.name != SHARED_SQL_FILE
    }
    return statements | {
        stream: statements[batch] for stream, batch in BATCH_EQUIVALENTS.items()
    }
