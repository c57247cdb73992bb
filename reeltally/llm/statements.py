"""DuckDB SQL reference implementations of two queries, used by the tests to verify results."""

from importlib.resources import files

_SQL_DIR = files("reeltally.llm") / "sql"

REPEATED_SPAN_REMOVAL = (_SQL_DIR / "repeated_span_removal.sql").read_text(
    encoding="utf-8"
)
ARCHIVE_ROUND_TRIP = (_SQL_DIR / "archive_round_trip.sql").read_text(encoding="utf-8")
