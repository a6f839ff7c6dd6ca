"""Independent SQL (DuckDB dialect) stating what some jobs return.

Each file computes one job's result from the input tables registered as
views under their table names. The test suite runs them in DuckDB and
compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


# Cleaning steps stated as conditions over the typed CSV lines.
_TYPED_LINE_FILTERS = {
    "drop_null_required": (
        "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL "
        "AND total_amount IS NOT NULL AND NOT isnan(trip_distance) AND NOT isnan(total_amount)"
    ),
    "filter_positive_measures": "trip_distance > 0 AND total_amount > 0",
    "filter_positive_duration": "dropoff_datetime > pickup_datetime",
}


def load(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder, or of a cleaning step over typed lines."""
    if name in _TYPED_LINE_FILTERS:
        typed = load("project_trip_columns")
        body = "\n".join(line for line in typed.splitlines() if not line.startswith("--"))
        return f"SELECT * FROM ({body}) AS typed_lines WHERE {_TYPED_LINE_FILTERS[name]}"
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
