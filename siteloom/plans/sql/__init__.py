"""DuckDB SQL reference implementations that the tests compare with the batch jobs. Not designed to scale."""

from importlib import resources


def get_sql_statements() -> dict[str, str]:
    """Return SQL statements keyed by job name. Each input table must be registered as a view of the same name."""
    files = sorted(resources.files(__name__).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
