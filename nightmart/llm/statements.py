"""DuckDB SQL for the corpus queries that can be fully expressed in plain SQL."""

from importlib.resources import files


def load_sql(name: str) -> str | None:
    """Return the contents of `sql/<name>.sql`, or None if the file does not exist."""
    sql_file = files("nightmart.llm") / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
