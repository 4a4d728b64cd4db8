"""Reference SQL for validating query results against a second engine.

Each package stores its reference queries as ``sql/<query>.sql``, in DuckDB's dialect. They read the
raw tables by name and the common table expressions (CTEs) defined in ``plans/model.sql``.
"""

from importlib import resources

_LIBRARY = resources.files("lanewise")


def inline_model_tables(query: str) -> str:
    """Prepend the model's CTEs to make a query self-contained."""
    model_sql = (_LIBRARY / "plans" / "model.sql").read_text(encoding="utf-8")
    return f"{model_sql}SELECT * FROM (\n{query})"


def build_standalone_queries() -> dict[str, str]:
    """Return self-contained SQL for each reference query, keyed by query name."""
    sql_dirs = [
        package / "sql" for package in _LIBRARY.iterdir() if (package / "sql").is_dir()
    ]
    files = sorted(
        (file for sql_dir in sql_dirs for file in sql_dir.iterdir()),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): inline_model_tables(
            file.read_text(encoding="utf-8")
        )
        for file in files
    }
