"""Expected plan results, defined as DuckDB reference queries in ``sql/<plan>.sql``.

The queries implement the record rules directly, without optimizing for scale, and the tests compare
plan output against them. They use shared views: ``archive``, ``topic`` and ``logs`` hold the validated
records of the three sources, and ``sql/views`` defines the rest.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def _render_view(name: str, **substitutions: str) -> str:
    return Template(
        (_SQL_DIR / "views" / f"{name}.sql").read_text("utf-8")
    ).safe_substitute(substitutions)


def _render_shared_views() -> str:
    sources = {
        "archive": "recharge_history",
        "topic": f"({_render_view('json_fields', table='topic_messages', text='payload')})",
        "logs": f"({_render_view('json_fields', table='log_lines', text='line')})",
    }
    source_ctes = (
        f"{name} AS ({_render_view('checked_records', records=records)})"
        for name, records in sources.items()
    )
    return ",\n".join(
        [_render_view("dictionary"), *source_ctes, _render_view("selections")]
    )


def inline_shared_views(query: str) -> str:
    """Prepend the shared views as CTEs so that ``query`` depends only on the five source tables."""
    return f"WITH {_render_shared_views()}\nSELECT * FROM (\n{query}\n)"


def list_plans_with_sql() -> list[str]:
    """List the plans that have a reference query; estimates, samples and fitted models have none."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_DIR.iterdir()
        if path.name.endswith(".sql")
    )


def load_expected_sql(plan_name: str) -> str:
    return inline_shared_views((_SQL_DIR / f"{plan_name}.sql").read_text("utf-8"))
