"""Generate temporary column names that do not collide with existing columns."""

from pyspark.sql import DataFrame


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a column name derived from ``base_name`` that no DataFrame uses, ignoring the case of existing columns."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
