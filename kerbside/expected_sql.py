"""DuckDB SQL statements that define each query's expected result for the tests.

The statements live next to the queries, in `<package>/sql/<query>.sql`, and favour clarity over
scalability: they use full-group sorts and pairwise joins, which the Spark jobs must avoid.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statements(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load the statements under `root` as executable SQL, keyed by query name."""
    files = sorted(root.glob("*/sql/*.sql"))
    return {file.stem: _with_shared_relations(file.read_text()) for file in files}


def load_reference_sql(name: str, root: Path = _PACKAGE_DIR) -> str:
    """Load the exact baseline SQL from `sql/yardsticks/` for a query with no fixed result."""
    (file,) = root.glob(f"*/sql/yardsticks/{name}.sql")
    return _with_shared_relations(file.read_text())


def _with_shared_relations(statement: str) -> str:
    return f"{(_PACKAGE_DIR / 'shared_relations.sql').read_text()}SELECT * FROM (\n{statement})"
