"""Reference implementations of the jobs in DuckDB SQL, used as test oracles and as precise specifications.

Each ``<job>.sql`` is stored next to the job's code and may use the input tables and the views in ``common_views.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_COMMON_VIEWS_PATH = _PACKAGE_DIR / "common_views.sql"


def with_common_views(query: str) -> str:
    """Prepend the common view definitions to ``query`` to form a self-contained statement."""
    return f"{_COMMON_VIEWS_PATH.read_text()}SELECT * FROM (\n{query}\n)"


def load_job_statements() -> dict[str, str]:
    """Load the complete SQL statement for each job that has one, keyed by job name."""
    paths = sorted(
        path
        for subdir in ("plans", "streaming")
        for path in (_PACKAGE_DIR / subdir).rglob("*.sql")
    )
    return {path.stem: with_common_views(path.read_text()) for path in paths}
