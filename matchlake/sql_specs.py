"""Reference SQL queries that specify each job's expected result.

Each job with an exact result has a `.sql` file of the same name next to its code. The query is written in
DuckDB's dialect, favors clarity over scalability, and may use the relations defined in
`shared_terms.sql`. Tests compare the job's output against it.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def load_sql_specs() -> dict[str, str]:
    """Return a mapping from job name to its complete reference query over the input table views."""
    shared_sql = (PACKAGE_DIR / "shared_terms.sql").read_text(encoding="utf-8")
    spec_paths = sorted(PACKAGE_DIR.glob("*/**/*.sql"))
    return {
        path.stem: f"{shared_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in spec_paths
    }
