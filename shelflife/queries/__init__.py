"""Entry points that run each job and report on a dataset directory: ``query(spark, data_dir) -> DataFrame``.

Jobs that write data run in a new scratch warehouse loaded from the directory and return what they wrote. The
directory itself is never modified, so queries act as dry runs on an export of real data.

``sql/`` contains DuckDB reference implementations of most queries, which the tests use for expected results.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"


def load_expected_sql(name: str) -> str:
    """Read ``sql/<name>.sql``, recursively replacing each ``{fragment}`` with ``sql/fragments/<fragment>.sql``."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{(\w+)\}", lambda match: load_expected_sql(f"fragments/{match[1]}"), template
    )
