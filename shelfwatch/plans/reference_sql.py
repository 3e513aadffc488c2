"""Reference SQL (DuckDB dialect) stating what jobs return, one ``.sql`` file per job.

Each file reads the stored tables as views named ``shops``, ``run_log``,
``product_snapshots``, ``page_captures`` and ``scraped_cards`` and returns the
rows the job of the same name returns with its default parameters.  The tests
compare every job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


ALL: dict[str, str] = {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}

# The summary read serves the published summary, so it returns the summary's rows.
ALL["read_alert_summary"] = ALL["alert_summary"]


def statement(name: str) -> str:
    """The reference SQL of one job."""
    return ALL[name]
