"""Reference SQL (DuckDB dialect) stating what each report returns.

The ``.sql`` files beside the Spark code define, independently of Spark,
the rows of a table or report over the raw tables registered under their
names.  ``star_base.sql`` defines the cleaned tables and the star schema as
common table expressions; a report file is a query over those names and may
start with its own ``WITH`` list.  The test suite runs both and compares.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_BASE = _ROOT / "operators" / "star_base.sql"

# Tables of the base list that a query may select from directly.
BASE_TABLES = (
    "clean_orders", "clean_order_lines", "rollup_order_lines", "fact_orders",
    "dim_customer", "dim_product", "dim_carrier", "dim_warehouse", "dim_date",
)


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


@cache
def base_ctes() -> str:
    return _strip_comments(_BASE.read_text()).strip()


@cache
def available() -> dict[str, Path]:
    """Report name -> its reference SQL file."""
    found = {p.stem: p for p in _ROOT.glob("*/*.sql") if p.stem != "star_base"}
    return dict(sorted(found.items()))


def compose(query: str) -> str:
    """A complete statement: the base definitions, then ``query``."""
    body = _strip_comments(query).strip().rstrip(";")
    if body[:4].upper() == "WITH":
        return f"WITH {base_ctes()},\n{body[4:].lstrip()}"
    return f"WITH {base_ctes()}\n{body}"


def sql_for(name: str) -> str:
    """The complete reference statement of report ``name``."""
    if name in BASE_TABLES:
        return compose(f"SELECT * FROM {name}")
    return compose(available()[name].read_text())
