"""Reference DuckDB SQL that defines each query's expected result, written for clarity rather than for scale.

The statements live in ``sql`` folders beside the Spark code, and the tests compare the results of the two. A statement
reads the input tables by name and may contain these placeholders:

- ``{{as_of}}``: the as-of date, used in place of the current date;
- ``{{name}}`` or ``{{name@2024-02-10}}``: another statement as a subquery, optionally with a different as-of date;
- ``{{name given other}}``: the same, but reading a table called ``other`` instead of inlining that statement;
- ``{{formula(a, b)}}``: a macro from ``FORMULAS``.
"""

import re
from datetime import date
from functools import cache
from pathlib import Path

from mintmark.settings import DEFAULT_AS_OF

FORMULAS = {
    "pct": """TRY_CAST((round({0}, 6)::TEXT::DOUBLE / nullif(round({1}, 6), 0)::TEXT::DOUBLE - 1) * 100
        AS DECIMAL(18,6))""",
    "local": "(TRY_CAST({0} AS DECIMAL(24,6)) * TRY_CAST({1} AS DECIMAL(14,8)))",
    "worth": "(TRY_CAST({0} AS DECIMAL(20,8)) * TRY_CAST({1} AS DECIMAL(18,6)))",
    "shown": "TRY_CAST(round({0}, {1}) AS DECIMAL(38,{1}))",
    "number": r"TRY_CAST(regexp_extract({0}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(38,18))",
    "real_day": r"TRY_CAST(regexp_extract({0}, '^\d\d\d\d-\d\d-\d\d$') AS DATE)",
    # Quote fractional JSON numbers to preserve precision; null if the JSON is malformed.
    "exact_json": r"""(CASE WHEN json_valid({0}) THEN array_to_string(list_transform(
        regexp_extract_all({0}, '"(?:[^"\\]|\\.)*"|-?\d[\d.eE+-]*|[^"\d-]+'),
        lambda token: if(regexp_matches(token, '^-?\d+[.eE]'), '"' || token || '"', token)), '') END)::JSON""",
}

_PLACEHOLDER = re.compile(
    r"\{\{(?P<name>\w+)(?:\((?P<arguments>.*?)\))?(?:@(?P<day>[\d-]+))?(?: given (?P<given>\w+))?\}\}"
)


@cache
def statement_files() -> dict[str, Path]:
    """Return the paths of the library's SQL files, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def render_definition(
    name: str, as_of: date = DEFAULT_AS_OF, table_override: str | None = None
) -> str:
    """Render the named SQL template. The ``table_override`` statement is read as a table instead of being inlined."""

    def expand_placeholder(match: re.Match) -> str:
        if match["name"] == "as_of":
            return f"DATE '{as_of}'"
        if match["name"] == table_override:
            return table_override
        if match["arguments"]:
            return FORMULAS[match["name"]].format(*match["arguments"].split(", "))
        subquery_as_of = date.fromisoformat(match["day"]) if match["day"] else as_of
        return f"(\n{render_definition(match['name'], subquery_as_of, match['given'] or table_override)})"

    return _PLACEHOLDER.sub(expand_placeholder, statement_files()[name].read_text())
