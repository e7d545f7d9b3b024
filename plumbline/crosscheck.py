"""DuckDB reference queries for cross-checking results on datasets small enough for one machine.

Each package has one SQL file per result in its `sql` directory. A query can reference the exports, as views of the
same name, and other queries by file name. `{rule argument; ...}` is a macro call, expanded using `RULES` below.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date
from pathlib import Path

from plumbline.params import DEFAULT_PARAMS

_RULE_CALL = re.compile(r"\{(\w+)([^{}]*)\}")
_NUMERAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _number(value: str, sql_type: str) -> str:
    return f"try_cast(regexp_extract(trim({value}, ' '), '^{_NUMERAL}$') as {sql_type})"


def _parse_date(value: str) -> str:
    date_text = rf"regexp_extract(trim({value}, ' '), '^(\d\d\d\d-\d\d?-\d\d?|\d\d?/\d\d?/\d\d\d\d)$')"
    return f"try_strptime(replace({date_text}, '0000', ''), ['%Y-%m-%d', '%m/%d/%Y'])::date"


def _rounded_ratio(numerator: str, divisor: str, places: str) -> str:
    scaled_num, scaled_div = (
        f"(({value})::decimal(38,6) * 1000000)::hugeint"
        for value in (numerator, divisor)
    )
    scale_factor = 10 ** int(places)
    magnitude = f"(2 * {scale_factor} * abs({scaled_num}) + abs({scaled_div})) // nullif(2 * abs({scaled_div}), 0)"
    return f"(sign({scaled_num}) * sign({scaled_div}) * ({magnitude}) / {scale_factor})"


def _match_key(value: str) -> str:
    words = f"array_to_string(regexp_extract_all(lower(replace({value}, '&', ' and ')), '[a-z0-9]+'), ' ')"
    return f"if({value} is null, null, regexp_replace(coalesce({words}, ''), ' (inc|llc|co|company|corp)$', ''))"


RULES = {
    "text": lambda value: f"nullif(trim({value}, ' '), '')",
    "date": _parse_date,
    "number": _number,
    "int": lambda value: f"try_cast({_number(value, 'decimal(18,0)')} as int)",
    "money": lambda value: _number(f"translate({value}, '$,', '')", "decimal(18,2)"),
    "code": lambda value: (
        rf"nullif(regexp_replace(regexp_extract(regexp_replace({value}, '\D', '', 'g'), '^.....$'), '^..', '\0-'), '')"
    ),
    "match_key": _match_key,
    "ratio": lambda numerator, divisor: f"(({numerator})::double / nullif(({divisor})::double, 0))",
    "rounded": _rounded_ratio,
    "sum0": lambda value, where="true": f"coalesce(sum(if({where}, {value}, null)), 0)",
    "count": lambda where: f"count(if({where}, 1, null))",
    "surplus": lambda *key_cols: f"(count(*) - count(distinct {' || chr(0) || '.join(key_cols)}))",
    "day_key": lambda day: f"replace(({day})::varchar, '-', '')::int",
    "aging": lambda days: (
        f"['1 Current', '2 1-30', '3 31-60', '4 61-90', '5 90+'][greatest(least(ceil({days} / 30), 4), 0)::int + 1]"
    ),
    "status": lambda violations: f"if({violations} = 0, 'PASS', if(severity = 'critical', 'FAIL', upper(severity)))",
}


def build_query(
    name: str, as_of: date = DEFAULT_PARAMS.as_of, extra_dirs: Iterable[Path] = ()
) -> str:
    """Build a self-contained query from the named SQL file, including its dependencies as CTEs."""
    files = {
        path.stem: path
        for root in (Path(__file__).parent, *extra_dirs)
        for path in root.glob("**/sql/*.sql")
    }
    rules = {**RULES, "as_of": lambda _: f"date '{as_of.isoformat()}'"}
    ctes: dict[str, str] = {}

    def expand_macro(match: re.Match) -> str:
        return rules[match[1]](*(argument.strip() for argument in match[2].split(";")))

    def add_cte(query_name: str) -> None:
        body = files[query_name].read_text(encoding="utf-8")
        while _RULE_CALL.search(body):
            body = _RULE_CALL.sub(expand_macro, body)
        for dependency in re.findall(
            r"\b(?:from|join)\s+(\w+)", re.sub(r"--.*", "", body)
        ):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[query_name] = body

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} as materialized (\n{body})" for cte_name, body in ctes.items()
    )
    return f"with {definitions}\nselect * from {name}"
