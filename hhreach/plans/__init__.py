"""Runnable jobs: each reads the input tables of a data folder and returns a result.

Every public job takes ``(spark, data_dir)`` plus optional keyword
parameters; the defaults reproduce the standard reporting run.

The ``sql`` folder holds, for many jobs, an independent SQL statement of
what the job returns over the same input tables.  A statement may embed
another as a subquery by writing ``{{name}}``; names starting with an
underscore are shared parts that state no job of their own.  Statements may also
read ``BLOCKS``: tables that a building-block job of that name returns.
"""

from __future__ import annotations

import re
from importlib import resources

BLOCKS = ("household_profile", "campaign_map", "campaign_hierarchy", "campaign_hierarchy_distinct", "attributed_sales",
          "exposed_households", "conversion_report_no_fanout")

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """Independent SQL statement of what a job returns, used to cross-check it."""
    text = resources.files("hhreach.plans").joinpath("sql", f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def reference_sql_names() -> list[str]:
    folder = resources.files("hhreach.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
