"""Advice prompts built as Spark columns from templates.

Templates are plain text with {placeholders}. A customer prompt may use
{factors} (one line per top factor: display name and importance to three
decimals), {values} (one line per feature of the model: display name and the
customer's unscaled value) and {<feature>} for a single value; a cohort
prompt may use {factors} (one raw column name per line). Values print as
Spark's text form of a double ('70.0', '1.0E7'), which reads back as the same
number; a missing value prints as N/A.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.profiles import DISPLAY_NAMES, LIFETIME_FEATURES

CUSTOMER_TEMPLATE = """An online shop is about to lose one of its buyers, says its churn model.

The model goes by these signals above all, strongest first:
{factors}

This buyer's figures:
{values}

Propose 3-4 actions that could win the buyer back. Say what to start within 24-48 hours, what to do over the next 1-2 weeks, and what will pay off in the long term."""

COHORT_TEMPLATE = """An online shop expects to lose a group of its buyers. The main factors behind their churn risk, strongest first:
{factors}

Write 3-4 strategies against churn for the group as a whole. Between them they should use customer engagement, targeted retention campaigns, product or service improvements, and customer experience."""

_PLACEHOLDER = re.compile(r"\{([A-Za-z0-9_]+)\}")


def factor_lines(factors) -> str:
    """One line per (display name, importance) pair, importance to three decimals."""
    return "\n".join(f"- {name} (importance {importance:.3f})" for name, importance in factors)


def render(template: str, values: dict) -> Column:
    """Concatenate the template's text with the given columns or strings."""
    parts, pos = [], 0
    for m in _PLACEHOLDER.finditer(template):
        parts.append(F.lit(template[pos:m.start()]))
        v = values.get(m.group(1))
        if v is None:
            raise KeyError(f"template placeholder {{{m.group(1)}}} has no value")
        parts.append(v if isinstance(v, Column) else F.lit(str(v)))
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def value_text(col: Column) -> Column:
    return F.coalesce(col.cast("double").cast("string"), F.lit("N/A"))


def customer_prompt(top, features=LIFETIME_FEATURES, template: str = CUSTOMER_TEMPLATE) -> Column:
    """Prompt column for one customer: model-level top factors (a list of
    (feature, importance), most important first) plus the row's own values."""
    factors = factor_lines([(DISPLAY_NAMES.get(f, f), v) for f, v in top])
    lines = F.concat_ws("\n", *[F.concat(F.lit(f"{DISPLAY_NAMES.get(f, f)}: "), value_text(F.col(f))) for f in features])
    values = {"factors": factors, "values": lines, **{f: value_text(F.col(f)) for f in features}}
    return render(template, values)


def cohort_prompt(top_names, template: str = COHORT_TEMPLATE) -> str:
    """Prompt text for a whole report, from the raw names of its top factors."""
    return template.replace("{factors}", "\n".join(f"- {n}" for n in top_names))
