"""Column expressions for energy units.

Two unit rules exist side by side:

* the *job* rule of the original profile job: only the exact text ``Mwh`` is
  scaled (by 1000) and relabelled ``Kwh``; every other label, including
  ``MWh``, ``Wh`` and NULL, passes through unchanged;
* the *canonical* rule: the label is trimmed and compared without case, Wh,
  kWh and MWh are scaled to kWh and labelled ``kWh``, anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one label the job rule converts, and the label it gives converted rows.
JOB_MWH_LABEL = "Mwh"
JOB_KWH_LABEL = "Kwh"

# Canonical rule: trimmed, lower-cased unit label -> factor to kWh.
CANONICAL_FACTORS = {"wh": 0.001, "kwh": 1.0, "mwh": 1000.0}
CANONICAL_LABEL = "kWh"

# Characters counted as surrounding white space of a unit label.
_WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def job_quantity_kwh(quantity: str | Column, unit: str | Column) -> Column:
    """Quantity times 1000 where the unit is exactly ``Mwh``, else unchanged."""
    return F.when(_col(unit) == JOB_MWH_LABEL, _col(quantity) * 1000).otherwise(_col(quantity))


def job_unit_label(unit: str | Column) -> Column:
    """``Kwh`` where the unit is exactly ``Mwh``, else the label unchanged."""
    return F.when(_col(unit) == JOB_MWH_LABEL, F.lit(JOB_KWH_LABEL)).otherwise(_col(unit))


def normal_unit(unit: str | Column) -> Column:
    """The unit label trimmed of surrounding white space and lower-cased."""
    return F.lower(F.trim(_col(unit), F.lit(_WHITE_SPACE)))


def canonical_factor(unit: str | Column) -> Column:
    """Factor from the label's unit to kWh, NULL for an unknown or NULL label."""
    n = normal_unit(unit)
    expr = None
    for label, factor in CANONICAL_FACTORS.items():
        expr = (F.when(n == label, F.lit(factor)) if expr is None
                else expr.when(n == label, F.lit(factor)))
    return expr


def is_recognised_unit(unit: str | Column) -> Column:
    """True when the canonical rule recognises the label (NULL label: False)."""
    return F.coalesce(normal_unit(unit).isin(*CANONICAL_FACTORS), F.lit(False))


def canonical_kwh(quantity: str | Column, unit: str | Column) -> Column:
    """Quantity in kWh under the canonical rule; NULL when unit or quantity is."""
    return _col(quantity) * canonical_factor(unit)


def canonical_label(unit: str | Column) -> Column:
    """``kWh`` for a recognised label, NULL otherwise."""
    return F.when(is_recognised_unit(unit), F.lit(CANONICAL_LABEL))
