"""The OMP page's fixed core-count groups.

Groups overlap and leave gaps on purpose: 6-8 slots fall in both '5-8' and '6-15' and are
labelled by the first, and 29-31, 33-35 and more than 36 slots belong to no group.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# (label, lowest slots, highest slots), in display order; group_order is the 1-based position.
CORE_GROUPS = [("2-4", 2, 4), ("5-8", 5, 8), ("6-15", 6, 15), ("16", 16, 16), ("17-27", 17, 27),
               ("28", 28, 28), ("32", 32, 32), ("36", 36, 36)]
OTHER_GROUP = "other"
OTHER_ORDER = len(CORE_GROUPS) + 1


def core_group_label(slots: Column) -> Column:
    """The first group whose inclusive range holds `slots`, else 'other'."""
    expr = None
    for label, lo, hi in CORE_GROUPS:
        cond = slots.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_GROUP))


def core_group_order(slots: Column) -> Column:
    """1-based position of core_group_label(slots), OTHER_ORDER for 'other'."""
    expr = None
    for pos, (_, lo, hi) in enumerate(CORE_GROUPS, start=1):
        cond = slots.between(lo, hi)
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr.otherwise(F.lit(OTHER_ORDER)).cast("int")


def in_any_group(slots: Column) -> Column:
    """True when `slots` lies in at least one fixed group (the OMP page's default filter)."""
    cond = F.lit(False)
    for _, lo, hi in CORE_GROUPS:
        cond = cond | slots.between(lo, hi)
    return cond


def core_groups_of(slots: Column) -> Column:
    """The labels of all groups whose range holds `slots`."""
    groups = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
                       for label, lo, hi in CORE_GROUPS])
    return F.filter(groups, lambda g: slots.between(g["lo"], g["hi"]))["label"]


def group_sets() -> list[str]:
    """Every set of groups that some core count lies in, comma-joined; empty for counts in no group."""
    highest = max(hi for _, _, hi in CORE_GROUPS)
    return sorted({",".join(label for label, lo, hi in CORE_GROUPS if lo <= slots <= hi) for slots in range(highest + 2)})
