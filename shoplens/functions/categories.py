"""Relabelling of raw item category names into coarse labels by id ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coarse category labels by inclusive id range, spelled exactly as the fixed
# category table carries them.  Ids outside every range keep their raw name.
CATEGORY_LABELS = [
    (0, 0, "PC Headsets / Headphones"),
    (1, 7, "Access"),
    (8, 8, "Tickets (figure)"),
    (9, 9, "Delivery of goods"),
    (10, 17, "Consoles"),
    (18, 24, "Consoles Games"),
    (25, 25, "Accessories for games"),
    (26, 27, "phone games"),
    (28, 31, "CD games"),
    (32, 36, "Card"),
    (37, 42, "Movie"),
    (43, 54, "Books"),
    (55, 60, "Music"),
    (61, 72, "Gifts"),
    (73, 78, "Soft"),
    (79, 80, "Office"),
    (81, 82, "Clean"),
    (83, 83, "Elements of a food"),
]


def relabel_category(category_id: Column | str, raw_name: Column | str) -> Column:
    """Coarse label of ``category_id``; other ids, null included, keep ``raw_name``."""
    category_id = F.col(category_id) if isinstance(category_id, str) else category_id
    raw_name = F.col(raw_name) if isinstance(raw_name, str) else raw_name
    label = None
    for lo, hi, name in CATEGORY_LABELS:
        cond = category_id.between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label.otherwise(raw_name)


def relabel_sql(id_col: str, name_col: str) -> str:
    """The same relabelling as a SQL CASE expression, for the checking queries."""
    arms = " ".join(
        f"WHEN {id_col} BETWEEN {lo} AND {hi} THEN '{name}'" for lo, hi, name in CATEGORY_LABELS
    )
    return f"CASE {arms} ELSE {name_col} END"
