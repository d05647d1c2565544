"""Resolve, quote and sanitize column names."""

import re
from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sanitize_column_names(
    raw_names: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map raw names, such as headers, to unique lowercase names that need no quoting."""
    name_mapping, used_names = {}, set(taken)
    for raw_name in raw_names:
        base_name = re.sub(r"[^a-z0-9]+", "_", raw_name.lower()).strip("_") or "unnamed"
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        name_mapping[raw_name] = next(
            name for name in candidates if name not in used_names
        )
        used_names.add(name_mapping[raw_name])
    return name_mapping
