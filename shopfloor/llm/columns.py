"""Names for working columns beside those of a caller."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(frame: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores added as it takes to clash with no column of ``frame``."""
    taken, found = {c.lower() for c in frame.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found
