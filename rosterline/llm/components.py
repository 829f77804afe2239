"""Which documents or vectors links join, directly or over others."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rosterline.operators import components

#: So few links are joined by one task.
FEW_LINKS = components.FEW_LINKS


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for both ends of all ``links``: see :func:`rosterline.operators.components.connected`."""
    return components.connected(links, FEW_LINKS)
