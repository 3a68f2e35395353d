"""Column expressions for locating cells in a sheet row.

The expressions read the ``cells`` and ``first_col`` columns. ``first_col`` is the 1-based position
of the lab ID, which is followed by the sample ID and then the results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lab ID and the sample ID.
N_ID_CELLS = 2


def lab_id_cell() -> Column:
    """Return the lab ID cell, or null if the row has no such cell."""
    return F.expr("CASE WHEN first_col >= 1 THEN get(cells, first_col - 1) END")


def sample_id_cell() -> Column:
    """Return the sample ID cell, or null if the row has no such cell."""
    return F.expr("CASE WHEN first_col >= 1 THEN get(cells, first_col) END")


def result_cells(max_cells: Column | None = None) -> Column:
    """Return the cells after the two IDs, or null if the row has no lab ID cell."""
    length = F.size("cells") if max_cells is None else max_cells
    results = F.slice("cells", F.expr(f"first_col + {N_ID_CELLS}"), length)
    return F.when(F.expr("first_col >= 1 AND first_col <= size(cells)"), results)


def last_non_null_position() -> Column:
    """Return the last non-null cell's position, or 0. Only rows ending in null are scanned."""
    return F.expr("""
        CASE WHEN get(cells, size(cells) - 1) IS NOT NULL THEN size(cells)
        ELSE coalesce(array_max(transform(cells, (cell, i) -> if(cell IS NULL, 0, i + 1))), 0) END
        """)
