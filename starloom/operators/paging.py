"""Key-ordered pagination that avoids a single-task bottleneck at any offset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, count_if, lit, rand

from starloom.operators.ordered import SortKeys, number_rows

_KEY_SAMPLE_SIZE = 4096
# Four standard deviations of a bound's estimated index in the sample.
_SAMPLE_MARGIN = 128


def paginate(rows: DataFrame, order_by: SortKeys, page_size: int) -> DataFrame:
    """Add 1-based ``row_num`` and ``page_num`` columns."""
    if page_size < 1:
        raise ValueError(f"page size must be positive, not {page_size}")
    page_num = call_function("div", col("row_num") - 1, lit(page_size)) + 1
    return number_rows(rows, order_by).withColumn("page_num", page_num)


def page(rows: DataFrame, order_by: SortKeys, offset: int, size: int) -> DataFrame:
    """Return ``size`` rows after skipping ``offset`` rows, with their global ``row_num``.

    If the first sort key is a column name, only the key range around the page is sorted.
    """
    if offset < 0 or size < 0:
        raise ValueError("offset and size cannot be negative")
    num_skipped = 0
    if isinstance(order_by[0], str):
        range_filter, num_skipped = _find_key_bounds(
            rows, order_by[0], offset, offset + size
        )
        rows = rows.where(range_filter)
    numbered = number_rows(rows, order_by).withColumn(
        "row_num", col("row_num") + num_skipped
    )
    return numbered.where(col("row_num").between(offset + 1, offset + size))


def _find_key_bounds(
    rows: DataFrame, name: str, first: int, last: int
) -> tuple[Column, int]:
    """Return a key range filter covering the given row positions, and the row count below it.

    Bounds are estimated from a random sample and applied only if an exact count confirms them.
    """
    key, row_count = col(name), rows.count()
    sample = (
        rows.select(key).orderBy(rand(0)).limit(_KEY_SAMPLE_SIZE).orderBy(key).collect()
    )

    def estimate_bound(position: int, margin: int):
        index = position * len(sample) // max(row_count, 1) + margin
        return sample[index][0] if 0 <= index < len(sample) else None

    low = estimate_bound(first, -_SAMPLE_MARGIN)
    high = estimate_bound(last, _SAMPLE_MARGIN)
    counts = count_if(key.isNull() | (key < low)), count_if(key > high)
    num_below, num_above = rows.agg(*counts).first()
    range_filter, num_skipped = lit(True), 0
    if low is not None and num_below <= first:
        range_filter, num_skipped = key >= low, num_below
    if high is not None and row_count - num_above >= last:
        range_filter &= key.isNull() | (key <= high)
    return range_filter, num_skipped
