"""Column expressions for the parallel arrays in nested cycler files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    get,
    greatest,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
)


def length(column: str) -> Column:
    """Return the array length, treating a null array as empty."""
    return expr(f"coalesce(array_size(`{column}`), 0)")


def sorted_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array without nulls, or null if the array is empty."""
    count = size(sorted_values)
    lower = get(sorted_values, shiftright(count - 1, 1))
    upper = get(sorted_values, shiftright(count, 1))
    return (lower + upper) / 2


def head(values: Column, count: int) -> Column:
    """Return the first `count` elements, or all if there are fewer."""
    return F.slice(values, 1, count)


def tail(values: Column, count: Column | int) -> Column:
    """Return the last `count` elements, or all if there are fewer."""
    return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)


def collect_ordered(order_by: Column | str, *fields: Column | str) -> Column:
    """Collect a group of bounded size into an array of structs, sorted ascending by `order_by`."""
    return sort_array(collect_list(struct(order_by, *fields)))
