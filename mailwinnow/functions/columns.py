"""General helpers for columns and arrays."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """The column with exactly this name; CSV headers may hold dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(table: DataFrame, *names: str) -> None:
    """Raise an error that names each of the columns that the table lacks."""
    missing = [name for name in names if name not in table.columns]
    if missing:
        raise ValueError(
            f"missing column {', '.join(map(repr, missing))}; found {table.columns}"
        )


def null_to_empty(text: Column | str) -> Column:
    """The text, or the empty string for null."""
    return F.coalesce(text, F.lit(""))


def unpivot_columns(names: Sequence[str]) -> Column:
    """A generator of one row per named column, with its `column_name` and its `cell` as text."""
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            quoted_col(name).cast("string").alias("cell"),
        )
        for name in names
    ]
    return F.inline(F.array(*cells))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and hand it to `body`.

    An expression used inside an array lambda is otherwise evaluated again for every element,
    which takes quadratic time on long texts.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def count_array_items(items: Column, name: str) -> Column:
    """The distinct items of an array, in order, as structs of `name` and `n_occurrences`.

    Counting inside the row saves the shuffle that exploding and grouping by row would need.
    """

    def count_runs(ordered: Column) -> Column:
        def place_if_last(item: Column, place: Column) -> Column:
            return F.when(item == F.get(ordered, place + 1), -1).otherwise(place)

        def measure(ends: Column) -> Column:
            return F.transform(
                ends,
                lambda end, run: F.struct(
                    F.get(ordered, end).alias(name),
                    (end - F.coalesce(F.get(ends, run - 1), F.lit(-1)))
                    .cast("long")
                    .alias("n_occurrences"),
                ),
            )

        return bind_once(
            F.array_remove(F.transform(ordered, place_if_last), -1), measure
        )

    return bind_once(F.sort_array(items), count_runs)
