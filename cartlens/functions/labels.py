"""Display labels: Chinese behaviour names, chart value labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.schema import BEHAVIOR_LABELS

def _label_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(BEHAVIOR_LABELS.items())])


def behavior_label(code: Column) -> Column:
    """Chinese name of an exact behaviour code; any other code gives NULL."""
    return F.try_element_at(_label_map(), code)


def whole_number_label(value: Column) -> Column:
    """Value rounded to a whole number, exact halves to even, as plain digits."""
    return F.bround(value, 0).cast("long").cast("string")


def percent_label(count: Column, total: Column) -> Column:
    """100 * count / total rounded half-up to one decimal, e.g. '33.3%'."""
    n = count.cast("decimal(38,0)")
    d = total.cast("decimal(38,0)")
    tenths = F.call_function("div", n * 2000 + d, d * 2)
    return F.when(
        d > 0,
        F.concat(
            F.call_function("div", tenths, F.lit(10)).cast("string"),
            F.lit("."),
            F.pmod(tenths, F.lit(10)).cast("string"),
            F.lit("%"),
        ),
    )


def item_label(item_id: Column, category: Column) -> Column:
    """item（category） with full-width brackets U+FF08 and U+FF09."""
    return F.concat(item_id, F.lit("（"), category, F.lit("）"))
