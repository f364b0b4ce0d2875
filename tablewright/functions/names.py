"""Person name parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.functions.text import split_field, title_case


def split_person_name(name: ColumnOrName, *, trim: bool = True) -> Column:
    """Parse ``Last,First`` or ``First Last`` into a struct of title-cased ``fname`` and ``lname``.

    Parts after the second are dropped, empty parts are kept and a missing part is null.
    With ``trim=False``, ``Last, First`` keeps the space before the first name.
    """
    has_comma = as_column(name).contains(",")

    def extract_part(index_by_comma: int, index_by_space: int) -> Column:
        text = F.when(has_comma, split_field(name, ",", index_by_comma)).otherwise(
            split_field(name, " ", index_by_space)
        )
        return title_case(F.trim(text) if trim else text)

    return F.struct(
        extract_part(1, 0).alias("fname"), extract_part(0, 1).alias("lname")
    )
