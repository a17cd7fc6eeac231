"""Generalisation functions that replace PII with coarse values in the gold layer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEARS_PER_GROUP = 10


def email_domain(email: Column | str) -> Column:
    """Extract the segment after the first '@' as is; return '' if there is no '@' and null for null input."""
    return F.split_part(email, F.lit("@"), F.lit(2))


def age_group(birthday: Column | str, reference_year: int) -> Column:
    """Bucket the age reached in `reference_year` into a range like '[30-40]'; null if `birthday` is null."""
    age = reference_year - F.year(birthday)
    lower_bound = age - F.pmod(age, _YEARS_PER_GROUP)
    return F.concat(
        F.lit("["), lower_bound, F.lit("-"), lower_bound + _YEARS_PER_GROUP, F.lit("]")
    )
