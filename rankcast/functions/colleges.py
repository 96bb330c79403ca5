"""Column expressions that classify colleges by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each college type to the name phrase that identifies it. Non-matching names get OTHER_TYPE.
TYPE_PHRASES = {
    "NIT": "national institute of technology",
    "IIIT": "indian institute of information technology",
}
OTHER_TYPE = "GFTI"
COLLEGE_TYPES = (*TYPE_PHRASES, OTHER_TYPE)


def contains_phrase(col_name: str, phrase: str) -> Column:
    """Check whether column ``col_name`` contains ``phrase``, ignoring ASCII case."""
    escaped = phrase.replace(r"\E", r"\E\\E\Q")
    return F.col(col_name).rlike(rf"(?i)\Q{escaped}\E")


def get_college_types(col_name: str = "college_name") -> Column:
    """Return an array of all matching college types. A name containing both phrases has two."""
    matches = F.array_compact(
        F.array(
            *[
                F.when(contains_phrase(col_name, phrase), type_name)
                for type_name, phrase in TYPE_PHRASES.items()
            ]
        )
    )
    return F.when(F.size(matches) > 0, matches).otherwise(F.array(F.lit(OTHER_TYPE)))


def college_type(col_name: str = "college_name") -> Column:
    """Return the college's primary type: the first whose phrase appears in its name."""
    matches = [
        F.when(contains_phrase(col_name, phrase), type_name)
        for type_name, phrase in TYPE_PHRASES.items()
    ]
    return F.coalesce(*matches, F.lit(OTHER_TYPE))
