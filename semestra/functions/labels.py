"""Report display labels for the portal's codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Labels for leveled (bachelor, master) and name_osno (state budget, paid); "other" is the fallback.
EDUCATION_LEVELS = {"1": "бакалавриат", "2": "магистратура"}
FUNDING = {"1": "бюджет", "2": "контракт"}
OTHER = "иное"
BUDGET_CODE, PAID_CODE = FUNDING

# Activity categories (low, medium, high) and the upper percent rank bounds for low and medium.
LOW = "низкая"
MEDIUM = "средняя"
HIGH = "высокая"
CATEGORY_PERCENTILES = (0.25, 0.75)

# The grading scale, from fail to excellent.
GRADES = (2, 3, 4, 5)
FAIL, EXCELLENT = GRADES[0], GRADES[-1]


def decode(
    code: Column, labels: Mapping[str, str], otherwise: Column | str = OTHER
) -> Column:
    """Map a code to its label by exact match; unknown and null codes map to ``otherwise``."""
    cases = [when(code == value, label) for value, label in labels.items()]
    return coalesce(*cases, lit(otherwise))


def activity_category(
    activity: Column, low_limit: int | None, medium_limit: int | None
) -> Column:
    """Classify activity as low, medium or high. Each limit is an inclusive upper bound."""
    return (
        when(activity <= low_limit, LOW)
        .when(activity <= medium_limit, MEDIUM)
        .otherwise(HIGH)
    )
