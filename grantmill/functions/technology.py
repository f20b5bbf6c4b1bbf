"""Technology areas of the Cooperative Patent Classification (CPC)."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_element_at

# Report labels for the nine CPC sections.
AREA_BY_SECTION = {
    "A": "Human Necessities",
    "B": "Performing Operations / Transporting",
    "C": "Chemistry / Metallurgy",
    "D": "Textiles / Paper",
    "E": "Fixed Constructions",
    "F": "Mechanical Engineering",
    "G": "Physics",
    "H": "Electricity",
    "Y": "Emerging Technologies",
}
OTHER_AREA = "Other"

SECTIONS = tuple(AREA_BY_SECTION)
AREAS = (*AREA_BY_SECTION.values(), OTHER_AREA)


def technology_area(section: Column | str) -> Column:
    """Map a CPC section to its label. Matching is exact, so lowercase letters map to ``Other``."""
    entries = ", ".join(
        f"'{letter}', '{area}'" for letter, area in AREA_BY_SECTION.items()
    )
    return coalesce(try_element_at(expr(f"map({entries})"), section), lit(OTHER_AREA))
