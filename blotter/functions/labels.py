"""Reference data for jurisdictions and offense categories: codes, display labels and populations."""

from __future__ import annotations

from pyspark.sql import Column

from blotter.functions.conditions import lookup
from blotter.functions.text import default_if_empty

# Jurisdiction labels, in display order.
JURISDICTIONS = {
    "dc": "Washington DC",
    "moco": "Montgomery County",
    "pgc": "Prince George's County",
    "fairfax": "Fairfax County",
    "pwc": "Prince William County",
}

# Source: U.S. Census Bureau Vintage 2023 population estimates.
POPULATIONS = {
    "dc": 678_972,
    "moco": 1_058_474,
    "pgc": 946_971,
    "fairfax": 1_147_532,
    "pwc": 482_204,
}

# Labels for the shared offense categories, in display order.
CATEGORIES = {
    "homicide": "Homicide / Fatal Violence",
    "violent": "Violent Crime",
    "sexual": "Sexual Offenses",
    "property": "Property Crime",
    "vehicle": "Vehicle-Related Crime",
    "disorder": "Drug / Alcohol / Disorder",
    "other": "Other / Unknown",
}

CATEGORY_DESCRIPTIONS = {
    "homicide": "Someone was killed, as in murder or manslaughter.",
    "violent": "Someone was hurt or threatened, as in assault, robbery or a weapons offense.",
    "sexual": "Rape, sexual abuse and related offenses.",
    "property": "Something was taken or damaged, as in theft, burglary, fraud or vandalism.",
    "vehicle": "A vehicle was stolen, taken by force or broken into.",
    "disorder": "Offenses against public order, including those involving drugs or alcohol.",
    "other": "Reports that fit no other category.",
}


def jurisdiction_label(code: Column) -> Column:
    """Return a jurisdiction's display label, falling back to the code if it is unknown."""
    return lookup(code, JURISDICTIONS, default_if_empty(code, "Unknown"))


def category_label(code: Column) -> Column:
    """Return a category's display label, falling back to the code if it is unknown."""
    return lookup(code, CATEGORIES, default_if_empty(code, "Unknown"))


def category_description(code: Column) -> Column:
    """Return a category's one-sentence description, or null for an unknown code."""
    return lookup(code, CATEGORY_DESCRIPTIONS)


def category_order(code: Column) -> Column:
    """Return a category's index in display order. Unknown codes tie for last."""
    return lookup(
        code,
        {category: index for index, category in enumerate(CATEGORIES)},
        len(CATEGORIES),
    )


def population(code: Column) -> Column:
    """Return a jurisdiction's population, or 0 for an unknown code."""
    return lookup(code, POPULATIONS, 0)
