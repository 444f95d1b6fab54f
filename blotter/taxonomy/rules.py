"""Keyword rules that map an agency's offense label to a category, a severity and a plain-language title.

A rule matches when the upper-cased label contains one of its keywords as a substring. The first matching rule in
a list takes precedence, so rule order matters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

Rules = Sequence[tuple[str | int, Sequence[str]]]

DEFAULT_CATEGORY = "other"
DEFAULT_SEVERITY = 1


@dataclass(frozen=True, eq=False)
class Taxonomy:
    """The category and severity rules for one vocabulary of offense labels."""

    categories: Rules
    severities: Rules


# Keyword rules for Montgomery County.
MOCO_TAXONOMY = Taxonomy(
    categories=[
        ("homicide", ["HOMICIDE", "MURDER", "MANSLAUGHTER"]),
        ("sexual", ["RAPE", "SEX", "SODOMY", "FONDLING"]),
        ("vehicle", ["CARJACK"]),
        ("violent", ["ROBBERY", "ASSAULT", "INTIMIDATION", "KIDNAP", "WEAPON"]),
        ("property", ["ARSON", "BURGLARY"]),
        ("vehicle", ["MOTOR VEHICLE THEFT", "FROM MOTOR VEHICLE"]),
        (
            "property",
            [
                "THEFT",
                "LARCENY",
                "SHOPLIFT",
                "STOLEN",
                "FRAUD",
                "VANDALISM",
                "DESTRUCTION",
            ],
        ),
        (
            "disorder",
            [
                "DRUG",
                "NARCOTIC",
                "DUI",
                "LIQUOR",
                "DISORDERLY",
                "PROSTITUTION",
                "GAMBLING",
            ],
        ),
    ],
    severities=[
        (10, ["HOMICIDE", "MURDER", "MANSLAUGHTER"]),
        (9, ["RAPE", "SEX", "SODOMY", "FONDLING"]),
        (8, ["AGGRAVATED ASSAULT"]),
        (7, ["ROBBERY", "CARJACK"]),
        (6, ["ARSON"]),
        (5, ["ASSAULT", "KIDNAP", "BURGLARY"]),
        (4, ["MOTOR VEHICLE THEFT", "WEAPON"]),
        (3, ["THEFT", "LARCENY", "FROM MOTOR VEHICLE"]),
        (2, ["DRUG", "NARCOTIC", "DUI", "LIQUOR", "DISORDERLY"]),
    ],
)

# Keyword rules for Prince George's County.
PGC_TAXONOMY = Taxonomy(
    categories=[
        ("homicide", ["HOMICIDE", "MURDER"]),
        ("sexual", ["SEX", "RAPE"]),
        ("vehicle", ["THEFT FROM AUTO", "AUTO, STOLEN", "STOLEN VEHICLE", "CARJACK"]),
        ("violent", ["ASSAULT", "ROBBERY", "WEAPON", "SHOOTING"]),
        (
            "property",
            [
                "B & E",
                "BREAKING",
                "BURGLARY",
                "THEFT",
                "LARCENY",
                "VANDAL",
                "FRAUD",
                "ARSON",
            ],
        ),
        ("disorder", ["DRUG", "NARCOT", "ALCOHOL", "DUI", "DISORDER"]),
    ],
    severities=[
        (10, ["HOMICIDE", "MURDER"]),
        (9, ["SEX", "RAPE"]),
        (8, ["SHOOTING"]),
        (7, ["ROBBERY", "CARJACK"]),
        (6, ["ARSON"]),
        (5, ["ASSAULT", "B & E", "BURGLARY", "BREAKING"]),
        (4, ["AUTO, STOLEN", "STOLEN VEHICLE", "WEAPON"]),
        (3, ["THEFT", "LARCENY"]),
        (2, ["DRUG", "NARCOT", "DUI"]),
    ],
)

# Keyword rules shared by Fairfax County and Prince William County.
VIRGINIA_TAXONOMY = Taxonomy(
    categories=[
        ("homicide", ["HOMICIDE", "MURDER", "MANSLAUGHTER"]),
        ("sexual", ["RAPE", "SEX", "SODOMY", "FONDLING"]),
        ("vehicle", ["CARJACK", "MOTOR VEHICLE THEFT", "FROM MOTOR VEHICLE"]),
        (
            "violent",
            ["AGGRAVATED", "ROBBERY", "ASSAULT", "KIDNAP", "INTIMIDATION", "WEAPON"],
        ),
        (
            "property",
            [
                "ARSON",
                "BURGLARY",
                "BREAKING",
                "THEFT",
                "LARCENY",
                "STOLEN",
                "FRAUD",
                "VANDAL",
                "DESTRUCTION",
                "COUNTERFEIT",
                "EMBEZZLE",
                "EXTORT",
            ],
        ),
        (
            "disorder",
            [
                "DRUG",
                "NARCOT",
                "DUI",
                "LIQUOR",
                "DISORDER",
                "PROSTITUTION",
                "GAMBLING",
                "PORNOGRAPHY",
            ],
        ),
    ],
    severities=[
        (10, ["HOMICIDE", "MURDER", "MANSLAUGHTER"]),
        (9, ["RAPE", "SEX", "SODOMY", "FONDLING"]),
        (8, ["AGGRAVATED"]),
        (7, ["ROBBERY", "CARJACK"]),
        (6, ["ARSON"]),
        (5, ["ASSAULT", "KIDNAP", "BURGLARY", "BREAKING"]),
        (4, ["MOTOR VEHICLE THEFT", "STOLEN", "WEAPON"]),
        (3, ["THEFT", "LARCENY", "FRAUD", "VANDAL", "DESTRUCTION"]),
        (
            2,
            ["DRUG", "NARCOT", "DUI", "LIQUOR", "DISORDER", "PROSTITUTION", "GAMBLING"],
        ),
    ],
)

# DC is omitted: its labels are a fixed set of codes, classified through the offense map.
TAXONOMIES = {
    "moco": MOCO_TAXONOMY,
    "pgc": PGC_TAXONOMY,
    "fairfax": VIRGINIA_TAXONOMY,
    "pwc": VIRGINIA_TAXONOMY,
}

# Keyword rules for plain-language titles, shared by all agencies.
TITLE_RULES: Rules = [
    ("Homicide", ["HOMICIDE", "MURDER", "MANSLAUGHTER"]),
    (
        "Sexual assault or abuse",
        ["SEX ABUSE", "RAPE", "SEX OFFENSE", "SODOMY", "FONDLING", "PEEPING"],
    ),
    ("Carjacking", ["CARJACK"]),
    (
        "Theft from a parked vehicle",
        ["THEFT F/AUTO", "THEFT FROM AUTO", "FROM MOTOR VEHICLE"],
    ),
    ("Stolen vehicle", ["MOTOR VEHICLE THEFT", "AUTO, STOLEN", "STOLEN VEHICLE"]),
    (
        "Assault with a weapon",
        ["ASSAULT W/DANGEROUS WEAPON", "AGGRAVATED ASSAULT", "ASSAULT, WEAPON"],
    ),
    ("Assault or threats", ["ASSAULT", "INTIMIDATION"]),
    ("Robbery", ["ROBBERY"]),
    ("Kidnapping", ["KIDNAP"]),
    ("Burglary / break-in", ["BURGLARY", "B & E", "BREAKING"]),
    ("Shoplifting", ["SHOPLIFT"]),
    ("Stolen property", ["STOLEN PROP"]),
    ("Theft", ["THEFT", "LARCENY"]),
    ("Fraud", ["FRAUD", "SWINDLE", "FALSE PRETENSE", "FORGERY", "COUNTERFEIT"]),
    ("Vandalism / property damage", ["VANDAL", "DESTRUCTION"]),
    ("Arson", ["ARSON"]),
    ("Weapons offense", ["WEAPON"]),
    ("Drug offense", ["DRUG", "NARCOT"]),
    ("Driving under the influence", ["DUI", "DRIVING UNDER"]),
    ("Alcohol violation", ["LIQUOR", "ALCOHOL"]),
    ("Disorderly conduct", ["DISORDERLY"]),
    ("Prostitution", ["PROSTITUTION"]),
    ("Gambling offense", ["GAMBLING"]),
    ("Traffic accident", ["ACCIDENT"]),
]
