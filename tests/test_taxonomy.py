"""Tests for offense classification: rule precedence and vocabulary differences between agencies."""

import pytest
from pyspark.sql.functions import lit

from blotter.operators.frames import local_frame
from blotter.schema import OFFENSE_MAP_COLUMNS, STORED_FACT_COLUMNS, to_ddl
from blotter.taxonomy.classify import classify_by_keywords, with_method, with_titles
from blotter.taxonomy.offense_map import built_in_offenses, classify_by_lookup, seeded
from blotter.taxonomy.review import filter_changed_incidents, reclassify
from blotter.taxonomy.rules import TAXONOMIES
from tests.builders import evaluate, facts, collect_sorted

CLASSES = {
    "moco": {
        "Negligent Manslaughter": ("homicide", 10),
        "Robbery - Carjacking": ("vehicle", 7),
        "Burglary From Motor Vehicle": ("property", 5),
        "Theft From Motor Vehicle": ("vehicle", 3),
        "Wire Fraud": ("property", 1),
        "Essex Road Littering": ("sexual", 9),
        None: ("other", 1),
    },
    "pgc": {
        "AUTO, STOLEN": ("vehicle", 4),
        "ASSAULT, SHOOTING": ("violent", 8),
        "B & E, SHED": ("property", 5),
        "MANSLAUGHTER": ("other", 1),
    },
    "fairfax": {
        "ASSAULT - NOT AGGRAVATED": ("violent", 8),
        "SIMPLE ASSAULT": ("violent", 5),
        "WIRE FRAUD": ("property", 3),
        "STOLEN GOODS": ("property", 4),
        "PORNOGRAPHY": ("disorder", 1),
    },
}

# Expected category and severity for each keyword used as a standalone label, in (moco, pgc, fairfax) order.
KEYWORD_CLASSES = {
    "HOMICIDE|MURDER": ("homicide 10", "homicide 10", "homicide 10"),
    "MANSLAUGHTER": ("homicide 10", "other 1", "homicide 10"),
    "RAPE|SEX": ("sexual 9", "sexual 9", "sexual 9"),
    "SODOMY|FONDLING": ("sexual 9", "other 1", "sexual 9"),
    "AGGRAVATED ASSAULT": ("violent 8", "violent 5", "violent 8"),
    "AGGRAVATED": ("other 1", "other 1", "violent 8"),
    "SHOOTING": ("other 1", "violent 8", "other 1"),
    "ROBBERY": ("violent 7", "violent 7", "violent 7"),
    "CARJACK": ("vehicle 7", "vehicle 7", "vehicle 7"),
    "ARSON": ("property 6", "property 6", "property 6"),
    "ASSAULT": ("violent 5", "violent 5", "violent 5"),
    "KIDNAP": ("violent 5", "other 1", "violent 5"),
    "INTIMIDATION": ("violent 1", "other 1", "violent 1"),
    "WEAPON": ("violent 4", "violent 4", "violent 4"),
    "BURGLARY": ("property 5", "property 5", "property 5"),
    "BREAKING": ("other 1", "property 5", "property 5"),
    "B & E": ("other 1", "property 5", "other 1"),
    "MOTOR VEHICLE THEFT": ("vehicle 4", "property 3", "vehicle 4"),
    "FROM MOTOR VEHICLE": ("vehicle 3", "other 1", "vehicle 1"),
    "THEFT FROM AUTO": ("property 3", "vehicle 3", "property 3"),
    "AUTO, STOLEN|STOLEN VEHICLE": ("property 1", "vehicle 4", "property 4"),
    "STOLEN": ("property 1", "other 1", "property 4"),
    "THEFT|LARCENY": ("property 3", "property 3", "property 3"),
    "SHOPLIFT": ("property 1", "other 1", "other 1"),
    "FRAUD|VANDALISM": ("property 1", "property 1", "property 3"),
    "VANDAL": ("other 1", "property 1", "property 3"),
    "DESTRUCTION": ("property 1", "other 1", "property 3"),
    "COUNTERFEIT|EMBEZZLE|EXTORT": ("other 1", "other 1", "property 1"),
    "DRUG|NARCOTIC|DUI": ("disorder 2", "disorder 2", "disorder 2"),
    "NARCOT": ("other 1", "disorder 2", "disorder 2"),
    "LIQUOR": ("disorder 2", "other 1", "disorder 2"),
    "ALCOHOL": ("other 1", "disorder 1", "other 1"),
    "DISORDERLY": ("disorder 2", "disorder 1", "disorder 2"),
    "DISORDER": ("other 1", "disorder 1", "disorder 2"),
    "PROSTITUTION|GAMBLING": ("disorder 1", "other 1", "disorder 2"),
    "PORNOGRAPHY": ("other 1", "other 1", "disorder 1"),
}


def make_labels_df(spark, labels):
    return local_frame(spark, "offense_raw string", [[label] for label in labels])


def collect_classifications(classified_df):
    return {
        row.offense_raw: (row.offense_category, row.severity_weight)
        for row in classified_df.collect()
    }


@pytest.mark.parametrize("source", CLASSES)
def test_first_matching_rule_takes_precedence(spark, source):
    assert (
        collect_classifications(
            classify_by_keywords(
                make_labels_df(spark, CLASSES[source]), TAXONOMIES[source]
            )
        )
        == CLASSES[source]
    )


@pytest.mark.parametrize(
    ("column", "source"), [(0, "moco"), (1, "pgc"), (2, "fairfax"), (2, "pwc")]
)
def test_classifies_each_keyword_in_isolation(spark, column, source):
    expected = {
        label: row[column]
        for labels, row in KEYWORD_CLASSES.items()
        for label in labels.split("|")
    }
    actual = collect_classifications(
        classify_by_keywords(make_labels_df(spark, expected), TAXONOMIES[source])
    )
    assert {
        label: f"{category} {severity}"
        for label, (category, severity) in actual.items()
    } == expected


def test_seeding_upserts_built_in_codes_and_preserves_custom_codes(spark):
    stored_rows = [
        ("dc", "ROBBERY", "other", 2),
        ("dc", "PIRACY", "violent", 6),
        ("moco", "robbery", "violent", 7),
    ]
    offense_map_df = seeded(
        seeded(local_frame(spark, to_ddl(OFFENSE_MAP_COLUMNS), stored_rows))
    )
    expected = {
        "ROBBERY": ("violent", 7),
        "PIRACY": ("violent", 6),
        "robbery": ("other", 1),
        None: ("other", 1),
    }
    assert (
        collect_classifications(
            classify_by_lookup(make_labels_df(spark, expected), offense_map_df, "dc")
        )
        == expected
    )
    assert offense_map_df.count() == 11


def test_maps_offense_labels_to_titles(spark):
    expected = {
        "theft f/auto": "Theft from a parked vehicle",
        "ASSAULT W/DANGEROUS WEAPON": "Assault with a weapon",
        "WEAPON FOUND": "Weapons offense",
        "LOST PARROT": "Lost parrot",
        "": "Unknown offense",
        None: "Unknown offense",
    }
    assert dict(with_titles(make_labels_df(spark, expected)).collect()) == expected


def test_title_includes_method_unless_generic_or_missing(spark):
    expected = {
        "GUN": "Robbery (gun)",
        "Others": "Robbery",
        "": "Robbery",
        None: "Robbery",
    }
    assert (
        evaluate(
            spark,
            lambda method: with_method(lit("Robbery"), method),
            "string",
            expected,
        )
        == expected
    )


def test_reclassification_is_idempotent(spark, as_if_large):
    stored_df = facts(
        spark,
        {"offense_raw": "ROBBERY"},
        {"jurisdiction": "moco", "offense_raw": None},
        {"jurisdiction": "elsewhere", "offense_raw": "MURDER"},
        {},
    )
    corrected_df = reclassify(stored_df, built_in_offenses(spark))
    changed_rows = collect_sorted(
        filter_changed_incidents(corrected_df),
        "incident_key",
        "new_category",
        "new_severity",
    )
    assert changed_rows == [("k0000", "violent", 7), ("k0001", "other", 1)]
    assert filter_changed_incidents(
        reclassify(corrected_df.select(*STORED_FACT_COLUMNS), built_in_offenses(spark))
    ).isEmpty()
