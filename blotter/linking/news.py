"""Link local news items to the incidents they report on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    date_sub,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sequence,
    size,
    split,
    struct,
    to_date,
    transform,
    when,
    xxhash64,
)

from blotter.functions.calendar import weekday_name
from blotter.functions.conditions import constant_map
from blotter.functions.text import case_key, words
from blotter.operators.best_match import find_best_matches
from blotter.operators.frames import computed_once, union_all
from blotter.operators.joins import join_group_attributes, broadcast_if_small
from blotter.operators.ranking import top_n_per_group
from blotter.storage.scratch import checkpoint, checkpoint_measured
from blotter.taxonomy.classify import with_titles

MAX_DELAY_DAYS = 4

# Points per matching detail for an item that mentions the incident's place. Scores are capped at 100.
# A conflicting block or hour subtracts its weight instead.
EVIDENCE_WEIGHTS = {
    "place": 30,
    "offense": 30,
    "block": 20,
    "hour": 20,
    "weekday": 10,
    "town": 10,
}
MIN_SCORE = 60

# Words that do not help identify an offense or a place.
STOP_WORDS = (
    "a",
    "at",
    "by",
    "from",
    "in",
    "of",
    "on",
    "or",
    "the",
    "to",
    "under",
    "with",
)
ADDRESS_WORDS = ("blk", "block", "district", "unit")
COMPASS_WORDS = (
    "n",
    "s",
    "e",
    "w",
    "ne",
    "nw",
    "se",
    "sw",
    "north",
    "south",
    "east",
    "west",
)

# An item that does not match the agency's offense terms must contain one of these police keywords.
POLICE_WORDS = (
    "police",
    "officers",
    "detectives",
    "deputies",
    "witnesses",
    "suspect",
    "arrested",
)

WEEKDAY_WORDS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Maps street type abbreviations and informal offense terms to their canonical forms.
WORD_SYNONYMS = {
    "av": "avenue",
    "ave": "avenue",
    "blvd": "boulevard",
    "cir": "circle",
    "ct": "court",
    "dr": "drive",
    "hwy": "highway",
    "ln": "lane",
    "pkwy": "parkway",
    "pl": "place",
    "rd": "road",
    "st": "street",
    "ter": "terrace",
    "attack": "assault",
    "auto": "vehicle",
    "car": "vehicle",
    "crash": "accident",
    "disturbance": "disorderly",
    "drunk": "dui",
    "fight": "assault",
    "fire": "arson",
    "graffiti": "vandalism",
    "gun": "weapons",
    "holdup": "robbery",
    "killing": "homicide",
    "mugging": "robbery",
    "scam": "fraud",
    "stabbing": "assault",
}

_CASE_NUMBER_PATTERN = (
    r"(?i)\bcase(?:\s+(?:no\.|number))?\s+(#?[a-z]{0,4}[\s-]?\d[\d\s-]*\d)"
)
_BLOCK_PATTERN = r"(?i)\b\d+(?=\s+block\b)"
_HOUR_PATTERN = r"(?i)\b(\d{1,2})(?::\d\d)?\s*([ap])\.?m\b"


def match_news(
    news: DataFrame,
    facts: DataFrame,
    min_score: float = MIN_SCORE,
    max_delay_days: int = MAX_DELAY_DAYS,
) -> DataFrame:
    """Return the best match per news item: `item_id`, `incident_key`, `score` (at most 100) and `look_alikes`.

    `news` has `item_id`, `published_at`, `headline` and `body`. An item that quotes a case number matches that case
    with score 100, regardless of publication delay. Other items can match an incident from the last `max_delay_days`
    if they mention the full street name (or the area, if there is no address) and either the offense or a police
    keyword. Items with no match reaching `min_score` are dropped.

    Incidents that agree on every scored detail would always tie, so they are scored as one group. The most severe
    incident is returned, and `look_alikes` is the group size.
    """
    text = regexp_replace(concat_ws(" . ", "headline", "body"), r"<[^<>]*>|\u00a0", " ")
    items = news.select("item_id", "published_at", text.alias("text"))
    candidates = _match_by_case_number(items, facts).unionByName(
        _match_by_details(items, facts, max_delay_days), True
    )
    match_order = [
        desc("is_quoted"),
        desc("points"),
        desc("occurred_on"),
        "incident_key",
    ]
    matches = top_n_per_group(
        candidates.filter(col("points") >= min_score), ["item_id"], match_order, 1
    )
    return matches.select(
        "item_id",
        "incident_key",
        least("points", lit(100.0)).alias("score"),
        "look_alikes",
    )


def _match_by_case_number(items: DataFrame, facts: DataFrame) -> DataFrame:
    case_refs = items.select(
        "item_id",
        explode(regexp_extract_all("text", lit(_CASE_NUMBER_PATTERN))).alias("quote"),
    )
    case_refs = checkpoint(
        case_refs.select("item_id", case_key(col("quote")).alias("case"))
    )
    cases = (
        facts.withColumn("case", case_key(col("case_number")))
        .join(
            broadcast_if_small(case_refs.select("case").distinct()), "case", "left_semi"
        )
        .groupBy("case")
        .agg(*_most_severe_aggregates())
    )
    matches = case_refs.join(cases, "case")
    return matches.selectExpr(
        "item_id", "incident_key", "look_alikes", "100D AS points", "true AS is_quoted"
    )


def _match_by_details(
    items: DataFrame, facts: DataFrame, max_delay_days: int
) -> DataFrame:
    """Return the best-scoring incident for each item, mentioned place and candidate date.

    A stated block or hour is penalized up front as a mismatch. A matching incident adds twice the weight, to cancel
    the penalty and award the points. An incident without a block only cancels the block penalty.
    """
    dated_facts = facts.filter("occurred_at IS NOT NULL")
    text_lookups = _build_text_lookups(dated_facts)
    details, metrics = checkpoint_measured(
        _extract_item_details(items, _build_search_terms(text_lookups)),
        places=F.sum(size("place")),
    )
    mentions_weekday = array_contains(
        "weekdays", lower(weekday_name(col("occurred_on")))
    )
    base_score = float(EVIDENCE_WEIGHTS["place"]) + when(
        mentions_weekday, EVIDENCE_WEIGHTS["weekday"]
    ).otherwise(0)
    for name in ("block", "hour"):
        base_score -= when(isnotnull(name), EVIDENCE_WEIGHTS[name]).otherwise(0)
    match_weights = {
        "offense": EVIDENCE_WEIGHTS["offense"],
        "no_block": EVIDENCE_WEIGHTS["block"],
        "block": 2 * EVIDENCE_WEIGHTS["block"],
        "hour": 2 * EVIDENCE_WEIGHTS["hour"],
        "town": EVIDENCE_WEIGHTS["town"],
    }
    join_keys = ["place", "occurred_on"]
    mentions = (
        details.withColumn("place", explode("place"))
        .withColumn("delay", explode(sequence(lit(0), lit(max_delay_days))))
        .withColumns(
            {
                "occurred_on": date_sub("day", "delay"),
                "no_block": when(isnotnull("block"), True),
            }
        )
        .select(
            "item_id",
            *join_keys,
            *match_weights,
            "is_strict",
            base_score.alias("points"),
        )
    )
    descriptions = _build_incident_descriptions(dated_facts, text_lookups).withColumn(
        "no_block", when(isnull("block"), True)
    )
    row_count = dated_facts.count() + (metrics["places"] or 0) * (
        abs(max_delay_days) + 1
    )
    matches = find_best_matches(
        mentions,
        descriptions,
        join_keys,
        match_weights,
        "offense",
        "incident_key",
        row_count,
    )
    return matches.selectExpr(
        "item_id",
        "incident_key",
        "look_alikes",
        "occurred_on",
        "points + earned AS points",
    )


def _build_text_lookups(facts: DataFrame) -> dict[str, DataFrame]:
    """Build a lookup table per free-text column, mapping its distinct values to normalized search terms."""

    def distinct_values(column: str) -> DataFrame:
        return facts.select(column).fillna("").distinct()

    def build_place_lookup(column: str, output_column: str) -> DataFrame:
        return distinct_values(column).withColumn(
            output_column, _place_name(_normalize_words(col(column)))
        )

    block = regexp_substr("block_address", lit(r"\b\d+\b"))
    offense = array_except(
        _normalize_words(concat_ws(" ", "title", "offense_raw")), lit(list(STOP_WORDS))
    )
    text_lookups = {
        "block_address": build_place_lookup("block_address", "street").withColumn(
            "block", block
        ),
        "area_name": build_place_lookup("area_name", "area"),
        "city": build_place_lookup("city", "town"),
        "offense_raw": with_titles(distinct_values("offense_raw")).select(
            "offense_raw", offense.alias("offense")
        ),
    }
    return {column: checkpoint(lookup) for column, lookup in text_lookups.items()}


def _build_search_terms(text_lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct search `term` with its `kind`: place, town or offense."""
    sources = [
        ("place", "block_address", col("street")),
        ("place", "area_name", col("area")),
        ("town", "city", col("town")),
        ("offense", "offense_raw", explode("offense")),
    ]
    terms = (
        text_lookups[column].select(lit(kind).alias("kind"), term.alias("term"))
        for kind, column, term in sources
    )
    return union_all(terms).dropna().distinct()


def _extract_item_details(items: DataFrame, terms: DataFrame) -> DataFrame:
    """Extract the details of each dated item, plus an array of matched search terms per kind.

    The join on a term's first word only yields candidate phrase lengths. Phrases of those lengths are then joined
    on the full term, so many terms sharing a prefix do not increase the join fan-out.
    """
    terms = broadcast_if_small(terms)
    term_words = split("term", " ")
    term_lengths = terms.select(
        term_words[0].alias("word"), size(term_words).alias("length")
    ).distinct()
    detail_columns = {
        "day": to_date("published_at"),
        "block": regexp_substr("text", lit(_BLOCK_PATTERN)),
        "hour": lower(
            regexp_replace(
                regexp_substr("text", lit(_HOUR_PATTERN)), _HOUR_PATTERN, "$1$2m"
            )
        ),
        "weekdays": array_intersect("words", lit(list(WEEKDAY_WORDS))),
        "is_strict": ~arrays_overlap("words", lit(list(POLICE_WORDS))),
        # Prevents different texts with the same item_id from being grouped together.
        "wording": xxhash64("text"),
    }
    tokenized = computed_once(
        items.filter("published_at IS NOT NULL"),
        {"words": _normalize_words(col("text"))},
    )
    with_details = computed_once(
        tokenized, {"names": _place_name_words(col("words")), **detail_columns}
    ).drop("text")
    # Append non-place words last, so they do not split a place name but can still match offense terms.
    searchable = computed_once(
        with_details, {"searched": concat("names", array_except("words", "names"))}
    )
    phrase = array_join(F.slice("searched", col("start") + 1, "length"), " ")
    term_aggs = {
        kind: collect_set(when(col("kind") == kind, col("term")))
        for kind in ("place", "town", "offense")
    }
    return (
        searchable.select(
            "item_id",
            *detail_columns,
            "searched",
            posexplode("searched").alias("start", "word"),
        )
        .join(broadcast_if_small(term_lengths), "word")
        .filter(col("start") + col("length") <= size("searched"))
        .select("item_id", *detail_columns, phrase.alias("term"))
        .join(terms, "term")
        .groupBy("item_id", *detail_columns)
        .agg(*(agg_expr.alias(kind) for kind, agg_expr in term_aggs.items()))
        .filter("NOT is_strict OR size(offense) > 0")
    )


def _build_incident_descriptions(
    facts: DataFrame, text_lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Group dated incidents by the attributes used for matching, keeping the most severe incident per group."""
    incidents = facts.select(
        "incident_key", "severity_weight", "occurred_at", *text_lookups
    ).fillna("", list(text_lookups))
    for column, lookup in text_lookups.items():
        incidents = join_group_attributes(
            incidents, lookup, [column], spread_by=["incident_key"]
        ).drop(column)
    return (
        incidents.groupBy(
            to_date("occurred_at").alias("occurred_on"),
            coalesce("street", "area").alias("place"),
            expr(
                "concat((hour(occurred_at) + 11) % 12 + 1, if(hour(occurred_at) < 12, 'am', 'pm'))"
            ).alias("hour"),
            "block",
            "town",
            "offense",
        )
        .agg(*_most_severe_aggregates())
        .filter("place IS NOT NULL")
    )


def _most_severe_aggregates() -> list[Column]:
    most_severe_key = F.max(struct("severity_weight", "incident_key"))["incident_key"]
    return [most_severe_key.alias("incident_key"), count("*").alias("look_alikes")]


def _normalize_words(text: Column) -> Column:
    synonyms = constant_map(WORD_SYNONYMS)
    return transform(words(text), lambda word: coalesce(synonyms[word], word))


def _place_name_words(normalized_words: Column) -> Column:
    """Filter out numbers and generic words that do not identify a place."""
    generic_words = [*STOP_WORDS, *ADDRESS_WORDS, *COMPASS_WORDS]
    return F.filter(
        normalized_words, lambda word: ~word.isin(generic_words) & ~word.rlike(r"^\d+$")
    )


def _place_name(normalized_words: Column) -> Column:
    """Return the normalized place name, or null if no identifying words remain."""
    return nullif(array_join(_place_name_words(normalized_words), " "), lit(""))
