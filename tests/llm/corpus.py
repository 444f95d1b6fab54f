"""Builders for small test corpora. All texts and languages are synthetic."""

import random
import re

from pyspark.sql.functions import create_map, lit

from tests.builders import table

COLUMNS = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}

SYLLABLES = {
    "aa": ["th", "er", "on", "an", "ing", "st", "ea", "wh"],
    "bb": ["sch", "ei", "ung", "ge", "ü", "ß", "ach", "er"],
    "cc": ["eau", "é", "ou", "ment", "oi", "ç", "le", "on"],
    "dd": ["да", "ни", "ст", "ко", "ви", "ем", "ло", "ра"],
}

# Null, empty and blank texts, text with no letters, unusual whitespace, and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 + 3",
    "a",
    "a\x0bb\x0cc d e\x1cf",
    "😀 𝒜 İ ß\x00",
    "\n\nx\n\nx\n",
]


def generate_text(seed, num_words, language="aa"):
    """Generate deterministic random text with frequent short words and occasional line breaks."""
    rng = random.Random(f"{language}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in words
    ).strip()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, *rows):
    """Build a documents DataFrame from texts or dicts. `doc_id` defaults to the zero-based row index."""
    records = (row if isinstance(row, dict) else {"text": row} for row in rows)
    return table(
        spark,
        COLUMNS,
        (
            {"doc_id": n, "lang": "aa", "source": "site"} | row
            for n, row in enumerate(records)
        ),
    )


def with_conflicting_columns(docs, *names):
    """Add columns that collide with an operator's output or temporary columns, and one whose name needs quoting."""
    conflicting = {
        name: create_map(lit("was"), lit(name))
        for name in (*names, "row", "row_key", "count", "a.b")
    }
    return docs.withColumns(conflicting)


def find_shuffles(df):
    """Return the shuffle (`Exchange`) lines of a DataFrame's physical plan."""
    return re.findall(
        r"\bExchange .*", df._jdf.queryExecution().executedPlan().toString()
    )
