"""Render the daily brief as an SVG card for social media link previews."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    ceil,
    col,
    concat_ws,
    format_number,
    transform,
    when,
)

from blotter.functions.calendar import format_long_date
from blotter.functions.labels import category_label, jurisdiction_label
from blotter.functions.text import (
    counted,
    format_template,
    format_thousands,
    html_escaped,
)
from blotter.reports.brief import CARD_TOP_N, Brief
from blotter.storage.files import Folder

CARD_FILE = "share-card.svg"

# Open Graph previews expect a 1200x630 image.
CARD_TEMPLATE = """<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 1200 630" font-family="sans-serif" font-size="22">
<rect width="1200" height="630" fill="white"/>
<text x="60" y="120" font-size="72" font-weight="bold">{headline}</text>
<text x="60" y="180" font-size="30">{subtitle}</text>
<g transform="translate(60 270)">{jurisdictions}</g>
<g transform="translate(640 270)">{categories}</g>
</svg>"""
BAR_TEMPLATE = (
    '<g transform="translate(0 {top})"><text>{label}: {count}</text>'
    '<rect y="10" width="{length}" height="16" fill="steelblue"/></g>'
)
BAR_SPACING = 68
MAX_BAR_LENGTH = 500


def share_card(digest: DataFrame) -> DataFrame:
    """Render the `svg` for a `Brief.digest` row, showing the daily total and the top jurisdictions and categories."""
    total = col("total")
    baseline_text = format_template(
        "usually {average}", average=format_number("trailing_avg_same_weekday", 0)
    )
    card = format_template(
        CARD_TEMPLATE,
        headline=when(total == 0, "No incidents on record yet").otherwise(
            counted(total, "incident")
        ),
        subtitle=concat_ws(" · ", format_long_date(col("latest_day")), baseline_text),
        jurisdictions=_render_bars("jurisdiction", jurisdiction_label),
        categories=_render_bars("category", category_label),
    )
    return digest.select("latest_day", "total", card.alias("svg"))


def write_share_card(facts: DataFrame, as_of: datetime, site_folder: Folder) -> None:
    """Write the card for the latest data date to the site folder, using a fixed filename to keep links stable."""
    site_folder.write_text(
        CARD_FILE, share_card(Brief.of(facts, as_of).digest()).first().svg, replace=True
    )


def _render_bars(dimension: str, format_label: Callable[[Column], Column]) -> Column:
    top_entries = F.slice(f"by_{dimension}", 1, CARD_TOP_N[dimension])

    def render_bar(entry: Column, index: Column) -> Column:
        return format_template(
            BAR_TEMPLATE,
            top=index * BAR_SPACING,
            label=html_escaped(format_label(entry["code"])),
            count=format_thousands(entry["incident_count"]),
            length=ceil(
                MAX_BAR_LENGTH
                * entry["incident_count"]
                / array_max(top_entries["incident_count"])
            ),
        )

    return array_join(transform(top_entries, render_bar), "")
