"""Render the daily brief as an email and queue it in an outbox for a mail service to send."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    ceil,
    col,
    concat_ws,
    lit,
    size,
    transform,
    when,
)

from blotter.functions.calendar import format_long_date, timestamp_ntz_literal
from blotter.functions.labels import category_label, jurisdiction_label
from blotter.functions.text import (
    format_template,
    format_thousands,
    html_escaped,
    default_if_empty,
)
from blotter.reports.brief import Brief
from blotter.reports.prose import signal_sentence, with_paragraphs
from blotter.storage.files import Folder
from blotter.storage.table import Table

log = logging.getLogger(__name__)

MAX_LISTED_SIGNALS = 4

# The mail service fills in the unsubscribe URL per recipient, and the site URL unless `site_url` is provided.
UNSUBSCRIBE_PLACEHOLDER = "{{ unsubscribe_url }}"
SITE_PLACEHOLDER = "{{ site_url }}"

SUBJECT_TEMPLATE = "The day's record: {total} incidents on {date}"

# Email clients strip stylesheets and scripts, so all styles are inline.
BODY_TEMPLATE = """<div style="max-width:40em;margin:auto;font-family:sans-serif;line-height:1.5">
<h1>{total} incidents on {date}</h1>
{paragraphs}
<h2>By category</h2>
<table width="100%">{categories}</table>
{signals}
<h2>Most serious incidents</h2>
<ol>{incidents}</ol>
<p><a href="{site_url}">See the map and the trends</a></p>
<p><small>Agencies may still revise these reports. Places are given to the block.
<a href="{unsubscribe_url}">Unsubscribe</a></small></p>
</div>"""
CATEGORY_ROW_TEMPLATE = (
    '<tr><td>{label}</td><td align="right">{count}</td>'
    '<td width="50%"><div style="height:0.6em;background:steelblue;width:{percent}%"></div></td></tr>'
)
SIGNAL_SECTION_TEMPLATE = "<h2>Signals</h2>\n<ul>{items}</ul>"
INCIDENT_ITEM_TEMPLATE = "<li><b>{title}</b><br>{place}, {jurisdiction}<br><small>Agency label: {label}</small></li>"


def compose_email(digest: DataFrame, site_url: str = SITE_PLACEHOLDER) -> DataFrame:
    """Render `subject` and `body_html` for a `Brief.digest` row. All agency-supplied text is HTML-escaped."""
    return with_paragraphs(digest).select(
        "latest_day", "total", *_render_message(site_url)
    )


class Outbox:
    """Stores rendered emails in a folder, at most one per data date. Does not send them."""

    def __init__(self, folder: Folder, site_url: str = SITE_PLACEHOLDER) -> None:
        self._site_url = site_url
        self._messages = Table(
            folder,
            "latest_day date, queued_at timestamp_ntz, total bigint, subject string, body_html string",
        )

    def queue(self, facts: DataFrame, as_of: datetime) -> bool:
        """Queue the brief for the latest data date. Returns False (not an error) if there is no new date."""
        brief = Brief.of(facts, as_of)
        queued_days = self._messages.notes().get("days", [])
        if brief.day is None or brief.day.isoformat() in queued_days:
            log.info("no new data day to write about")
            return False
        message = compose_email(brief.digest(), self._site_url).withColumn(
            "queued_at", timestamp_ntz_literal(as_of)
        )
        self._messages.upsert(
            message, notes={"days": [*queued_days, brief.day.isoformat()]}
        )
        return True

    def read(self) -> DataFrame:
        """Return all queued messages."""
        return self._messages.read()


@cache
def _render_message(site_url: str) -> tuple[Column, Column]:
    headline_fields = {
        "total": format_thousands(col("total")),
        "date": format_long_date(col("latest_day")),
    }
    signal_items = _join_lines(
        transform(F.slice("signals", 1, MAX_LISTED_SIGNALS), _render_signal_item)
    )
    body = format_template(
        BODY_TEMPLATE,
        **headline_fields,
        paragraphs=_join_lines(transform("paragraphs", _render_paragraph)),
        categories=_join_lines(transform("by_category", _render_category_row)),
        signals=when(
            size("signals") > 0,
            format_template(SIGNAL_SECTION_TEMPLATE, items=signal_items),
        ).otherwise(""),
        incidents=_join_lines(transform("notable", _render_incident_item)),
        site_url=html_escaped(lit(site_url)),
        unsubscribe_url=lit(UNSUBSCRIBE_PLACEHOLDER),
    )
    return format_template(SUBJECT_TEMPLATE, **headline_fields).alias(
        "subject"
    ), body.alias("body_html")


def _render_paragraph(entry: Column) -> Column:
    return format_template("<p>{text}</p>", text=html_escaped(entry["paragraph"]))


def _render_category_row(entry: Column) -> Column:
    count = entry["incident_count"]
    max_count = array_max("by_category.incident_count")
    label = html_escaped(category_label(entry["code"]))
    return format_template(
        CATEGORY_ROW_TEMPLATE,
        label=label,
        count=format_thousands(count),
        percent=ceil(100 * count / max_count),
    )


def _render_signal_item(signal: Column) -> Column:
    return format_template(
        "<li>{sentence}</li>", sentence=html_escaped(signal_sentence(signal))
    )


def _render_incident_item(incident: Column) -> Column:
    address = default_if_empty(incident["block_address"], "Location withheld")
    area = incident["area_name"]
    return format_template(
        INCIDENT_ITEM_TEMPLATE,
        title=html_escaped(incident["title"]),
        place=html_escaped(concat_ws(", ", address, when(area != "", area))),
        jurisdiction=html_escaped(jurisdiction_label(incident["jurisdiction"])),
        label=html_escaped(default_if_empty(incident["offense_raw"], "n/a")),
    )


def _join_lines(lines: Column) -> Column:
    return array_join(lines, "\n")
