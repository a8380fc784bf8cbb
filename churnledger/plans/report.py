"""Weekly operations report: six KPIs from a stored snapshot and a narrative, rendered as HTML."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from html import escape

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from churnledger.operators.kpis import compute_operations_kpis
from churnledger.operators.narratives import (
    FALLBACK_SUMMARY,
    NARRATIVE_SCHEMA,
    get_latest_narrative,
)
from churnledger.operators.narrator import TextModel, generate_narratives
from churnledger.plans.gate import require_open_gate
from churnledger.runtime import create_small_dataframe
from churnledger.schemas import RESPONSES, schema
from churnledger.sources import files
from churnledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Narrative source: stored responses (DataFrame or Parquet path), a text generation model, or None.
Narrator = DataFrame | str | TextModel | None

_STYLE = "body { font: 1rem/1.5 system-ui; margin: 3em } th, td { padding: .2em 1em .2em 0; text-align: left }"


def write_weekly_report(
    warehouse: Warehouse, as_of: date, output_path: str, narrator: Narrator = None
) -> DataFrame:
    """Create or overwrite the HTML report for exactly ``as_of`` and return its content as a single-row DataFrame.

    With stored responses, the latest one for that date is used. If ``narrator`` is None or fails for any
    reason, the report uses the fallback narrative. No report is written while the quality gate is closed.
    """
    require_open_gate(warehouse)
    spark = warehouse.spark
    if not warehouse.features.has_date(as_of):
        log.warning(
            "there is no snapshot for %s, so its report has no customers", as_of
        )
    kpis = compute_operations_kpis(
        warehouse.features.read_dates([as_of]), warehouse.customers.read()
    )
    kpi_row = kpis.first()
    kpi_schema = kpis.select(lit(as_of).alias("as_of_date"), "*").schema

    summary, watch_items = _resolve_narrative(
        create_small_dataframe(spark, [(as_of, *kpi_row)], kpi_schema), as_of, narrator
    )
    files.write_text(
        spark, output_path, render_page(as_of, kpi_row.asDict(), summary, watch_items)
    )
    log.info("wrote the report for %s to %s", as_of, output_path)
    return create_small_dataframe(
        spark,
        [(as_of, *kpi_row, summary, watch_items)],
        schema(kpi_schema, NARRATIVE_SCHEMA),
    )


def render_page(
    as_of: date, kpis: Mapping[str, object], summary: str, watch_items: Sequence[str]
) -> str:
    """Render the report as a standalone HTML page, escaping all values."""

    def render_tag(tag: str, value: object) -> str:
        return f"<{tag}>{escape(str(value))}</{tag}>"

    title = f"Operations report for {as_of}"
    rows = [
        render_tag("th", name) + render_tag("td", "n/a" if value is None else value)
        for name, value in kpis.items()
    ]
    lines = [
        '<!doctype html>\n<html lang="en">\n<meta charset="utf-8">',
        render_tag("title", title),
        render_tag("style", _STYLE),
        render_tag("h1", title),
        "<table>",
        *(f"<tr>{row}</tr>" for row in rows),
        "</table>",
        render_tag("h2", "Summary"),
        render_tag("p", summary),
        render_tag("h2", "Watch items"),
        "<ul>",
        *(render_tag("li", item) for item in watch_items or ["None"]),
        "</ul>\n</html>\n",
    ]
    return "\n".join(lines)


def _resolve_narrative(kpis: DataFrame, as_of: date, narrator: Narrator) -> Row:
    try:
        if isinstance(narrator, str):
            narrator = kpis.sparkSession.read.schema(RESPONSES).parquet(narrator)
        if isinstance(narrator, DataFrame):
            return get_latest_narrative(narrator, as_of).first()
        if narrator is not None:
            return (
                generate_narratives(kpis, narrator)
                .select(*NARRATIVE_SCHEMA.names)
                .first()
            )
    except Exception:
        log.exception(
            "the narrative for %s failed; the report goes out without it", as_of
        )
    return Row(summary=FALLBACK_SUMMARY, watch_items=[])
