"""Generate report narratives through a provider-agnostic text model interface."""

import json
from collections.abc import Callable, Mapping
from queue import Empty, SimpleQueue
from threading import Thread

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    from_json,
    lit,
    size,
    struct,
    to_json,
    when,
)

from churnledger import schemas
from churnledger.operators.kpis import KPI_COLUMNS
from churnledger.operators.narratives import (
    FALLBACK_SUMMARY,
    MAX_ITEM_WORDS,
    MAX_WATCH_ITEMS,
    parse_narratives,
)
from churnledger.runtime import checkpoint, get_shuffle_partitions

INSTRUCTION = (
    "The figures are those of a subscription business's week. Describe them briefly and factually for its internal "
    "operations report. Use only the numbers given, and invent none. Answer with one JSON object that fits the schema."
)
REPLY_SCHEMA = {
    "type": "object",
    "properties": {
        "summary": {
            "type": "string",
            "description": "What stands out, in two to three sentences.",
        },
        "watch_items": {
            "type": "array",
            "items": {"type": "string"},
            "maxItems": MAX_WATCH_ITEMS,
            "description": f"Up to three items to keep an eye on, each of at most {MAX_ITEM_WORDS} words.",
        },
    },
    "required": ["summary", "watch_items"],
    "additionalProperties": False,
}
MAX_OUTPUT_TOKENS = 1024
TIMEOUT_SECONDS = 60.0
REQUEST_COLUMNS = ("figures", "instruction", "reply_schema", "max_output_tokens")

# Takes a mapping keyed by ``REQUEST_COLUMNS``; returns {"stop_reason": ..., "content": [{"type": "text", "text": ...}]}.
TextModel = Callable[[Mapping], Mapping]


def with_requests(reports: DataFrame) -> DataFrame:
    """Add ``REQUEST_COLUMNS`` to each row of report KPIs. ``figures`` and ``reply_schema`` are JSON strings."""
    kpis_json = to_json(struct(*KPI_COLUMNS), {"ignoreNullFields": "false"})
    request_values = (
        kpis_json,
        lit(INSTRUCTION),
        lit(json.dumps(REPLY_SCHEMA)),
        lit(MAX_OUTPUT_TOKENS),
    )
    return reports.withColumns(dict(zip(REQUEST_COLUMNS, request_values, strict=True)))


def generate_narratives(
    reports: DataFrame, model: TextModel, timeout: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Call ``model`` for each row of KPIs, and add ``outcome``, ``summary`` and ``watch_items``.

    Calls are distributed across executors, and responses are checkpointed so that reusing the result does not
    repeat them. A call that raises or exceeds ``timeout`` seconds has the outcome 'error'. A response with
    'too_many_items' gets the fallback, as do the failure outcomes of ``parse_narratives``.
    """

    def call_model_batch(requests: pa.Array) -> pa.Array:
        return pa.array(
            [
                _call_with_timeout(model, request, timeout)
                for request in requests.to_pylist()
            ],
            pa.string(),
        )

    requests = with_requests(reports).repartition(
        get_shuffle_partitions(reports.sparkSession)
    )
    response_json = arrow_udf(call_model_batch, "string").asNondeterministic()(
        struct(*REQUEST_COLUMNS)
    )
    raw_responses = checkpoint(
        requests.select(*reports.columns, response_json.alias("reply"))
    )
    responses = raw_responses.withColumn(
        "reply", from_json("reply", schemas.REPLY)
    ).select(*reports.columns, "reply.*")
    has_too_many_items = size("watch_items") > MAX_WATCH_ITEMS
    fallback = {
        "outcome": lit("too_many_items"),
        "summary": lit(FALLBACK_SUMMARY),
        "watch_items": array(),
    }
    return parse_narratives(responses).withColumns(
        {
            name: when(has_too_many_items, value).otherwise(col(name))
            for name, value in fallback.items()
        }
    )


def _call_with_timeout(model: TextModel, request: Mapping, timeout: float) -> str:
    """Return the model's response or error as JSON. A call that times out keeps running on its daemon thread."""
    response_queue = SimpleQueue()

    def call_model() -> None:
        try:
            response_queue.put(json.dumps(model(request)))
        except Exception as exc:
            response_queue.put(json.dumps({"error": repr(exc)}))

    Thread(target=call_model, daemon=True).start()
    try:
        return response_queue.get(timeout=timeout)
    except Empty:
        return json.dumps({"error": f"no reply within {timeout} seconds"})
