"""Format conversations of typed content parts as training text with a loss mask."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tideload.llm.batches import prepare_workers, slice_batches
from tideload.llm.chat_template import (
    ConversationFormatter,
    ChatTemplate,
    parse_turns,
    unescape,
)
from tideload.llm.rows import sanitize_utf8
from tideload.operators.ordered import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PREFIX_LENGTH = 256
SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
ATTACHMENT_FIELDS = (
    {"type": pa.string(), "uri": pa.string()} | SPAN_FIELDS | {"tokens": pa.int64()}
)
FORMATTED_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "n_turns": pa.int64(),
        "loss_spans": pa.list_(pa.struct(SPAN_FIELDS)),
        "attachments": pa.list_(pa.struct(ATTACHMENT_FIELDS)),
        "attachment_tokens": pa.int64(),
    }
)
AUDIT_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns_df: DataFrame,
    content_col: str = "text",
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 4096,
    segment_bytes: int = 4 << 20,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``content_col``.

    The content is a string or a list of parts with any of the ``PART_FIELDS``, whose ``type`` is
    text, image, audio or document. Each output row has the ``formatted`` text, ``n_turns``, the
    ``loss_spans`` to train on, and the ``attachments``: each placeholder's type, URI, span and
    expanded token count. Spans are half-open ranges of code points.

    A conversation produces one row per ``segment``, so long conversations are distributed across
    tasks. A segment has at most ``segment_turns`` turns and, excluding its last turn, at most
    ``segment_bytes`` of content. Concatenating the segments in order gives the same text regardless
    of where they were split.

    Turns are sorted by ``turn``, nulls last, with ties broken by role, text prefix and then a hash.
    Duplicate rows become duplicate turns. Rows with a null ``conv_id`` form one conversation. A
    null role, text or list is treated as empty. Null parts are skipped, untyped parts are text, and
    parts of an unknown type become ``other`` attachments. An attachment with missing dimensions
    counts as one token. Texts are never truncated. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """

    def format_batch(segments: pa.Array) -> pa.Array:
        def format_segment(segment: pa.ListScalar) -> dict:
            turns = segment.as_py()
            formatter = ConversationFormatter(template, turns[0]["attached"])
            for turn in turns:
                formatter.visit_turn(turn["role"], turn["parts"])
            return formatter.result()

        return pa.array(
            map(format_segment, segments), FORMATTED_TYPE, size=len(segments)
        )

    role = sanitize_utf8(F.col("role")).alias("role")
    parts = _normalize_parts(turns_df, content_col).alias("parts")
    normalized_df = turns_df.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", role, parts
    )
    # Splitting a skewed conversation samples its sort keys, so they must not contain full texts.
    sort_keys = ["unnumbered", "turn", "role", "opening", "tie"]
    normalized_df = normalized_df.selectExpr(
        "*",
        f"left(get(parts, 0).text, {PREFIX_LENGTH}) AS opening",
        "xxhash64(to_json(parts)) AS tie",
        "octet_length(concat_ws('', parts.text, parts.uri)) AS bytes",
        "array_size(filter(parts.type, type -> type NOT IN ('text', ''))) AS attachments",
    )
    sum_inputs = {
        "position": F.lit(1),
        "filled": F.col("bytes"),
        "attached": F.col("attachments"),
    }
    running_totals = {
        name: RunningAggregate("sum", value, WindowFrame.BEFORE)
        for name, value in sum_inputs.items()
    }
    segment_id = F.expr(
        f"position DIV {segment_turns} + filled DIV {segment_bytes} AS segment"
    )
    grouped = with_running_aggregates(
        normalized_df, ["conv_id"], sort_keys, **running_totals
    ).groupBy("conv_id", segment_id)
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", "attached", "role", "parts"))
    )

    prepare_workers(turns_df.sparkSession)
    formatted_col = F.arrow_udf(format_batch, from_arrow_type(FORMATTED_TYPE))("turns")
    segments_df = grouped.agg(sorted_turns.alias("turns"))
    return segments_df.withColumn("flat", formatted_col).select(
        "conv_id", "segment", "flat.*"
    )


def audit_formatted_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations into counts and checksums to reconcile with the source.

    Return, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each newline-terminated role and
    text; ``loss_chars`` and ``loss_sha256`` over the unescaped loss spans; and ``formatted_chars``.
    Segments are hashed incrementally, so memory use does not grow with conversation length.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in slice_batches(batches, "formatted"):
            schema = pa.schema([batch.schema.field("conv_id"), *AUDIT_TYPE])
            results = []
            for segment in batch.to_pylist():
                if state and state.conv_id != segment["conv_id"]:
                    results.append(state.result())
                    state = None
                state = state or _ConversationAuditState(segment["conv_id"])
                state.add(segment["formatted"], segment["loss_spans"])
            yield pa.RecordBatch.from_pylist(results, schema)
        if state:
            yield pa.RecordBatch.from_pylist([state.result()], schema)

    prepare_workers(formatted_df.sparkSession)
    segments_df = formatted_df.select("conv_id", "segment", "formatted", "loss_spans")
    sorted_df = segments_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.mapInArrow(
        audit_partition, StructType([sorted_df.schema[0], *from_arrow_type(AUDIT_TYPE)])
    )


class _ConversationAuditState:
    """Running counts and checksums for one conversation."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.turns = hashlib.sha256()
        self.loss = hashlib.sha256()
        self.counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}

    def add(self, formatted: str, loss_spans: list[dict]) -> None:
        self.counts["formatted_chars"] += len(formatted)
        for role, text in parse_turns(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.counts["n_turns"] += 1
        for span in loss_spans:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            self.loss.update(loss_text.encode())
            self.counts["loss_chars"] += len(loss_text)

    def result(self) -> dict:
        digests = {
            "turns_sha256": self.turns.hexdigest(),
            "loss_sha256": self.loss.hexdigest(),
        }
        return {"conv_id": self.conv_id} | self.counts | digests


def _normalize_parts(turns_df: DataFrame, content_col: str) -> Column:
    """Normalize the content column to an array of structs with all the ``PART_FIELDS``."""
    data_type = turns_df.select(content_col).schema[0].dataType
    if isinstance(data_type, ArrayType):
        parts, input_fields = F.col(content_col), data_type.elementType.names
    else:
        parts, input_fields = F.array(F.struct(F.col(content_col).alias("text"))), [
            "text"
        ]

    def normalize_field(part: Column, name: str) -> Column:
        value = (part[name] if name in input_fields else F.lit(None)).cast(
            PART_FIELDS[name]
        )
        return (sanitize_utf8(value) if PART_FIELDS[name] == "string" else value).alias(
            name
        )

    return F.transform(
        parts,
        lambda part: F.struct(*(normalize_field(part, name) for name in PART_FIELDS)),
    )
