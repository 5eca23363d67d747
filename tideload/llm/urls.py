"""Column expressions that extract URL components in canonical form.

Scheme, userinfo, port and fragment are dropped, and percent-escapes are decoded. Hosts are
lowercased and non-ASCII labels are Punycode-encoded, without Unicode normalisation. Paths keep
their case; backslashes are treated as slashes, dot segments are resolved and empty ones removed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideload.llm.rows import evaluate_once

# Captures the host, path and query, skipping the optional scheme, userinfo and port.
URL_PATTERN = (
    r"^\s*+(?:[a-zA-Z][a-zA-Z0-9+.-]*+://|//)?+(?:[^/\\?#]*@)?"
    r"(\[[^\]/]*+\]|[^/\\?#:\s]*+)(?::\d*+)?+([/\\][^?#\s]*+)?(\?[^#\s]++)?"
)
UNICODE_DOTS = "。．｡"
NOT_ASCII = r"[^\x00-\x7f]"
MAX_LABEL_LENGTH = 63

# Punycode digits and parameters (RFC 3492).
PUNYCODE_DIGITS = string.ascii_lowercase + string.digits
BASE = 36
T_MIN = 1
T_MAX = 26
SKEW = 38
DAMP = 700
FIRST_BIAS = 72
FIRST_CODE = 128
MAX_DIGITS = 9


def host(url: Column) -> Column:
    """Return the host with surrounding wildcards and dots stripped, or null if there is none."""
    name = F.translate(
        F.lower(_percent_decode(F.regexp_extract(url, URL_PATTERN, 1))),
        UNICODE_DOTS,
        "...",
    )
    labels = F.split(F.nullif(F.btrim(name, F.lit("*.")), F.lit("")), r"\.")

    def to_ascii(label: Column) -> Column:
        needs_encoding = label.rlike(NOT_ASCII) & (F.length(label) <= MAX_LABEL_LENGTH)
        return F.when(
            needs_encoding, F.concat(F.lit("xn--"), _punycode(label))
        ).otherwise(label)

    return F.array_join(F.transform(labels, to_ascii), ".")


def segments(url: Column) -> Column:
    """Return the path segments. Slashes and question marks within a segment stay escaped."""

    def decode_segment(segment: Column) -> Column:
        return F.regexp_replace(
            F.regexp_replace(_percent_decode(segment), "/", "%2F"), r"\?", "%3F"
        )

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(path, segment))

    def resolve_parent_segments(parts: Column) -> Column:
        resolved = F.aggregate(parts, F.array().cast("array<string>"), apply_segment)
        return F.when(F.array_contains(parts, ".."), resolved).otherwise(parts)

    parts = F.transform(
        F.split(F.regexp_extract(url, URL_PATTERN, 2), r"[/\\]"), decode_segment
    )
    return F.array_remove(
        evaluate_once(F.array_remove(parts, "."), resolve_parent_segments), ""
    )


def query(url: Column) -> Column:
    """Return the query string including the leading ``?``, or an empty string if there is none."""
    return _percent_decode(F.regexp_extract(url, URL_PATTERN, 3))


def _percent_decode(text: Column) -> Column:
    """Decode percent-escapes, preserving ``+`` and any ``%`` that does not start a valid escape."""
    escaped = F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def _punycode(label: Column) -> Column:
    """Punycode-encode a label: its ASCII characters, followed by insertion deltas for the rest."""
    ascii_chars = F.regexp_replace(label, NOT_ASCII, "")

    def get_insertions(code_points: Column) -> Column:
        def make_insertion(code_point: Column, position: Column) -> Column:
            preceding = F.filter(
                F.slice(code_points, 1, position), lambda other: other <= code_point
            )
            return F.struct(code_point.alias("code"), F.size(preceding).alias("place"))

        insertions = F.sort_array(F.transform(code_points, make_insertion))
        return F.filter(insertions, lambda insertion: insertion["code"] >= FIRST_CODE)

    def make_state(text: Column, *values: Column | int) -> Column:
        fields = zip(("code", "place", "length", "bias"), map(F.lit, values))
        return F.struct(
            text.alias("text"), *(n.cast("bigint").alias(name) for name, n in fields)
        )

    def encode_insertion(acc: Column, insertion: Column) -> Column:
        length = acc["length"] + 1
        damping = F.when(acc["place"] < 0, DAMP).otherwise(2)

        def advance_state(delta: Column) -> Column:
            text = F.concat(acc["text"], _encode_varint(delta, acc["bias"]))
            return make_state(
                text,
                insertion["code"],
                insertion["place"],
                length,
                _adapt_bias(delta, damping, length),
            )

        delta = (
            (insertion["code"] - acc["code"]) * length
            + insertion["place"]
            - acc["place"]
            - 1
        )
        return evaluate_once(delta, advance_state)

    prefix = F.regexp_replace(ascii_chars, "(?s).+", "$0-")
    initial_state = make_state(
        prefix, FIRST_CODE, -1, F.length(ascii_chars), FIRST_BIAS
    )
    code_points = F.transform(F.split(label, ""), lambda character: F.ascii(character))
    return F.aggregate(
        evaluate_once(code_points, get_insertions), initial_state, encode_insertion
    )["text"]


def _encode_varint(number: Column, bias: Column) -> Column:
    """Encode a Punycode variable-length integer, terminated by the first digit below its threshold."""

    def append_digit(acc: Column, position: Column) -> Column:
        threshold = F.least(
            F.greatest(BASE * position - bias, F.lit(T_MIN)), F.lit(T_MAX)
        )
        remaining = acc["rest"]
        has_more = acc["rest"] >= threshold
        digit = F.when(
            has_more, threshold + (remaining - threshold) % (BASE - threshold)
        ).otherwise(remaining)
        text = F.concat_ws(
            "", acc["text"], F.substring(F.lit(PUNYCODE_DIGITS), digit + 1, 1)
        )
        remaining = F.when(
            has_more, F.floor((remaining - threshold) / (BASE - threshold))
        )
        return F.struct(text.alias("text"), remaining.alias("rest"))

    initial_state = F.struct(F.lit("").alias("text"), number.alias("rest"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_DIGITS)), initial_state, append_digit
    )["text"]


def _adapt_bias(delta: Column, damping: Column, length: Column) -> Column:
    """Compute the bias that sets the thresholds for the next delta, assuming a similar magnitude."""

    def compute_bias(scaled_delta: Column) -> Column:
        powers = F.lit([(BASE - T_MIN) ** power for power in range(6)])
        quotients = F.transform(powers, lambda power: F.floor(scaled_delta / power))
        divisions = F.size(
            F.filter(quotients, lambda q: q > (BASE - T_MIN) * T_MAX // 2)
        )
        fraction = evaluate_once(
            quotients[divisions], lambda q: F.floor(BASE * q / (q + SKEW))
        )
        return BASE * divisions + fraction

    damped = F.floor(delta / damping)
    return evaluate_once(damped + F.floor(damped / length), compute_bias)
