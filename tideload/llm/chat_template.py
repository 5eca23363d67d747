"""Chat template for rendering typed content parts as text and parsing that text back into turns.

A turn is ``<|turn|>role<|content|>parts<|end|>``. Attachments are rendered as placeholders such as
``<|image_1|>``, numbered in order of appearance. Texts and roles are escaped so that they cannot
contain the control tokens of this template or of other common templates.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>"
# Escaping adds one backslash after the first character of <|, <s>, </s>, [INST] and [/INST].
_CONTROL_TOKEN_SUFFIX = r"(?:(?<=<){}(?=\\*(?:\||/?s>))|(?<=\[){}(?=\\*/?INST\]))"
UNESCAPED_PATTERN = re.compile("[<[]" + _CONTROL_TOKEN_SUFFIX.format("", ""))
ESCAPED_PATTERN = re.compile("([<[])" + _CONTROL_TOKEN_SUFFIX.format(r"\\", r"\\"))
PLACEHOLDER_PATTERN = re.compile(r"<\|[a-z]+_\d+\|>")

Part = Mapping[str, Any]


def escape_control_tokens(text: str) -> str:
    return UNESCAPED_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return ESCAPED_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted conversation, without placeholders."""
    for turn in formatted.split(TURN)[1:]:
        role, content = turn.removesuffix(END).split(CONTENT)
        yield unescape(role), "".join(map(unescape, PLACEHOLDER_PATTERN.split(content)))


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for the loss mask and for how many tokens a model's encoders use per attachment."""

    learnt_roles: Collection[str] = ("assistant",)
    learn_end: bool = False
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256


class ConversationFormatter:
    """Visitor that renders turns and their parts, in order, into one formatted string.

    Placeholder numbering continues from ``attachment_offset``, the number of earlier attachments
    in the same conversation.
    """

    def __init__(self, template: ChatTemplate, attachment_offset: int = 0):
        self.template = template
        self.first_number = attachment_offset + 1
        self.pieces = []
        self.loss_spans = []
        self.attachments = []
        self.length = 0
        self.turns = 0
        self.learning = False
        self.pending = []

    def result(self) -> dict[str, Any]:
        return {
            "formatted": "".join(self.pieces),
            "n_turns": self.turns,
            "loss_spans": self.loss_spans,
            "attachments": self.attachments,
            "attachment_tokens": sum(
                attachment["tokens"] for attachment in self.attachments
            ),
        }

    def visit_turn(self, role: str | None, parts: Sequence[Part | None] | None) -> None:
        self.learning = role in self.template.learnt_roles
        self._write(TURN + escape_control_tokens(role or "") + CONTENT)
        for part in filter(None, parts or ()):
            self.VISITS.get(part["type"] or "text", ConversationFormatter.visit_other)(
                self, part
            )
        self._flush()
        self._write(END, self.learning and self.template.learn_end)
        self.turns += 1

    def visit_text(self, part: Part) -> None:
        # Buffer adjacent text parts and escape them together, as a control token could span them.
        self.pending.append(part["text"] or "")

    def visit_image(self, part: Part) -> None:
        patch_counts = (
            _sanitize_dimension(part[dim]) / self.template.patch_pixels
            for dim in ("width", "height")
        )
        self._attach("image", part, math.prod(map(math.ceil, patch_counts)))

    def visit_audio(self, part: Part) -> None:
        n_tokens = math.ceil(
            _sanitize_dimension(part["seconds"]) * self.template.tokens_per_second
        )
        self._attach("audio", part, n_tokens)

    def visit_document(self, part: Part) -> None:
        self._attach(
            "document",
            part,
            _sanitize_dimension(part["pages"]) * self.template.tokens_per_page,
        )

    def visit_other(self, part: Part) -> None:
        self._attach("other", part, 1)

    VISITS = {
        "text": visit_text,
        "image": visit_image,
        "audio": visit_audio,
        "document": visit_document,
    }

    def _attach(self, attachment_type: str, part: Part, n_tokens: int) -> None:
        self._flush()
        start = self.length
        self._write(
            f"<|{attachment_type}_{self.first_number + len(self.attachments)}|>"
        )
        span = {"start": start, "end": self.length, "tokens": max(n_tokens, 1)}
        self.attachments.append({"type": attachment_type, "uri": part["uri"]} | span)

    def _flush(self) -> None:
        self._write(escape_control_tokens("".join(self.pending)), self.learning)
        self.pending = []

    def _write(self, text: str, include_in_loss: bool = False) -> None:
        if include_in_loss and text:
            self.loss_spans.append(
                {"start": self.length, "end": self.length + len(text)}
            )
        self.pieces.append(text)
        self.length += len(text)


def _sanitize_dimension(value: float | None) -> float:
    """Return an attachment dimension, or 0 if it is missing or out of range."""
    return value if value and 0 < value < 1 << 31 else 0
