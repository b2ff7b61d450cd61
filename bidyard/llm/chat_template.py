"""The chat template as SQL formulas: how turns become one text, and how that text becomes turns again.

A formatted text is ``<s>`` and then, for each turn, ``<|role|>``, a line feed, the text, ``</s>`` and a line feed.
A control string inside a role or a text gets a backslash after its first character. Look-alikes that have
backslashes there already get one more, so escaping can always be undone, and all other text is left as it is.
"""

from __future__ import annotations

import re

from bidyard.functions.formulas import literal
from bidyard.llm.corpus import let

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
# The template's own marks, and two that other common templates treat as marks.
CONTROL_STRINGS = ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]")


def escape(text: str) -> str:
    """``text`` without any control string in it."""
    return f"regexp_replace({text}, {literal(_control_prefix_pattern(r'\\*'))}, {literal(r'$1\\')})"


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return f"regexp_replace({text}, {literal(_control_prefix_pattern(r'\\+') + r'\\')}, '$1')"


def render(turns: str) -> str:
    """From an array of (``role``, ``text``, ``is_target``), a struct of the formatted ``text`` and its ``loss_spans``.

    A span is the ``start``, from 0, and the ``length`` in code points of a target's text, without any mark.
    """
    head = f"concat({literal(ROLE_OPEN)}, {escape('turn.role')}, {literal(ROLE_CLOSE)})"
    parts = f"transform({turns}, turn -> struct({head} AS head, {escape('turn.text')} AS body, turn.is_target))"
    text = f"array_join(transform(parts, part -> concat(part.head, part.body, {literal(TURN_END)})), '')"
    span = (
        "struct(so_far.chars + length(part.head) AS start, length(part.body) AS length)"
    )
    step = (
        f"(so_far, part) -> struct(so_far.chars + length(part.head) + length(part.body) + {len(TURN_END)} AS chars, "
        f"IF(part.is_target, so_far.spans || array({span}), so_far.spans) AS spans)"
    )
    nothing = f"struct({len(BEGIN)} AS chars, cast(array() AS array<struct<start: int, length: int>>) AS spans)"
    spans = f"aggregate(parts, {nothing}, {step}).spans"
    return let(
        "parts",
        parts,
        f"struct({literal(BEGIN)} || {text} AS text, {spans} AS loss_spans)",
    )


def parse(text: str) -> str:
    """The array of (``role``, ``text``) that a formatted text was made of."""
    chunks = (
        f"split(substring({text}, {len(BEGIN) + 1}), {literal(re.escape(TURN_END))})"
    )
    halves = f"split(substring(chunk, {len(ROLE_OPEN) + 1}), {literal(re.escape(ROLE_CLOSE))}, 2)"
    turn = let(
        "halves",
        halves,
        f"struct({unescape('halves[0]')} AS role, {unescape('halves[1]')} AS text)",
    )
    return f"transform(filter({chunks}, chunk -> chunk != ''), chunk -> {turn})"


def extract_loss_text(text: str, loss_spans: str) -> str:
    """What the spans of a formatted text cover, unescaped and end to end."""
    covered = unescape(f"substring({text}, span.start + 1, span.length)")
    return f"array_join(transform({loss_spans}, span -> {covered}), '')"


def _control_prefix_pattern(backslashes: str) -> str:
    starts = (
        f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return f"({'|'.join(starts)})"
