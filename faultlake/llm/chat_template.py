"""Declarative chat templates that define the allowed role order and how each turn is rendered as text segments."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import product
from urllib.parse import unquote_plus

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TurnOrder:
    """Finite-state machine that validates role order. The state is the previous role, or null before the first turn."""

    opening: tuple[str, ...] = ("system", "user")
    following: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("tool", "assistant"),
        }
    )
    closing: tuple[str, ...] = ("assistant",)

    def allows(self, state: Column, role: Column) -> Column:
        is_allowed = F.when(state.isNull(), role.isin(*self.opening))
        for prev_role, next_roles in self.following.items():
            is_allowed = is_allowed.when(state == prev_role, role.isin(*next_roles))
        return is_allowed.otherwise(False)

    def accepts(self, state: Column) -> Column:
        return state.isin(*self.closing)


@dataclass(frozen=True)
class Segment:
    """Template fragment with optional `{role}` and `{text}` placeholders. Included in the loss for `loss_roles`."""

    layout: str
    loss_roles: tuple[str, ...] = ()


_FIELD = re.compile(r"(\{role}|\{text})")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders every turn with the same `segments`.

    To train a model to stop generating, set `loss_roles` on the end-of-turn segment as well.

    Control strings in the text are escaped to prevent turn injection: a backslash is inserted after the first
    character, even if there are already backslashes in that position. Escaping is reversible and leaves all other text
    unchanged. Roles are URL-encoded.
    """

    segments: tuple[Segment, ...] = (
        Segment("<|im_start|>{role}\n"),
        Segment("{text}", loss_roles=("assistant",)),
        Segment("<|im_end|>"),
        Segment("\n"),
    )
    control_strings: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
    order: TurnOrder = field(default_factory=TurnOrder)

    def __post_init__(self):
        if sorted(_FIELD.findall(self._layout)) != ["{role}", "{text}"]:
            raise ValueError("The segments must hold {role} and {text} once each")
        if not self._layout.partition("{text}")[2].startswith(self.control_strings):
            raise ValueError(
                "A control string must follow {text}, or its end could not be found again"
            )
        for control, other in product(self.control_strings, repeat=2):
            has_overlap = any(
                other.startswith(control[i:]) for i in range(1, len(control))
            )
            if (
                len(control) < 2
                or "\\" in control
                or has_overlap
                or (control != other and control in other)
            ):
                raise ValueError(
                    f"{control!r} cannot be escaped: it is too short, has a backslash, or overlaps {other!r}"
                )

    @property
    def _layout(self) -> str:
        return "".join(segment.layout for segment in self.segments)

    def _after_first_character(self, pattern: str) -> str:
        """Build a regex that matches `pattern` after the first character of an escaped or unescaped control string.

        The regex is valid in both Java and Python.
        """
        branches = (
            rf"(?<={re.escape(text[0])}){pattern}(?=\\*{re.escape(text[1:])})"
            for text in self.control_strings
        )
        return "|".join(branches)

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of (`text`, `loss`) structs, one per segment."""
        escaped = F.regexp_replace(text, self._after_first_character(""), r"\\")
        fields = {"{role}": F.url_encode(role), "{text}": escaped}
        return F.array(
            *(
                F.struct(
                    F.concat(
                        *(
                            fields.get(part, F.lit(part))
                            for part in _FIELD.split(segment.layout)
                        )
                    ).alias("text"),
                    role.isin(*segment.loss_roles).alias("loss"),
                )
                for segment in self.segments
            )
        )

    @cached_property
    def _escape_pattern(self) -> re.Pattern:
        return re.compile(self._after_first_character(r"\\"))

    @cached_property
    def _turn_pattern(self) -> re.Pattern:
        fields = {"{role}": r"(?P<role>[\w%+*.-]*)", "{text}": "(?P<text>.*?)"}
        return re.compile(
            "".join(
                fields.get(part, re.escape(part)) for part in _FIELD.split(self._layout)
            ),
            re.DOTALL,
        )

    def unescape(self, text: str) -> str:
        return self._escape_pattern.sub("", text) if "\\" in text else text

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn in `formatted_text`."""
        pos = 0
        while pos < len(formatted_text):
            if not (match := self._turn_pattern.match(formatted_text, pos)):
                raise ValueError(f"No whole turn begins at character {pos}")
            yield unquote_plus(match["role"]), self.unescape(match["text"])
            pos = match.end()
