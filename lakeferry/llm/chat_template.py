"""A chat template grammar that renders and parses turns, escaping text so that it round-trips."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` are the code point offsets of its rendered text."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """A template with the grammar ``begin (open text close | named[0] role named[1] text named[2])*``.

    ``markers`` maps each standard role to its opening and closing control strings; other roles use ``named``.
    A control string in the text has its first character escaped as a character reference such as ``&#91;``.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    named: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    # The role whose text is covered by the loss mask.
    learner: str = "assistant"

    def render(self, role: str, text: str) -> str:
        """Render one turn with the least escaping needed to parse back to the same role and text."""
        for escape_pattern in self._ever_wider_conflicts:
            if role in self.markers:
                opening, closing = self.markers[role]
            else:
                opening = self.named[0] + _escape(escape_pattern, role) + self.named[1]
                closing = self.named[2]
            rendered = opening + _escape(escape_pattern, text) + closing
            if [turn[:2] for turn in self.parse(self.begin + rendered) or []] == [
                (role, text)
            ]:
                return rendered
        raise ValueError(
            f"the template's control strings are ambiguous for the role {role!r}"
        )

    def parse(self, rendered: str) -> list[Turn] | None:
        """Parse a rendered conversation into turns, or return None if it doesn't follow the grammar."""
        tokens = self._controls.split(rendered)
        if tokens[:2] != ["", self.begin]:
            return None
        end_offsets = list(accumulate(map(len, tokens)))
        turns, index = [], 3
        while index < len(tokens) and not tokens[index - 1]:
            if tokens[index] in self._roles:
                role, closing = self._roles[tokens[index]]
            elif tokens[index : index + 3 : 2] == list(self.named[:2]):
                role = self.unescape(tokens[index + 1])
                closing = self.named[2]
                index = index + 2
            else:
                return None
            if tokens[index + 2 : index + 3] != [closing]:
                return None
            turns.append(
                Turn(
                    role,
                    self.unescape(tokens[index + 1]),
                    end_offsets[index],
                    end_offsets[index + 1],
                )
            )
            index += 4
        return None if tokens[index - 1] else turns

    def unescape(self, content: str) -> str:
        return self._references.sub(lambda match: chr(int(match[1])), content)

    @cached_property
    def _roles(self) -> dict[str, tuple[str, str]]:
        return {
            opening: (role, closing)
            for role, (opening, closing) in self.markers.items()
        }

    @cached_property
    def _control_strings(self) -> list[str]:
        controls = {
            self.begin,
            *self.named,
            *(control for pair in self.markers.values() for control in pair),
        }
        return sorted(controls, key=lambda control: (-len(control), control))

    @cached_property
    def _controls(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self._control_strings))})")

    @cached_property
    def _special_characters(self) -> list[str]:
        return sorted({"&", *(control[0] for control in self._control_strings)})

    @cached_property
    def _references(self) -> re.Pattern:
        return re.compile(
            f"&#({'|'.join(str(ord(char)) for char in self._special_characters)});"
        )

    @cached_property
    def _ever_wider_conflicts(self) -> list[re.Pattern | None]:
        """Escape patterns, narrowest first: none, the start of a control string or reference, any special character."""
        special_char_pattern = f"[{''.join(map(re.escape, self._special_characters))}]"
        conflict_pattern = f"(?={self._controls.pattern}|{self._references.pattern}){special_char_pattern}"
        return [None, re.compile(conflict_pattern), re.compile(special_char_pattern)]


def _escape(pattern: re.Pattern | None, content: str) -> str:
    return (
        pattern.sub(lambda match: f"&#{ord(match[0])};", content)
        if pattern
        else content
    )
