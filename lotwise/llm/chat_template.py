"""Chat template with turn delimiters, and escaping that keeps message text from being parsed as a delimiter."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from lotwise.llm.tokenizing import alternation_pattern

BOS_TOKEN = "<s>"
# Opening and closing delimiters for each standard role.
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Custom roles are rendered as [ROLE]role[TEXT]text[/ROLE].
ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
DELIMITERS = (
    BOS_TOKEN,
    *(delimiter for pair in TURN_DELIMITERS.values() for delimiter in pair),
    *ROLE_DELIMITERS,
)

Turn = tuple[str, str]


class ChatTemplate:
    r"""Renders ``(role, text)`` turns as a single string and parses them back.

    Text is escaped by doubling backslashes and inserting one after the first character of each delimiter or
    ``reserved`` string: ``</s>`` becomes ``<\/s>``. Any delimiter in the output therefore comes from the template.
    """

    def __init__(self, reserved: Sequence[str] = ()) -> None:
        if any(len(token) < 2 or "\\" in token for token in reserved):
            raise ValueError(
                "a reserved string needs two characters or more, and no backslash"
            )
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in (*DELIMITERS, *reserved)
        )
        self._to_escape = re.compile("|".join([r"\\", *first_char_patterns]))
        self._marks = re.compile(f"({alternation_pattern(list(DELIMITERS))})")
        self._role_closed_by = {
            closing: role for role, (_, closing) in TURN_DELIMITERS.items()
        }

    def escape(self, text: str) -> str:
        """Escape backslashes, delimiters and reserved strings in the text."""
        return self._to_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape``. Also works on a concatenation of escaped strings."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[Turn], opens: bool = True
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered string and each turn's text span. ``opens`` prepends BOS to start a conversation."""
        segments, spans = [BOS_TOKEN * opens], []
        offset = len(segments[0])
        for role, text in turns:
            opening, closing = TURN_DELIMITERS.get(role) or (
                self.escape(role).join(ROLE_DELIMITERS[:2]),
                ROLE_DELIMITERS[2],
            )
            escaped = self.escape(text)
            spans.append((offset + len(opening), offset + len(opening) + len(escaped)))
            segments += [opening, escaped, closing]
            offset = spans[-1][1] + len(closing)
        return "".join(segments), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a string produced by ``render`` back into turns."""
        segments = self._marks.split(formatted)
        turns, custom_role = [], ""
        for content, delimiter in zip(segments[::2], segments[1::2]):
            if delimiter == ROLE_DELIMITERS[1]:
                custom_role = self.unescape(content)
            elif delimiter == ROLE_DELIMITERS[2] or delimiter in self._role_closed_by:
                turns.append(
                    (
                        self._role_closed_by.get(delimiter, custom_role),
                        self.unescape(content),
                    )
                )
        return turns
