"""Chat template that serializes each turn as `<|im_start|>role`, LF, text, `<|im_end|>`, LF.

Every special token starts with `<|`. Roles and texts are escaped by inserting a backslash between
any `<` and `|` separated by zero or more backslashes. This prevents content from being parsed as a
marker, is reversible, and leaves all other backslashes unchanged.
"""

import re
from urllib.parse import unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn overhead in training: one token for each marker and one for the trailing LF.
MARKER_TOKENS = 3

_TURN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


def escape(text: str) -> str:
    """Escape the text so that it contains no `<|`."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Restore text that was escaped with `escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def role_line(role: str) -> str:
    """Return the escaped role as a single LF-terminated line."""
    return escape(role.replace("%", "%25").replace("\n", "%0A")) + "\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into the original (role, text) pair of each turn."""
    return [
        (unquote(unescape(role)), unescape(text))
        for role, text in _TURN.findall(formatted)
    ]
