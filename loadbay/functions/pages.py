"""Extract text, log events and the root cause from a task's HTML log page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags that are replaced with a line break. All other tags are stripped.
LINE_BREAKING_TAGS = ("br", "p", "div", "pre", "hr", "li", "tr", "h[1-6]")

# HTML entities used in log pages. The ampersand comes last to avoid double decoding.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": "\N{NO-BREAK SPACE}",
    "&copy;": "\N{COPYRIGHT SIGN}",
    "&middot;": "\N{MIDDLE DOT}",
    "&amp;": "&",
}

# Placeholder in the consolidated log for a page that couldn't be fetched.
MISSING_PAGE_TEXT = "Error retrieving task logs!"

_REST_OF_TAG = r"(?=[\s/>])[^>]*+>"
_LINE_BREAK_TAG_REGEX = rf"/?(?i:{'|'.join(LINE_BREAKING_TAGS)})(?=[\s/>])"
_EVENT_REGEX = (
    r"(?s)^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2},[0-9]{3}"
    r" ([A-Z]+) ([^ :]+): ([^\n]*)\n?(.*)"
)
_EXCEPTION_REGEX = (
    r"(?md)^(?:Caused by: )?([A-Za-z0-9_$.]++)(?<=Exception|Error)(?::|$)"
)


def _strip_scripts(text: Column) -> Column:
    """Remove closed script and style elements in linear time. The input must not contain CR.

    Each pass stops at the first unclosed element. After that, only the other element type can
    still be closed, which the later passes handle. Removed elements are temporarily replaced with
    a CR so that the surrounding text can't form a new tag.
    """
    name_end = r"(?=[ \t\n\x0b\f/>])"
    for tag_names in ("script|style", "script", "style"):
        element_regex = rf"<({tag_names}){name_end}[^>]*+>.*?</\1{name_end}[^>]*+>"
        text = F.regexp_replace(
            text,
            rf"(?is)(?=<s)(?:{element_regex}|(<(?:{tag_names}){name_end}.*))",
            "\r$2",
        )
    return F.replace(text, F.lit("\r"))


def _strip_markup(html: Column) -> Column:
    """Strip HTML markup, keeping unclosed comments and tags as text. These are captured with the
    rest of the input and reinserted, to avoid rescanning for a terminator at each later one.
    """
    text = F.replace(html, F.lit("\r"), F.lit("\n"))
    text = F.regexp_replace(text, rf"(?is)^.*?<body{_REST_OF_TAG}", "")
    text = F.regexp_replace(text, r"(?s)<!--(?:.*?-->|(?<=(<!--))(.*))", "$1$2")
    text = _strip_scripts(text)
    # Replace all tags with markers in one pass so the surrounding text can't form a new tag.
    # Line-breaking tags become CR > LF, and all others become CR LF.
    tag_regex = (
        f"(?s)<(?=[A-Za-z/!])(?:{_LINE_BREAK_TAG_REGEX}[^>]*+(>)|[^>]*+>|(?<=(<))(.*))"
    )
    marked = F.regexp_replace(text, tag_regex, "\r$1\n$2$3")
    return F.replace(F.replace(marked, F.lit("\r\n")), F.lit("\r>"))


def text_lines(html: Column) -> Column:
    """Extract the non-blank lines of the page body, untrimmed. Return null if `html` is null."""
    text = _strip_markup(html)
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.regexp_extract_all(text, F.lit(r"(?md)^[\x00-\x09\x0b-\x20]*+.+"), 0)


def body_text(lines: Column) -> Column:
    """Join lines, terminating each with LF. Return `MISSING_PAGE_TEXT` if `lines` is null."""
    text = F.array_join(F.concat(lines, F.array(F.lit(""))), "\n")
    return F.coalesce(text, F.lit(MISSING_PAGE_TEXT))


def event_time(line: Column) -> Column:
    """Return the timestamp of a `yyyy-MM-dd HH:mm:ss,SSS LEVEL logger: message` line, else null."""
    timestamp_str = F.overlay(line.substr(1, 23), F.lit("."), 20)
    return F.when(line.rlike(_EVENT_REGEX), timestamp_str.try_cast("timestamp_ntz"))


def event_blocks(lines: Column) -> Column:
    """Return one string per log event: its first line and any continuation lines, joined by LF."""
    marked = F.transform(
        lines,
        lambda line: F.concat(
            F.when(event_time(line).isNull(), "\n").otherwise("\r"), line
        ),
    )
    return F.regexp_extract_all(F.array_join(marked, ""), F.lit(r"\r([^\r]*)"), 1)


def event_columns(block: Column) -> list[Column]:
    """Parse a log event into columns. `detail` is null if there are no continuation lines."""
    return [
        event_time(block).alias("logged_at"),
        F.regexp_extract(block, _EVENT_REGEX, 1).alias("log_level"),
        F.regexp_extract(block, _EVENT_REGEX, 2).alias("logger"),
        F.regexp_extract(block, _EVENT_REGEX, 3).alias("message"),
        F.get(F.split(block, "\n", 2), 1).alias("detail"),
    ]


def last_exception(text: Column) -> Column:
    """Return the class name from the last exception line in `text`, or null if there is none."""
    return F.try_element_at(
        F.regexp_extract_all(text, F.lit(_EXCEPTION_REGEX), 1), F.lit(-1)
    )


def root_cause(html: Column) -> Column:
    """Return the last exception class name in a page's text, or null if there is none."""
    # Most pages contain neither "Exception" nor "Error", even split by a tag, so skip parsing them.
    may_have_exception = html.rlike("E(?:xception|rror|[a-z]*+<)")
    return F.when(
        may_have_exception, last_exception(F.array_join(text_lines(html), "\n"))
    )
