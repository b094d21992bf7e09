"""Column expressions for URLs and HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    btrim,
    coalesce,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    transform,
    try_url_decode,
    when,
)

# An optional scheme and user, then the host (group 1), an optional port and the path (group 2).
_URL = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
)

_HIDDEN_CONTENT = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
# The HTML elements that begin a new line.
_BLOCK_ELEMENTS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h[1-6] header "
    "hr li main nav ol p pre section table td th title tr ul"
).split()
_BLOCK_TAG = rf"(?i)</?(?:{'|'.join(_BLOCK_ELEMENTS)})\b[^<>]*+>"
_OTHER_TAG = r"<[!/?A-Za-z][^<>]*+>"
# Common named and numeric entities. The ampersand comes last to avoid double decoding.
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def url_host(url: Column) -> Column:
    """Extract the lowercase host without user, port or trailing dot; null if there is none."""
    return nullif(btrim(lower(regexp_extract(url, _URL, 1)), lit(".")), lit(""))


def url_segments(url: Column) -> Column:
    """Extract the percent-decoded path segments, dropping empty segments and ``.``.

    A ``..`` removes the preceding segment, so that URLs are matched on their resolved path.
    """

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    path = rtrim(regexp_extract(url, _URL, 2))
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    segments = array_remove(array_remove(split(decoded, "/"), ""), ".")
    resolved = aggregate(segments, array().cast("array<string>"), resolve_segment)
    return when(array_contains(segments, ".."), resolved).otherwise(segments)


def visible_text(html: Column) -> Column:
    """Extract page text with one line per block element, stripping scripts, styles and comments."""
    text = regexp_replace(regexp_replace(html, _HIDDEN_CONTENT, ""), _BLOCK_TAG, "\n")
    text = regexp_replace(text, _OTHER_TAG, "")
    for entity, character in _ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    lines = transform(split(text, "\n"), lambda line: trim_spaces(line))
    return array_join(array_remove(lines, ""), "\n")


def trim_spaces(line: Column) -> Column:
    """Trim leading and trailing ASCII whitespace from a line."""
    return btrim(line, lit(" \t\r\v\f"))
