"""Remove NULs and HTML tags, extract links and count punctuation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailwinnow.functions.columns import null_to_empty

# Body of a regex character class: Unicode whitespace and the separators U+001C to U+001F.
WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Patterns for tags, remote images, URLs and symbols (the 32 ASCII punctuation characters).
TAG_PATTERN = r"<[^>\n]*>"
IMAGE_PATTERN = r"""<img[^>]+src=["'](https?://[^"']+)["']"""
URL_PATTERN = rf"https?://[^{WHITESPACE_CHARS}]+"
SYMBOL_PATTERN = r"\p{Punct}"

# If a tag or image fails to match, no match can start later in the same span. Consuming the span
# with a second alternative keeps matching linear on text with many unclosed brackets.
_TAG_OR_UNCLOSED_PATTERN = rf"(?=<)(?:{TAG_PATTERN}|(<[^>\n]*))"
_IMAGE_OR_PARTIAL_PATTERN = rf"{IMAGE_PATTERN}|<img[^>]*"


def strip_nul(text: Column | str) -> Column:
    """Remove all NUL (U+0000) characters."""
    return F.replace(null_to_empty(text), F.lit("\0"), F.lit(""))


def strip_html(text: Column | str) -> Column:
    """Remove single-line `<...>` tags. Entities and script bodies are preserved."""
    return F.regexp_replace(null_to_empty(text), _TAG_OR_UNCLOSED_PATTERN, "$1")


def tag_count(text: Column | str) -> Column:
    """Count the tags that `strip_html` removes."""
    unclosed = F.regexp_extract_all(
        null_to_empty(text), F.lit(_TAG_OR_UNCLOSED_PATTERN), 1
    )
    return (F.size(unclosed) - F.size(F.array_remove(unclosed, ""))).cast("long")


def to_plain_text(message: Column | str) -> Column:
    """Prepare a message as model input by removing NULs, then HTML tags."""
    return strip_html(strip_nul(message))


def image_links(text: Column | str) -> Column:
    """Extract quoted http(s) sources from lowercase `<img` tags, keeping order and duplicates."""
    return F.array_remove(
        F.regexp_extract_all(null_to_empty(text), F.lit(_IMAGE_OR_PARTIAL_PATTERN), 1),
        "",
    )


def url_count(text: Column | str) -> Column:
    """Count http(s) URLs. Each URL extends to the next whitespace character."""
    return F.regexp_count(null_to_empty(text), F.lit(URL_PATTERN)).cast("long")


def symbol_count(text: Column | str) -> Column:
    """Count ASCII punctuation characters."""
    return F.regexp_count(null_to_empty(text), F.lit(SYMBOL_PATTERN)).cast("long")


def symbol_ratio(text: Column | str) -> Column:
    """Return the fraction of code points that are ASCII punctuation, or 0 for empty text."""
    return symbol_count(text) / F.greatest(F.length(text), F.lit(1))


def clean_cell(cell: Column | str, prefer_links: bool = False) -> Column:
    """Strip NULs and tags from a cell, or replace it with its space-separated image links.

    By default the links replace the cell only when it has no complete tag, i.e. its image tags are
    unclosed or span multiple lines. With `prefer_links`, any cell with image links is replaced.
    """
    text = strip_nul(cell)
    links = image_links(text)
    use_links = text.contains("<img")
    if not prefer_links:
        use_links &= tag_count(text) == 0
    use_links &= F.size(links) > 0
    return F.when(use_links, F.array_join(links, " ")).otherwise(strip_html(text))
