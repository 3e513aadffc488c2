"""Column expressions that clean and interpret raw card text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run where the data is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mis-encoded currency signs seen in captured pages and their repairs.
MOJIBAKE_REPAIRS = [("Â£", "£"), ("â‚¬", "€")]

# Currency codes accepted when given explicitly.
KNOWN_CURRENCIES = ["USD", "EUR", "GBP"]

# Currency signs tested in this fixed priority order when no code is given.
CURRENCY_SIGNS = [("£", "GBP"), ("€", "EUR"), ("$", "USD")]

DEFAULT_CURRENCY = "USD"

# Every character Unicode (and Python's str.split) treats as white space:
# Java's Unicode \s plus the information separators U+001C to U+001F.
_WHITE_SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# An optional minus, digits, and an optional fraction; \d matches any Unicode digit.
_NUMBER = r"(?U)-?\d+(?:\.\d+)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Repair mis-encoded signs, collapse white space runs to one space, trim; empty is null."""
    text = _col(c).cast("string")
    for bad, good in MOJIBAKE_REPAIRS:
        text = F.replace(text, F.lit(bad), F.lit(good))
    text = F.trim(F.regexp_replace(text, _WHITE_SPACE_RUN, " "))
    return F.nullif(text, F.lit(""))


def parse_price(c: Column | str, scale: int = 6) -> Column:
    """First signed decimal number of the cleaned text after deleting commas; locale is ignored.

    '12,50' is 1250, '1.299,99' is 1.29999, '.99' is 99, '£-5' is -5, '-£5' is 5 and 'free' is null.
    """
    compact = F.replace(clean_text(c), F.lit(","), F.lit(""))
    number = F.regexp_extract(compact, _NUMBER, 0)
    return F.nullif(number, F.lit("")).try_cast(f"decimal(38,{scale})")


def normalize_currency(code: Column | str, price_text: Column | str) -> Column:
    """An explicit USD, EUR or GBP in any case wins; else the price text's sign; else USD.

    The sign priority is fixed (pound, then euro, then dollar), not positional, and
    any other explicit code, such as JPY, is disregarded.
    """
    explicit = F.upper(clean_text(code))
    price = F.coalesce(clean_text(price_text), F.lit(""))
    result = F.when(explicit.isin(*KNOWN_CURRENCIES), explicit)
    for sign, currency in CURRENCY_SIGNS:
        result = result.when(price.contains(sign), F.lit(currency))
    return result.otherwise(F.lit(DEFAULT_CURRENCY))


def normalize_availability(c: Column | str) -> Column:
    """Map free stock text to a status by substring.

    Matching is by substring on purpose, so 'not available' and 'not in stock'
    become in_stock; blank text is unknown; anything else keeps its lower-cased
    text with spaces as underscores.
    """
    text = F.lower(clean_text(c))
    return (
        F.when(text.isNull(), F.lit("unknown"))
        .when(text.contains("out of stock") | text.contains("unavailable"), F.lit("out_of_stock"))
        .when(text.contains("in stock") | text.contains("available"), F.lit("in_stock"))
        .otherwise(F.replace(text, F.lit(" "), F.lit("_")))
    )


def url_path(url: Column | str) -> Column:
    """The path part of a URL (RFC 3986 appendix B split)."""
    return F.regexp_extract(_col(url), r"^(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)", 1)


def id_from_url(url: Column | str) -> Column:
    """Last path segment that is neither empty nor index.html; null when there is none."""
    segments = F.filter(F.split(url_path(url), "/", -1), lambda s: (s != "") & (s != "index.html"))
    return F.when(_col(url).isNull() | (_col(url) == ""), F.lit(None).cast("string")).otherwise(
        F.try_element_at(segments, F.lit(-1))
    )


def id_from_href(href: Column | str) -> Column:
    """Last segment of a raw link after trailing slashes are removed; query and fragment kept."""
    return F.substring_index(F.regexp_replace(_col(href), "/+$", ""), "/", -1)


def category_from_url(url: Column | str) -> Column:
    """Last non-empty segment of a URL's path, hyphens as spaces, each word capitalized.

    Words are runs of letters, as Python's str.title() sees them, so '4k' becomes '4K'.
    """
    segments = F.filter(F.split(url_path(url), "/", -1), lambda s: s != "")
    last = F.replace(F.try_element_at(segments, F.lit(-1)), F.lit("-"), F.lit(" "))
    # Split into alternating letter runs and other runs, capitalize the letter runs.
    pieces = F.regexp_extract_all(last, F.lit(r"(?U)(\p{L}+|[^\p{L}]+)"), 1)
    titled = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"(?U)^\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.array_join(titled, "")


def archive_file_name(index: Column | str, page_type: Column | str, url: Column | str) -> Column:
    """'<index, at least 3 digits>_<page type>_<slug>.html' for an archived page.

    The slug is the URL path (else the host) with runs outside a-zA-Z0-9 as '_',
    trimmed of '_', lower-cased, 'page' if empty, cut to 80 characters.
    """
    path = F.btrim(url_path(url), F.lit("/"))
    host = F.regexp_extract(_col(url), r"^(?:[^:/?#]+:)?//([^/?#]*)", 1)
    source = F.when(path != "", path).when(host != "", host).otherwise(F.lit("page"))
    slug_raw = F.regexp_replace(source, "[^a-zA-Z0-9]+", "_")
    slug = F.lower(F.btrim(slug_raw, F.lit("_")))
    slug = F.substring(F.when(slug == "", F.lit("page")).otherwise(slug), 1, 80)
    return F.concat(F.format_string("%03d", _col(index)), F.lit("_"), _col(page_type), F.lit("_"), slug, F.lit(".html"))
