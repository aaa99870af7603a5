"""Column expressions for parsing request headers, cookies and URLs."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    try_url_decode,
    when,
)

from portcullis import settings

# Matches tabs, line breaks and Unicode spaces, but not non-breaking spaces.
_SPACE = r"\p{javaWhitespace}"


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    # Use a case-insensitive collation because a lambda would disable whole-stage codegen.
    names = headers["name"].cast("array<string collate UTF8_LCASE>")
    return get(headers, array_position(names, name).cast("int") - 1)["value"]


def cookie_session(
    cookie: Column, prefix: str = settings.SESSION_COOKIE_PREFIX
) -> Column:
    """Extract the session ID from a Cookie header value.

    Return the value of the first cookie whose name starts with ``prefix`` (case-insensitive),
    truncated at a second equals sign. If any matching cookie has no equals sign, the header is
    malformed and the result is null.
    """
    name = rf"{_SPACE}*+{re.escape(prefix)}[^;=]*+"
    other_cookies = rf"(?:(?!{name})[^;]*+;)*+"
    # Trim whitespace from the value only when it is at the very end of the cookie.
    value = rf"(?>([^;=]*)(?:(?==)|(?<!{_SPACE})))[^;]*+"
    well_formed_cookies = rf"(?:;(?!{name}(?!=))[^;]*+)*+"
    return _regexp_extract_or_null(
        cookie, rf"(?i)\A{other_cookies}{name}={value}{well_formed_cookies}\z"
    )


def session_cookie(
    headers: Column, prefix: str = settings.SESSION_COOKIE_PREFIX
) -> Column:
    """Return the session ID from a request's first Cookie header, or null."""
    return cookie_session(header_value(headers, "cookie"), prefix)


def canonical_uri(
    uri: Column,
    query_string: Column,
    prefixes: Sequence[str] = settings.CATALOG_PREFIXES,
    mode_pattern: str = settings.PAGE_MODE_PATTERN,
) -> Column:
    """Normalize a request URI to ``path&mode``.

    All paths under one of ``prefixes`` map to the same page. The mode is the part of the query
    string that matches ``mode_pattern``, and is often empty.
    """
    page = uri
    for prefix in reversed(prefixes):
        page = when(uri.startswith(prefix), f"{prefix}...").otherwise(page)
    mode = regexp_extract(coalesce(query_string, lit("")), mode_pattern, 0)
    return concat(page, lit("&"), mode)


def search_term(params: Column, key: str = settings.PRODUCT_PARAMETER) -> Column:
    """Return the last non-empty raw value of a parameter whose name ends in ``key``, or null."""
    return _regexp_extract_or_null(params, rf"(?s)\A.*{re.escape(key)}=([^&]+)")


def query_parameters(params: Column) -> Column:
    """Parse non-empty query parameters into URL-decoded (``name``, ``value``) structs, in order."""

    def parse_param(param: Column) -> Column:
        parts = split(param, "=", 2)
        value = coalesce(get(parts, 1), lit(""))
        return struct(
            url_decoded(parts[0]).alias("name"), url_decoded(value).alias("value")
        )

    return transform(array_remove(split(params, "&"), ""), parse_param)


def url_decoded(text: Column) -> Column:
    """Decode plus signs and percent escapes once. Text with an invalid escape is left unchanged."""
    # The decoder replaces invalid UTF-8 with U+FFFD, so first mask any U+FFFD in the input.
    probe = try_url_decode(regexp_replace(text, "(?i)%EF%BF%BD|\ufffd", "?"))
    is_valid = ~text.rlike("%(?![0-9A-Fa-f]{2})") & ~probe.contains("\ufffd")
    return when(text.rlike("[%+]") & is_valid, try_url_decode(text)).otherwise(text)


def referer_path(referer: Column, origin: str = settings.SHOP_ORIGIN) -> Column:
    """Return the path of a referer URL, or null if the URL is not on ``origin``."""
    return _regexp_extract_or_null(referer, rf"\A{re.escape(origin)}(/[^?#]*)")


def header_fingerprint(names: Column) -> Column:
    """Join the ASCII-lowercased header names with commas, in the order sent.

    Cookie and Referer are excluded because their presence varies across one client's requests.
    """
    lowercased = transform(
        names,
        lambda name: translate(
            name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
        ),
    )
    return array_join(
        F.filter(lowercased, lambda name: ~name.isin("cookie", "referer")), ","
    )


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Extract the first capture group. Unlike ``regexp_extract``, return null on no match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)
