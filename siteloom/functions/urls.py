"""Column expressions for link URLs and site-relative paths."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteloom.functions.collections import evaluate_once
from siteloom.functions.text import (
    ascii_lower,
    count_occurrences,
    join_text,
    empty_to_null,
    null_to_empty,
    trim_space,
)

HOME_PAGE = "index.html"

# Extensions that a gallery opens in its viewer. They are case-sensitive and must be at the end of the URL.
VIEWER_EXTENSIONS = ("jpg", "gif", "png", "mp4")
# Image and video file extensions, matched case-insensitively.
MEDIA_EXTENSIONS = ("jpg", "jpeg", "gif", "png", "webp", "mp4")

_EXTERNAL_URL_PREFIX = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:|//)"
# Matches a '.' segment, or a '..' segment together with the preceding directory (none at the root).
_DOT_SEGMENT = r"(?:/\.|(?:/(?!\.\.?/)[^/]*+|^)/\.\.)(?=/)"


def is_page(path: Column) -> Column:
    """Return whether the path is an HTML page."""
    return path.endswith(".html")


def is_style_sheet(path: Column) -> Column:
    """Return whether the path is a CSS style sheet."""
    return path.endswith(".css")


def is_media_file(path: Column) -> Column:
    """Return whether the path is an image or video file."""
    return path.rlike(rf"(?i)\.(?:{'|'.join(MEDIA_EXTENSIONS)})\z")


def opens_in_viewer(href: Column) -> Column:
    """Return whether a gallery opens this link in its image viewer instead of navigating to it."""
    return reduce(
        or_, [href.endswith(f".{extension}") for extension in VIEWER_EXTENSIONS]
    )


def is_anchor_to(href: Column, element_id: Column) -> Column:
    """Return whether ``href`` is exactly '#' followed by ``element_id``; false if either is null."""
    return F.coalesce(href == join_text("#", element_id), F.lit(False))


def is_navigable(href: Column, menu_id: Column) -> Column:
    """Return whether a menu link has a destination: it is not null, '', '#' or an anchor to the menu itself."""
    return ~null_to_empty(href).isin("", "#") & ~is_anchor_to(href, menu_id)


def opens_new_window(target: Column) -> Column:
    """Return whether a link's target attribute opens a new window."""
    return target.eqNullSafe("_blank")


def link_disposition(target: Column) -> Column:
    """Map a link's target attribute to 'new_window' or 'same_window'."""
    return F.when(opens_new_window(target), "new_window").otherwise("same_window")


def external_host(href: Column) -> Column:
    """Extract the lowercase host, without user info or port, of an HTTP(S) or protocol-relative URL; otherwise null."""
    authority = F.regexp_extract(href, r"(?i)^(?:https?:)?//([^/?#]*)", 1)
    return empty_to_null(
        ascii_lower(
            F.regexp_replace(F.substring_index(authority, "@", -1), r":[0-9]*\z", "")
        )
    )


def extract_fragment(href: Column) -> Column:
    """Return everything after the first '#' of the trimmed URL, or '' if there is no fragment."""
    return F.regexp_extract(trim_space(href), r"(?s)#(.*)", 1)


def resolve_in_site(base_path: Column, url: Column) -> Column:
    """Resolve ``url`` against the file ``base_path`` to a site-relative file path (RFC 3986).

    The query and fragment are dropped, a directory resolves to its index page, and excess '..' stops at the site root.
    No percent-decoding or case folding is applied. External URLs return null.
    """

    def resolve_path(path: Column) -> Column:
        resolved = evaluate_once(
            _to_absolute_path(base_path, path), _normalize_file_path
        )
        return F.when(path == "", base_path).when(
            ~path.rlike(_EXTERNAL_URL_PREFIX), resolved
        )

    return evaluate_once(strip_query_and_fragment(url), resolve_path)


def strip_query_and_fragment(url: Column) -> Column:
    """Trim the URL and remove its query string and fragment."""
    return F.substring_index(F.substring_index(trim_space(url), "#", 1), "?", 1)


def escapes_site_root(base_path: Column, url: Column) -> Column:
    """Return whether resolving an internal ``url`` against ``base_path`` would traverse above the site root."""

    def update_depth(depth: Column, segment: Column) -> Column:
        return (
            F.when((depth < 0) | (segment == "."), depth)
            .when(segment == "..", depth - 1)
            .otherwise(depth + 1)
        )

    segments = F.split(
        F.substr(_to_absolute_path(base_path, strip_query_and_fragment(url)), F.lit(2)),
        "/",
    )
    return url.contains("..") & (F.aggregate(segments, F.lit(0), update_depth) < 0)


def relative_url(base_path: Column, target: Column) -> Column:
    """Return the shortest relative URL from the file ``base_path`` to the file ``target``."""
    base_parts = F.split(base_path, "/")
    target_parts = F.split(target, "/")
    directories = [
        F.slice(segments, 1, F.size(segments) - 1)
        for segments in (base_parts, target_parts)
    ]
    matches = F.array_append(
        F.zip_with(*directories, lambda left, right: left.eqNullSafe(right)), False
    )
    first_mismatch = F.array_position(matches, False).cast("int")
    target_suffix = F.array_join(
        F.slice(target_parts, first_mismatch, F.size(target_parts)), "/"
    )
    path = F.concat(
        F.repeat(F.lit("../"), F.size(base_parts) - first_mismatch), target_suffix
    )
    # Prepend './' if the start of the path would otherwise be trimmed or parsed as the root or a scheme.
    return F.regexp_replace(path, rf"^(?=[/\s]|{_EXTERNAL_URL_PREFIX})", "./")


def _to_absolute_path(base_path: Column, path: Column) -> Column:
    base_dir = F.left(
        base_path, F.length(base_path) - F.length(F.substring_index(base_path, "/", -1))
    )
    return F.when(path.startswith("/"), path).otherwise(join_text("/", base_dir, path))


def _normalize_file_path(path: Column) -> Column:
    """Convert an absolute path to a site-relative file path. Each pass removes dot segments; most paths need none."""
    terminated_path = F.when(
        path.endswith("/.") | path.endswith("/.."), join_text(path, "/")
    ).otherwise(path)
    return F.aggregate(
        F.array_repeat(F.lit(0), count_occurrences(path, "/.")),
        terminated_path,
        lambda acc, _: F.regexp_replace(acc, _DOT_SEGMENT, ""),
        lambda acc: F.concat(
            F.substr(acc, F.lit(2)), F.when(acc.endswith("/"), HOME_PAGE).otherwise("")
        ),
    )


def is_safe_path(path: Column) -> Column:
    """Return whether a path stays under the site root, with no empty or '..' segments. False for null."""
    delimited_path = join_text("/", null_to_empty(path), "/")
    return ~delimited_path.contains("//") & ~delimited_path.contains("/../")
