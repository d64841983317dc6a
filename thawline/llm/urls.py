"""Column expressions for parsing and normalizing URLs and extracting a page's declared aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Query parameters that track the visitor and do not affect page content.
_TRACKING_PARAM_PATTERN = (
    r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|phpsessid|jsessionid)(=|$)"
)
# Comments and scripts are matched only to skip them; the capture group holds a link or meta tag.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b).*?\shref\s*=\s*["']?\s*([^\s"']*)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^\s"']*)"""


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if none."""
    return F.translate(_extract_url_part(url, "://([^/?#]*)"), _UPPER, _UPPER.lower())


def extract_path(url: Column) -> Column:
    """Extract the path between the host and the next ``?`` or ``#``; empty if none."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    resolved = F.aggregate(
        F.split(F.substr(path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
    return F.when(path.contains("/."), resolved).otherwise(path)


def normalize_url(url: Column) -> Column:
    """Normalize a URL by removing its scheme, user info, default port, dot segments, tracking parameters and fragment.

    Returns null if the URL has no host.
    """
    host = F.regexp_replace(extract_host(url), r"^.*@|\.?(:80|:443)?\z", "")
    path = F.coalesce(
        F.nullif(_remove_dot_segments(extract_path(url)), F.lit("")), F.lit("/")
    )
    parameters = F.filter(
        F.split(_extract_url_part(url, r"^[^?#]*\?([^#]*)"), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(parameters, "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def infer_redirect_target(normalized_url: Column) -> Column:
    """Infer the conventional redirect target by removing a ``www.`` or ``m.`` prefix, index file and trailing slash."""
    return F.regexp_replace(
        normalized_url,
        r"^(?:www|m)\.(?=[^/]*\.)|/(?:index\.(?:html?|php))?(?=\?|\z)",
        "",
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to get an absolute URL."""
    origin, path = _extract_url_part(base, "(?s)^(.*?://[^/?#]*)"), extract_path(base)
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when((reference == "") | reference.startswith("#"), base)
        .when(reference.startswith("//"), F.concat(F.lit("http:"), reference))
        .when(reference.startswith("/"), F.concat(origin, reference))
        .when(reference.startswith("?"), F.concat(origin, path, reference))
        .otherwise(
            F.concat(
                origin, _extract_url_part(path, "(?s)^(.*)/"), F.lit("/"), reference
            )
        )
    )


def extract_declared_aliases(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        return F.replace(
            F.concat(
                _extract_url_part(tag, _CANONICAL_LINK_PATTERN),
                _extract_url_part(tag, _META_REFRESH_PATTERN),
            ),
            F.lit("&amp;"),
            F.lit("&"),
        )

    return F.array_remove(
        F.transform(
            F.regexp_extract_all(html, F.lit(_LINK_OR_META_PATTERN), 1), extract_target
        ),
        "",
    )
