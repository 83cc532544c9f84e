"""URL parsing expressions. Each returns an empty string, never null, if the URL is null or has no ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?``, ``#`` or the end), lowercasing ASCII letters."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?``, ``#`` or the end)."""
    return _extract_url_part(url, 2)


def url_query(url: Column) -> Column:
    """Extract the query string (after the path's ``?``, up to ``#`` or the end)."""
    return _extract_url_part(url, 3)


def host_suffix(host: Column, n_labels: int = 1) -> Column:
    """Return a host's last ``n_labels`` labels without the port or trailing dot, e.g. ``org`` or ``example.org``."""
    return F.substring_index(
        F.regexp_replace(host, r"\.?(:[0-9]*)?\z", ""), ".", -n_labels
    )
