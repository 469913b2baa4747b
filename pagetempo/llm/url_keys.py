"""SURT-style sort keys for URLs. Reversing the host keeps a domain's URLs together in a sorted index."""

import hashlib
import re
import string
from urllib.parse import quote

URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"(?P<host>[^/?#]*?)\.?(?P<port>:\d*)?(?=[/?#]|$)(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)
DEFAULT_PORTS = (None, ":", ":80", ":443")
MAX_KEY_LENGTH = 400


def escape_url(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters. A null or empty URL becomes `about:blank`."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def url_key(url: str | None) -> str:
    """`https://www.Blog.example.com/A/?b=1&a=2#top` gives `com,example,blog)/a?a=2&b=1`.

    The key is ASCII without spaces. The end of an overlong one is replaced by a hash of the whole.
    """
    host, port, path, query = URL_PATTERN.match(escape_url(url).lower()).groups()
    host_key = ",".join(reversed(host.split("."))) + (
        "" if port in DEFAULT_PORTS else port
    )
    key = f"{host_key}){path.rstrip('/') or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )
    return (
        key
        if len(key) <= MAX_KEY_LENGTH
        else key[:MAX_KEY_LENGTH] + hashlib.sha1(key.encode()).hexdigest()
    )


def capture_key(url: str | None, page_id: int | str | None) -> str:
    """Return the prefix of a capture's index line. Including the id lets one URL's captures span multiple blocks."""
    return f"{url_key(url)} {'-' if page_id is None else page_id} "


def key_prefixes(scope: str, url: str | None, page_id: int | None) -> list[str]:
    """Return the key prefixes for a lookup scope: `capture`, `url`, `host`, or `domain` (including subdomains)."""
    if scope == "capture":
        return [capture_key(url, page_id)]
    key = url_key(url)
    host = key.partition(")")[0]
    return {
        "url": [f"{key} "],
        "host": [f"{host})"],
        "domain": [f"{host})", f"{host},"],
    }[scope]
