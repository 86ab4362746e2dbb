"""URL column functions, all native Spark expressions (no Python UDF).

* ``authority`` / ``authority_tld`` - the legacy CDX-route columns: the text
  after a lower-case scheme and ``://`` up to the next ``/``, and its last
  dotted label. Upper-case schemes, ports and queries make them empty.
* ``host`` / ``host_tld`` - the proper host: userinfo and port removed,
  brackets of an IPv6 literal removed, lower-cased.
* ``canonical_url`` - a normalised spelling for grouping captures of one
  resource (scheme and host case, default ports, dot segments, escapes).

``parse_url`` is not used: it throws on spaces under ANSI mode and keeps the
host's case, and ``try_parse_url`` returns NULL for hosts with underscores or
non-ASCII characters, which would silently drop links.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def authority(url) -> Column:
    """Lower-cased text between a leading ``[a-z]+://`` and the next ``/``; '' otherwise."""
    return F.lower(F.regexp_extract(_c(url), r"^[a-z]+://([^/]*)", 1))


def authority_tld(url) -> Column:
    """Last dotted label of :func:`authority` when it is 2+ of ``[a-z0-9-]`` at the end."""
    return F.regexp_extract(authority(url), r"\.([a-z0-9-]{2,})$", 1)


def host(url) -> Column:
    """Host of a URL: after ``//`` up to ``/ ? #``, minus userinfo and port, lower-cased.

    An IPv6 literal loses its brackets (``'[::1]:80'`` gives ``'::1'``); an
    unclosed bracket or a URL without ``//`` gives ''.
    """
    u = _c(url)
    auth = F.regexp_extract(u, r"//([^/?#]*)", 1)
    no_user = F.regexp_replace(auth, r"^.*@", "")
    bracketed = F.when(
        F.instr(no_user, "]") > 0,
        F.regexp_extract(no_user, r"^\[([^\]]*)\]", 1),
    ).otherwise(F.lit(""))
    plain = F.substring_index(no_user, ":", 1)
    h = F.when(no_user.startswith("["), bracketed).otherwise(plain)
    return F.when(F.instr(u, "//") > 0, F.lower(h)).otherwise(F.lit(""))


def link_host(url) -> Column:
    """:func:`host` of a link target; '' unless ``//`` starts it or follows its scheme, as in script links."""
    return F.when(_c(url).rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:)?//"), host(url)).otherwise(F.lit(""))


def last_label(name) -> Column:
    """Text after the last '.' of ``name``; '' when there is no '.'."""
    n = _c(name)
    return F.when(F.instr(n, ".") > 0, F.substring_index(n, ".", -1)).otherwise(F.lit(""))


def host_tld(url) -> Column:
    return last_label(host(url))


def _upper_percent_escapes(s: Column) -> Column:
    parts = F.split(s, "%", -1)
    fixed = F.transform(
        parts,
        lambda p, i: F.when(
            (i > 0) & p.rlike(r"^[0-9a-fA-F]{2}"),
            F.concat(F.upper(F.substring(p, 1, 2)), F.substring(p, 3, 1 << 30)),
        ).otherwise(p),
    )
    return F.array_join(fixed, "%")


def remove_dot_segments(path) -> Column:
    """RFC 3986 section 5.2.4 for an absolute path, as a fold over its segments."""
    p = _c(path)
    segs = F.split(p, "/", -1)
    n = F.size(segs)

    def step(acc, i):
        seg = F.element_at(segs, i)
        last = i == n
        popped = F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc)
        after_dotdot = F.when(last, F.concat(popped, F.array(F.lit("")))).otherwise(popped)
        after_dot = F.when(last, F.concat(acc, F.array(F.lit("")))).otherwise(acc)
        return (
            F.when(seg == "..", after_dotdot)
            .when(seg == ".", after_dot)
            .otherwise(F.concat(acc, F.array(seg)))
        )

    folded = F.aggregate(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
        F.array().cast("array<string>"),
        lambda acc, i: F.when(i <= n, step(acc, i)).otherwise(acc),
    )
    return F.when(n <= 1, p).otherwise(F.concat(F.lit("/"), F.array_join(folded, "/")))


def canonical_url(url) -> Column:
    """Canonical spelling of a URL; URLs without ``://`` are returned unchanged.

    Lower-cases scheme and host, drops a trailing '.' of the host, userinfo,
    the default port (80 for http, 443 for https) and the fragment; an empty
    path becomes '/'; dot segments are removed; percent escapes get upper-case
    hex digits. Path case, query text and parameter order are kept.
    """
    u = _c(url)
    scheme = F.lower(F.substring_index(u, "://", 1))
    rest = F.substring(u, F.instr(u, "://") + 3, 1 << 30)
    auth = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    after = F.substring(rest, F.length(auth) + 1, 1 << 30)
    path = F.regexp_extract(after, r"^([^?#]*)", 1)
    query = F.regexp_extract(after, r"^[^?#]*(\?[^#]*)", 1)
    hostport = F.regexp_replace(auth, r"^.*@", "")
    h = F.regexp_extract(hostport, r"^(\[[^\]]*\]|[^:]*)", 1)
    port = F.substring(hostport, F.length(h) + 1, 1 << 30)
    h = F.regexp_replace(F.lower(h), r"\.$", "")
    default_port = ((scheme == "http") & (port == ":80")) | ((scheme == "https") & (port == ":443"))
    port = F.when(default_port, F.lit("")).otherwise(port)
    path = F.when(path == "", F.lit("/")).otherwise(remove_dot_segments(path))
    rebuilt = F.concat(scheme, F.lit("://"), h, port, path, query)
    return F.when(F.instr(u, "://") > 0, _upper_percent_escapes(rebuilt)).otherwise(u)


def url_scheme_is(url, scheme: str) -> Column:
    """True when the URL's scheme equals ``scheme`` in any case."""
    s = scheme.lower() + ":"
    return F.lower(F.substring(_c(url), 1, len(s))) == s
