"""Per-page HTML extraction: charset decoding, title, outlinks and main-text blocks.

One pass of the standard library's ``html.parser`` per page yields the title,
the ``<a href>`` links in document order and the text blocks used by the
classifier in :mod:`crawlframe.functions.boilerplate`. Script and style
contents and comments are never read as markup.
"""

from __future__ import annotations

import codecs
import re
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

_META_CHARSET = re.compile(rb"""<meta[^>]+charset\s*=\s*["']?\s*([A-Za-z0-9_.:-]+)""", re.I)
_CT_CHARSET = re.compile(r"""charset\s*=\s*["']?\s*([A-Za-z0-9_.:-]+)""", re.I)
_ASCII_WS = " \t\n\r\f"

# Elements whose start and end tags end the text block before them.
BLOCK_TAGS = frozenset(
    "article aside blockquote body caption center dd div dl dt fieldset footer form h1 h2 h3 h4 h5 h6 header "
    "legend li main nav ol p pre section table td th tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is never page text.
SKIP_TAGS = frozenset("script style select textarea".split())
# Unicode white space; str.split() would add the separators U+001C to U+001F.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def charset_of(content_type: str | None, payload: bytes) -> str:
    """Charset from the Content-Type parameter, else a ``<meta charset>``, else UTF-8."""
    declared = _CT_CHARSET.search(content_type or "")
    meta = _META_CHARSET.search(payload)
    for name in (declared and declared.group(1), meta and meta.group(1).decode("ascii", "replace")):
        try:
            b"a\xff".decode(name or "", "replace")  # refuses unknown names, codecs that aren't for text or don't replace
            return codecs.lookup(name).name
        except (LookupError, TypeError, ValueError):
            continue
    return "utf-8"


def decode_payload(payload: bytes, content_type: str | None) -> str:
    """Payload bytes as text; undecodable bytes become U+FFFD."""
    return payload.decode(charset_of(content_type, payload), "replace")


class Block(NamedTuple):
    """A run of text between block tags; ``linked`` counts its characters inside links."""

    text: str
    heading: bool
    linked: int


class PageParser(HTMLParser):
    """Collects the first title, the hrefs of ``<a>`` elements and text blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title: str | None = None
        self._title_parts: list[str] | None = None
        self.hrefs: list[str] = []
        self._blocks: list[tuple[list[tuple[str, int]], bool]] = []
        self._parts: list[tuple[str, int]] = []
        self._skip: str | None = None
        self._heading = self._after_br = False
        self._link = 0
        #: For every link whether it has an end tag, and the number of the block where it starts.
        self._links: list[tuple[bool, int]] = [(False, -1)]

    def _end_block(self):
        if self._parts:
            self._blocks.append((self._parts, self._heading))
            self._parts = []
        self._after_br = False

    def handle_starttag(self, tag, attrs):
        if tag == "title" and self.title is None and self._title_parts is None:
            self._title_parts = []
            self.set_cdata_mode("title")
        elif tag == "a":
            self.hrefs += [value for name, value in attrs if name == "href" and value is not None][:1]
            self._link = len(self._links)  # a new link ends the one before
            self._links.append((False, len(self._blocks)))
        elif self._skip:
            return
        elif tag in SKIP_TAGS or tag == "title":
            self._skip = tag
            if tag in ("textarea", "title"):
                self.set_cdata_mode(tag)
        elif tag == "br":
            if self._after_br:
                self._end_block()
            else:
                self._parts.append((" ", self._link))
                self._after_br = True
        elif tag in BLOCK_TAGS:
            self._end_block()
            self._heading = self._heading or tag in HEADING_TAGS

    def handle_startendtag(self, tag, attrs):
        if tag not in SKIP_TAGS and tag != "title":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "title" and self._title_parts is not None:
            self._end_title()
        elif tag == self._skip:
            self._skip = None
        elif tag == "a":
            if self._link:
                self._links[self._link] = (True, self._links[self._link][1])
            self._link = 0
        elif tag in BLOCK_TAGS and not self._skip:
            self._end_block()
            self._heading = self._heading and tag not in HEADING_TAGS

    def _end_title(self):
        self.title = unescape("".join(self._title_parts)).strip(_ASCII_WS)
        self._title_parts = None

    def handle_data(self, data):
        if self._title_parts is not None:
            self._title_parts.append(data)
        elif not self._skip:
            self._after_br = self._after_br and WHITE_SPACE.fullmatch(data) is not None
            self._parts.append((data, self._link))

    def close(self):
        super().close()
        if self._title_parts is not None:
            self._end_title()
        self._end_block()

    @property
    def blocks(self) -> list[Block]:
        """All blocks with text, in page order, white space folded.

        A link without an end tag ends with the block where it starts.
        """
        found = []
        for number, (parts, heading) in enumerate(self._blocks):
            text, linked, spaced, last = [], 0, True, False
            for part, link in parts:
                part = WHITE_SPACE.sub(" ", part)
                part = part[1:] if spaced and part.startswith(" ") else part
                if part:
                    closed, start = self._links[link]
                    last = closed or start == number
                    linked += len(part) * last
                    spaced = part.endswith(" ")
                    text.append(part)
            whole = "".join(text)
            if spaced and whole:
                whole, linked = whole[:-1], linked - last
            if whole:
                found.append(Block(whole, heading, linked))
        return found


def parse_page(text: str) -> PageParser:
    p = PageParser()
    p.feed(text)
    p.close()
    return p


# --- Link resolution (RFC 3986 section 5) ---------------------------------

_URI_RE = re.compile(r"^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$", re.S)


def _split(uri: str):
    m = _URI_RE.match(uri)
    if m is None:
        return None
    scheme, auth, path, query, frag = m.groups()
    has_auth = uri[len(scheme) + 1 if scheme else 0:].startswith("//")
    return scheme, (auth if has_auth else None), path, query, frag


def remove_dot_segments(path: str) -> str:
    """RFC 3986 section 5.2.4."""
    inp = path
    out: list[str] = []
    while inp:
        if inp.startswith("../"):
            inp = inp[3:]
        elif inp.startswith("./"):
            inp = inp[2:]
        elif inp.startswith("/./"):
            inp = "/" + inp[3:]
        elif inp == "/.":
            inp = "/"
        elif inp.startswith("/../"):
            inp = "/" + inp[4:]
            if out:
                out.pop()
        elif inp == "/..":
            inp = "/"
            if out:
                out.pop()
        elif inp in (".", ".."):
            inp = ""
        else:
            start = 1 if inp.startswith("/") else 0
            nxt = inp.find("/", start)
            if nxt < 0:
                out.append(inp)
                inp = ""
            else:
                out.append(inp[:nxt])
                inp = inp[nxt:]
    return "".join(out)


def _merge(base_auth, base_path: str, ref_path: str) -> str:
    if base_auth is not None and base_path == "":
        return "/" + ref_path
    i = base_path.rfind("/")
    return (base_path[: i + 1] if i >= 0 else "") + ref_path


def _unparse(scheme, auth, path, query, frag) -> str:
    s = ""
    if scheme is not None:
        s += scheme + ":"
    if auth is not None:
        s += "//" + auth
    s += path
    if query is not None:
        s += "?" + query
    if frag is not None:
        s += "#" + frag
    return s


def _bad_brackets(auth) -> bool:
    if auth is None:
        return False
    return auth.count("[") != auth.count("]") or ("[" in auth and auth.find("[") > auth.find("]"))


def resolve(base: str, ref: str) -> str | None:
    """Resolve ``ref`` against ``base`` (RFC 3986 section 5.2.2); ``None`` to skip the link.

    References with a scheme but no ``//`` (``mailto:``, ``javascript:``,
    ``tel:``) are returned as written. A reference whose authority has an
    unmatched ``[`` is skipped.
    """
    r = _split(ref)
    if r is None:
        return None
    r_scheme, r_auth, r_path, r_query, r_frag = r
    if _bad_brackets(r_auth):
        return None
    if r_scheme is not None:
        if r_auth is None:
            return ref
        return _unparse(r_scheme, r_auth, remove_dot_segments(r_path), r_query, r_frag)
    b = _split(base or "")
    if b is None:
        return ref
    b_scheme, b_auth, b_path, b_query, _ = b
    if r_auth is not None:
        return _unparse(b_scheme, r_auth, remove_dot_segments(r_path), r_query, r_frag)
    if r_path == "":
        return _unparse(b_scheme, b_auth, b_path, r_query if r_query is not None else b_query, r_frag)
    if r_path.startswith("/"):
        path = remove_dot_segments(r_path)
    else:
        path = remove_dot_segments(_merge(b_auth, b_path, r_path))
    return _unparse(b_scheme, b_auth, path, r_query, r_frag)


def outlinks(hrefs: list[str], base: str) -> list[str]:
    """Resolved, non-empty links in document order, repeats kept."""
    out = []
    for h in hrefs:
        h = h.strip(_ASCII_WS)
        if not h:
            continue
        try:
            u = resolve(base, h)
        except Exception:  # one malformed href skips that link only
            u = None
        if u is not None:
            out.append(u)
    return out
