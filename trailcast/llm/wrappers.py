"""Main text of web pages by wrappers inferred from the pages of a host.

A page is read as a stream of text blocks with their paths of open tags; known surroundings
such as menus and footers are left out.  The streams of a host are aligned one after
another into a wrapper: texts that its pages share, in the same order, are the template,
and between them texts that differ become slots, repeated or optional where pages differ in
number.  A page's main text is what its article or main element holds.  Without one, it is all
text of the elements that have some in the slots, so words that pages share stay in their article.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.llm.urls import url_host
from trailcast.operators.relational import sized_broadcast
from trailcast.session import ship_package

MOST_TEXTS = 500_000  # up to so many texts in all templates these are broadcast, beyond that joined
GROUP = 64  # about so many streams of a host are aligned in one group
LEAST_PAGES = 3  # so many pages with different main text must share a text of the template

# Tags that stay inside a block of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
# Tags and words in class or id that mark surroundings.
AROUND_TAGS = set("head title nav header footer aside form button select menu dialog noscript iframe template svg "
                  "object".split())
# This is not asked of tags that hold a whole page or article, nor of words that say what an element has.
WHOLE_TAGS = set("html body main article".split())
AROUND_WORDS = re.compile(r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo|nav\w*|menu|breadcrumbs?|header|footer|sidebar|"
                          r"comments?|respond|replies|cookies?|consent|notice|newsletter|subscribe|popup|modal|share|social|"
                          r"related|widget)(?=$|[\s_-])(?!-(?:enabled|on|off|open|active|visible)\b)", re.I)
ADVERT_WORDS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo)(?=$|[\s_-])", re.I)
_SKIPPED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<\?.*?\?>|<[!?][^>]*>", re.S | re.I)
# Quotes hold a value only right after its equals sign.
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*)(?:>|\Z)""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_ARTICLE = re.compile(r"(?:^|/)(?:article|main)(?:[./]|$)")
_VOID = set("area base col embed hr input link meta param source track".split())
_CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
           "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}


def _marks(attributes: str) -> str:
    """Class, id and role of a tag."""
    return " ".join(v.strip("\"'") for v in _NAMED.findall(attributes))


class Block(NamedTuple):
    """A text, the path of its open block tags, and the number of the element around its own."""

    path: str
    words: str
    parent: int


def blocks(page: str | None) -> Iterator[Block]:
    """The blocks of text in page order, without adverts inside of them."""
    page = _SKIPPED.sub(" ", page or "")
    path: list[str] = []
    opened: list[int] = []  # where each open element starts
    text: list[str] = []
    advert: list[str] = []  # open inline tags from an advert's on
    at = 0

    def block() -> Iterator[Block]:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        advert.clear()
        if words:
            yield Block("/".join(path), words, opened[-2] if len(opened) > 1 else -1)

    for m in _TAG.finditer(page):
        if not advert:
            text.append(page[at:m.start()])
        at = m.end()
        closing, name, rest = m[1], m[2].lower(), m[3]
        if name in INLINE:
            if closing:
                if name in advert:
                    del advert[len(advert) - 1 - advert[::-1].index(name):]
            elif name not in _VOID and (advert or ADVERT_WORDS.search(_marks(rest))):
                advert.append(name)
            text.append(" " * (name == "br"))
            continue
        yield from block()
        names = [step.partition(".")[0] for step in path]
        if closing:
            if name in names:
                keep = len(names) - 1 - names[::-1].index(name)
                del path[keep:], opened[keep:]
        elif name not in _VOID:
            while names and names[-1] in _CLOSES.get(name, ()) or names[-1:] == ["p"]:
                path.pop()
                opened.pop()
                names.pop()
            marks = _marks(rest)
            opened.append(m.start())
            path.append(f"{name}.{re.sub('[/.]', '-', marks)}" if marks else name)
    if not advert:
        text.append(page[at:])
    yield from block()


@lru_cache(10_000)
def _is_around(path: str) -> bool:
    for step in path.split("/"):
        tag, _, marks = step.partition(".")
        if tag in AROUND_TAGS or tag not in WHOLE_TAGS and AROUND_WORDS.search(marks):
            return True
    return False


def main_blocks(page: str | None) -> Iterator[Block]:
    """The page's blocks outside of known surroundings."""
    return (block for block in blocks(page) if not _is_around(block.path))


def tags(path: str) -> str:
    """The path without class, id and role, which may differ on every page."""
    return re.sub(r"\.[^/]*", "", path)


def digest(path: str, words: str) -> str:
    """Stands for a text at a path of tags."""
    return blake2b(f"{tags(path)}\n{words}".encode("utf-8", "replace"), digest_size=8).hexdigest()


class Part(NamedTuple):
    """Part of a wrapper: a text that ``pages`` pages share, or a slot if ``text`` is empty.

    Written as ``path#text:pages`` or ``path``, then ``+`` if it repeats and ``?`` if it is optional.
    """

    path: str
    text: str = ""
    pages: int = 0
    repeats: bool = False
    optional: bool = False

    @classmethod
    def read(cls, token: str) -> Part:
        bare = token.rstrip("+?")
        path, _, text = bare.partition("#")
        text, _, pages = text.partition(":")
        return cls(path, text, int(pages or 0), "+" in token[len(bare):], token.endswith("?"))

    def __str__(self) -> str:
        return self.path + f"#{self.text}:{self.pages}" * bool(self.text) + "+" * self.repeats + "?" * self.optional


def fold(stream: list[str]) -> list[str]:
    """The stream with equal parts folded into the first, marked ``+``."""
    return [token + "+" * (n > 1) for token, n in Counter(stream).items()]


def page_stream(page: str | None) -> list[str]:
    """The page as a wrapper that fits only itself."""
    return fold([str(Part(tags(path), digest(path, words), 1)) for path, words, _ in main_blocks(page)])


def _shared(left: list[Part], right: list[Part]) -> list[tuple[int, int]]:
    """Positions of the most texts that both have in the same order."""
    at = {part.text: j for j, part in enumerate(right) if part.text}
    pairs = [(i, at[part.text]) for i, part in enumerate(left) if part.text in at]
    ends: list[int] = []  # by length, the lowest position in ``right`` where a run of it ends
    runs: list[int] = []  # and the pair that ends there
    before = []
    for n, (_, j) in enumerate(pairs):
        k = bisect_left(ends, j)
        ends[k:k + 1], runs[k:k + 1] = [j], [n]
        before.append(runs[k - 1] if k else -1)
    found, n = [], runs[-1] if runs else -1
    while n >= 0:
        found.append(pairs[n])
        n = before[n]
    return found[::-1]


def _differing(left: list[Part], right: list[Part]) -> list[Part]:
    """Parts between two shared texts: one slot for each path that both have, else the parts of the one that has it."""
    both = {part.path for part in left} & {part.path for part in right}
    order: list[tuple[str, str]] = []
    found: dict[tuple[str, str], tuple[list[Part], list[Part]]] = {}
    for side, parts in enumerate((left, right)):
        at = 0
        for part in parts:
            key = part.path, "" if part.path in both else part.text
            if key not in found:
                found[key] = [], []
                order.insert(at, key)
                at += 1
            elif not found[key][side]:
                at = max(at, order.index(key) + 1)
            found[key][side].append(part)
    out = []
    for path, text in order:
        sides = found[path, text]
        parts = sides[0] + sides[1]
        repeats = max(map(len, sides)) > 1 or any(part.repeats for part in parts)
        optional = path not in both or any(part.optional for part in parts)
        out.append(Part(path, text, max(part.pages for part in parts) if text else 0, repeats, optional))
    return out


def _aligned(left: list[Part], right: list[Part]) -> list[Part]:
    out, i, j = [], 0, 0
    for a, b in _shared(left, right):
        x, y = left[a], right[b]
        out += _differing(left[i:a], right[j:b])
        out.append(Part(x.path, x.text, x.pages + y.pages, x.repeats or y.repeats, x.optional or y.optional))
        i, j = a + 1, b + 1
    return out + _differing(left[i:], right[j:])


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper widened so that it also fits ``stream``.

    Texts that both have stay.  Between them differing texts at a path become its slot;
    parts that only one of the two has become optional, marked ``?``, and a part that
    repeats in either becomes repeated.
    """
    return [*map(str, _aligned([*map(Part.read, wrapper)], [*map(Part.read, stream)]))]


def template(wrapper: list[str]) -> list[str]:
    """Digests of the wrapper's own texts; what fewer than ``LEAST_PAGES`` pages share counts as a slot."""
    return [part.text for part in map(Part.read, wrapper) if part.pages >= LEAST_PAGES]


def main_text(page: str | None, shared: set[str]) -> str:
    """All text in the page's article or main element.  Without one: the text in the slots, and what
    of the template stands beside it in the same element."""
    found = list(main_blocks(page))
    article = [block for block in found if _ARTICLE.search(block.path)]
    if not article and shared:
        slots = {place for place, block in enumerate(found) if digest(block.path, block.words) not in shared}
        around = {found[place].parent for place in slots} - {-1}
        found = [block for place, block in enumerate(found) if place in slots or block.parent in around]
    return "\n\n".join(block.words for block in article or found)


def infer_wrappers(pages: DataFrame, host: str = "host", page: str = "html") -> DataFrame:
    """``host``, its ``wrapper`` and the digests of its ``template``.

    Pages of equal main blocks count once.  Streams are aligned in rounds: each aligns groups
    of about ``GROUP`` streams or wrappers of a host, until one wrapper is left.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("array<string>")
    def stream(texts: pa.Array) -> pa.Array:
        return pa.array([page_stream(t.as_py()) for t in texts], pa.list_(pa.string()))

    def merged(table: pa.Table) -> pa.Table:
        streams = sorted(table.column("stream").to_pylist(), key=lambda s: (-len(s), s))
        wrapper = [*map(Part.read, streams[0])]
        for other in streams[1:]:
            wrapper = _aligned(wrapper, [*map(Part.read, other)])
        return pa.table({"host": table.column("host")[:1], "pieces": table.column("pieces")[:1],
                         "stream": pa.array([[*map(str, wrapper)]], pa.list_(pa.string()))})

    in_groups = lambda n: F.ceil(n / GROUP).cast("long")
    streams = pages.select(F.col(host).alias("host"), stream(F.col(page)).alias("stream")).distinct().checkpoint()
    large = streams.groupBy("host").count().where(F.col("count") > GROUP).checkpoint()
    most = large.agg(F.max("count")).first()[0] or 1
    wrappers = streams.join(sized_broadcast(large), "host", "left").select(
        "host", F.coalesce("count", F.lit(1)).alias("pieces"), "stream")
    while True:
        wrappers = (wrappers.withColumn("pieces", in_groups(F.col("pieces")))
                    .withColumn("piece", F.pmod(F.xxhash64("stream"), F.col("pieces"))).groupBy("host", "pieces", "piece")
                    .applyInArrow(merged, "host string, pieces long, stream array<string>"))
        if most <= GROUP:
            break
        most = -(-most // GROUP)

    @F.arrow_udf("array<string>")
    def shared(found: pa.Array) -> pa.Array:
        return pa.array([template(w.as_py()) for w in found], pa.list_(pa.string()))

    return wrappers.select("host", F.col("stream").alias("wrapper"), shared(F.col("stream")).alias("template"))


def extract(df: DataFrame, url: str = "url", page: str = "html", out: str = "text") -> DataFrame:
    """``df`` with the main text of each page: blocks in page order, joined by empty lines.

    Null and empty pages, and pages without main text, give an empty text.  Pages without a
    host have no template.  An existing column ``out`` is replaced.
    """
    ship_package(df.sparkSession)
    hosted = df.withColumn("_host", url_host(url))
    wrappers = infer_wrappers(hosted.where("_host != ''"), "_host", page)
    templates = wrappers.select(F.col("host").alias("_host"), F.col("template").alias("_template")).where(
        F.size("_template") > 0).checkpoint()

    @F.arrow_udf("string")
    def text(pages: pa.Array, shared: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), set(s.as_py() or ())) for p, s in zip(pages, shared)], pa.string())

    size = templates.agg(F.sum(F.size("_template"))).first()[0] or 0
    return (hosted.join(F.broadcast(templates) if size <= MOST_TEXTS else templates, "_host", "left")
            .withColumn(out, text(F.col(page), F.col("_template"))).drop("_host", "_template"))
