"""Main text of web pages by templates deduced from pages of the same host.

A page is read as a sequence of elements and texts, each named by its path of
structural tags and class names. Those that occur on the same pages of a host
form an equivalence class; a fingerprint of these pages finds the classes without
bringing a host's pages together. Classes of several members that reach over most
pages are the host's template, so their texts are left out, whatever their markup
is called. What varies in the article's element, or in the whole page where there
is none, is the article. Menus, forms and comments are left out by their markup,
and so are parts beside the article that are named as notice, advert or the like.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import tables
from eventlens.storage import store

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)"
    # Only after = do quotes hold a value. Nothing is tried twice, so a tag that never ends costs no more.
    r"(?P<attributes>(?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Elements whose content is never text of the page.
_RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "svg", "object", "title"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt",
           "u", "var", "wbr"}
_STRUCTURE = {"html", "head", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside",
              "form", "menu", "dialog", "ul", "ol", "dl", "table", "figure", "button", "select", "fieldset"}
_ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "fieldset"}
# Words in class names, ids and roles of readers' comments, wherever they stand.
_COMMENTS = re.compile(r"(?:^|\s)(?:comments?|comments?-(?:list|area|section)|disqus_thread|respond)(?=$|\s)", re.I)
# Names of parts of the article, such as its header.
_OWN_NAMES = re.compile(r"(?:^|\s)(?:entry|post|article|content|story)(?=$|[\s_-])", re.I)
# Names of parts that stand inside an article's element without being part of it.
_INSERTS = re.compile(
    r"(?:^|\s)(?:ads?|adverts?|advertisement|adsbygoogle|sponsored|promo|sidebar|newsletter|(?:cookie-)?notice|share|sharing|"
    r"related(?:-(?:posts?|articles?|stories|links))?)(?=$|\s)", re.I)
# Words in class names, ids and roles of parts beside the article.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|"
    r"popup|modal|newsletter|subscribe|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|"
    r"masthead|comments?|disqus|respond|replies|reply|related|share|sharing|social|widget|toolbar|pagination|"
    r"pager|login|signup|search|complementary|contentinfo)(?=$|[\s_-])", re.I)


def _is_aside(tag: str, names: str, in_article: bool) -> bool:
    if tag in ("html", "body", "main", "article"):
        return False
    if tag in _ASIDE_TAGS or (tag == "header" and not in_article):
        return True
    if _COMMENTS.search(names) or (in_article and _INSERTS.search(names)):
        return True
    return not in_article and bool(_ASIDE_NAMES.search(names)) and not _OWN_NAMES.search(names)


class Page:
    """Texts of a page with the path of the element that holds each."""

    def __init__(self, html: str) -> None:
        self.paths: set[str] = set()
        self.above: list[int | None] = [None]  # by number of a structural element, the one that holds it
        blocks: list[tuple[str, int, list[str]]] = [("", 0, [])]
        open_elements: list[tuple[str, str, bool, int]] = [("", "", False, 0)]  # tag, path, aside, number
        position, size = 0, len(html)
        while position <= size:
            match = _MARKUP.search(html, position)
            start = match.start() if match else size
            if start > position and not open_elements[-1][2]:
                blocks[-1][2].append(unescape(html[position:start]))
            if not match:
                break
            position = match.end() if match.end() > match.start() else match.end() + 1
            tag = (match["tag"] or "").lower()
            if not tag:
                continue
            if tag in _RAW:
                if not match["end"] and not match["attributes"].endswith("/"):
                    close = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, position)
                    position = close.end() if close else size + 1
                continue
            if tag not in _STRUCTURE:
                if tag not in _INLINE:
                    blocks.append((open_elements[-1][1], open_elements[-1][3], []))
                continue
            if match["end"]:
                for depth in range(len(open_elements) - 1, 0, -1):
                    if open_elements[depth][0] == tag:
                        del open_elements[depth:]
                        break
                blocks.append((open_elements[-1][1], open_elements[-1][3], []))
                continue
            names = " ".join("".join(n) for n in _NAMES.findall(match["attributes"]))
            outer, above, aside, holder = open_elements[-1]
            inside = "/article" in above or "/main" in above
            aside = aside or _is_aside(tag, names, inside)
            own = re.sub(r"\d+", "0", ".".join([tag, *names.lower().split()]))
            path = f"{above}/{own.replace('/', '')}"
            # The parts of a page's body are judged each on its own.
            self.above.append(None if outer in ("", "html", "body") else holder)
            open_elements.append((tag, path, aside, len(self.above) - 1))
            blocks.append((path, len(self.above) - 1, []))
            if not aside:
                self.paths.add(path)
        joined = ((path, element, " ".join("".join(parts).split())) for path, element, parts in blocks if parts)
        self.texts = [(path, element, text) for path, element, text in joined if text]

    def sizes(self) -> dict[str, int]:
        """Characters of text in each element, all that it holds included."""
        sizes: dict[str, int] = defaultdict(int)
        for path, _, text in self.texts:
            length = len(text)
            while path:
                sizes[path] += length
                path = path.rpartition("/")[0]
        return sizes

    def text(self, slot: str, constant: set[int]) -> str:
        """Text below a slot without the template's elements, blocks parted by one space.

        An element belongs to the template if all its texts do. So a heading that articles
        share stays with the text it heads. In an article's element, a part must also be
        named as something else.
        """
        below, varied = slot + "/", set()
        fixed = [text_key(path, text) in constant for path, _, text in self.texts] if constant else [False] * len(self.texts)
        for (_, element, _), same in zip(self.texts, fixed):
            while not same and element is not None and element not in varied:
                varied.add(element)
                element = self.above[element]

        def drops(path: str, element: int) -> bool:
            named = not slot or _ASIDE_NAMES.search(re.sub("[/.]", " ", path[len(slot):]))
            return bool(named) and element not in varied

        return " ".join(t for (p, e, t), same in zip(self.texts, fixed) if (not slot or p == slot or p.startswith(below))
                        and not (same and drops(p, e)))


def text_key(path: str, text: str) -> int:
    """Number of a text at its place in the page."""
    return int.from_bytes(blake2b(f"{path}\n{text}".encode(errors="replace"), digest_size=8).digest(), signed=True)


def choose_slot(sizes: dict[str, int]) -> str:
    """Path of the element that holds the article, given text sizes by path.

    An article element is taken where there is one, then a main element;
    otherwise the whole page, since any part of it can hold article text.
    """
    for tag in ("article", "main"):
        named = [p for p in sizes if re.match(rf"{tag}(\.|$)", p.rpartition("/")[2]) and f"/{tag}" not in
                 p.rpartition("/")[0]]
        if named:
            return max(named, key=lambda p: (sizes[p], p))
    return ""


_TOKENS = "host string, path string, text_key long, pages long, vector long, seen long, chars long"
# A host with fewer different pages shows no template in its texts.
_LEAST_PAGES = 3


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements and texts of each host, summed within a batch.

    Texts have a ``text_key``, elements none. ``vector`` adds up a number for
    each page; ``seen`` has a bit for each, to tell pages from their copies.
    """
    for batch in batches:
        sums: dict[tuple[str, str | None, int | None], list[int]] = {}
        for host, page_key, html in zip(*(batch[c].to_pylist() for c in ("host", "page_key", "html"))):
            page = Page(html)
            sizes = page.sizes()
            tokens = [((host, path, None), sizes.get(path, 0)) for path in page.paths]
            tokens += [((host, None, key), 0) for key in {text_key(path, text) for path, _, text in page.texts}]
            number = page_key & 0x7FFFFFFF
            bit = 1 << (page_key >> 32) % 63
            for token, chars in tokens:
                entry = sums.setdefault(token, [0, 0, 0, 0])
                entry[0] += 1
                entry[1] += number
                entry[2] |= bit
                entry[3] += chars
        columns = list(zip(*((*key, *values) for key, values in sums.items()))) or [()] * 7
        types = [pa.string(), pa.string(), *[pa.int64()] * 5]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         [c.split()[0] for c in _TOKENS.split(", ")])


def _template(table: pa.Table) -> pa.Table:
    """The article's slot in a host's template, and the texts of the template."""
    rows = table.to_pylist()
    classes = Counter((r["pages"], r["vector"]) for r in rows)
    texts = [r["text_key"] for r in rows if r["text_key"] is not None and r["seen"].bit_count() >= _LEAST_PAGES
             and classes[r["pages"], r["vector"]] > 1]
    slot = choose_slot({r["path"]: r["chars"] for r in rows if r["path"] is not None})
    return pa.table({"host": [rows[0]["host"]], "slot": [slot],
                     "constant": pa.array([texts], pa.list_(pa.int64()))})


def templates(pages: DataFrame) -> DataFrame:
    """Template of each host, from rows ``(host, page_key, html)``."""
    found = pages.mapInArrow(_tokens, _TOKENS).groupBy("host", "path", "text_key").agg(
        F.sum("pages").alias("pages"), F.sum("vector").alias("vector"), F.bit_or("seen").alias("seen"),
        F.sum("chars").alias("chars"))
    # What few pages have is no template; without it, a host's tokens are no more than some pages hold.
    whole = pages.where("html != ''").groupBy("host").agg(F.count("*").alias("most"))
    common = found.join(whole, "host").where("2 * pages >= most").drop("most")
    return common.groupBy("host").applyInArrow(_template, "host string, slot string, constant array<long>")


def _texts(pages: pa.Array, slots: pa.Array, constants: pa.Array) -> pa.Array:
    made = []
    for html, slot, constant in zip(pages.to_pylist(), slots.to_pylist(), constants.to_pylist()):
        page = Page(html)
        if not slot or slot not in page.paths:
            slot = choose_slot(page.sizes())  # a page unlike the others of its host
        made.append(page.text(slot, set(constant or ())))
    return pa.array(made, pa.string())


def extract(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """Add the article's text of every whole page; pages without one get ''.

    Null pages count as empty, and pages without a host in their address share
    a template. Repeated rows repeat their result. A column already called
    ``into`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    site, slot, constant = tables.unused(pages, "site", "slot", "constant")
    keyed = pages.withColumn(site, host)
    slots = templates(keyed.select(F.col(site).alias("host"), F.xxhash64(html).alias("page_key"),
                                   tables.text_of(html).alias("html")))
    slots = store(slots, "templates").toDF(site, slot, constant)
    text = F.arrow_udf(_texts, "string")
    return (keyed.join(slots, site, "left").withColumn(into, text(tables.text_of(html), F.col(slot), F.col(constant)))
            .select(*[c for c in pages.columns if c != into], into))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every web page."""
    pages = tables.read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
