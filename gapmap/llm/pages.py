"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their DOM trees are aligned by simple tree matching and merged into
one tree, the host's wrapper, which records for every node how much text it holds and how often that
text changes from page to page. Constant nodes are template. Of the nodes whose text varies, those in
the part of the tree that holds most of it are the content; menus, adverts and the like never are.

Trees are merged wherever pages happen to lie, and the merged trees again, so a host of any size needs
only its wrapper in memory.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmap.llm.urls import canonical_host

#: Elements whose text never belongs to an article.
SKIPPED = set("head title nav footer aside form button select option textarea dialog menu iframe object svg".split())
#: Elements that run through the text of a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Words in a class, id or role that mark what surrounds an article.
AROUND = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice popup promo promoted "
    "related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may follow such a word in a class, as in `share-buttons`, and words before it that make it
#: mean the opposite or something else, as in `has-sidebar`.
PARTS = set("area bar block box button buttons container form group inner item items link links list section slot title unit wrap wrapper".split())
PARTS |= set("article articles content header main post posts primary stories story text top".split()) | AROUND
REMARKS = set("has is no not with without".split())
#: An element that a new one of the same group ends, if it was left open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXT_BLOCKS = {"p", *HEADINGS}
#: Elements nested deeper than this count as part of the one at this depth.
DEPTH = 100

#: Share of pages with the same text in a node from which the node is template, and pages needed to tell.
CONSTANT, ENOUGH_PAGES = 0.5, 4
#: Share of the varying text that the part of the tree with the content must hold.
MOST = 0.6

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _marks_surroundings(names: str) -> bool:
    """Whether a class, id or role says that an element surrounds the article."""
    for name in names.lower().split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        first = next((i for i, word in enumerate(words) if word in AROUND), None)
        if first is not None and PARTS.issuperset(words[first + 1 :]) and REMARKS.isdisjoint(words[:first]):
            return True
    return False


def _tokens(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """(text, the tag or comment after it) from start to end. A tag that is never closed ends the text."""
    at, last, token = 0, page.rfind(">") + 1, None
    for token in _TOKEN.finditer(page, 0, last):  # up to there every tag finds an end, so none is searched in vain
        yield page[at : token.start()], token
        at = token.end()
    cut_off = token and (token[0].startswith("<!--") and not token[0].endswith("-->") or token[1] and not re.search(r"</\w+\s*>$", token[0]))
    yield "" if cut_off and at == last else re.split(r"<[a-zA-Z/!?]", page[at:], maxsplit=1)[0], None


def read_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """(path of elements, text) of every block of text in page order, without what surrounds articles."""
    path: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # tag, label, whether it is outside every article, or inside one
    opened: Counter[str] = Counter()
    words: list[str] = []

    def block() -> Iterator[tuple[tuple[str, ...], str]]:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text and not path[-1][2]:
            yield tuple(label for _, label, _, _ in path[1 : DEPTH + 1]), text

    def close() -> str:
        opened[path[-1][0]] -= 1
        return path.pop()[0]

    for text, token in _tokens(page):
        words.append(text)
        if token is None:
            break
        closing, tag = token.group(2), (token.group(3) or "").lower()
        if not tag or tag in INLINE:
            words.append(" " if tag == "br" else "")
            continue
        yield from block()
        if closing:
            if opened[tag]:
                while close() != tag:
                    pass
        elif tag not in VOID:
            while path[-1][0] in TEXT_BLOCKS or path[-1][0] in ENDS.get(tag, ()):
                close()
            names = " ".join("".join(found) for found in _NAMES.findall(token.group(4)))
            _, _, around, inside = path[-1]
            around |= tag in SKIPPED or tag == "header" and not inside or tag not in ("html", "body", "article", "main") and _marks_surroundings(names)
            path.append((tag, f"{tag} {re.sub('[0-9]+', '', names)}".strip(), around, inside or tag in ("article", "main")))
            opened[tag] += 1
    yield from block()


# A tree node is [label, children, pages, characters, checksum of its own text, pages with that text].


def page_tree(blocks: list[tuple[tuple[str, ...], str]]) -> list:
    """Tree of a page's text; siblings with the same label are one node."""
    root = ["", [], 1, 0, 0, 1]
    for path, text in blocks:
        node = root
        for label in path:
            child = next((c for c in node[1] if c[0] == label), None)
            if child is None:
                child = [label, [], 1, 0, 0, 1]
                node[1].append(child)
            node = child
        node[3] += len(text)
        node[4] = zlib.crc32(text.encode(), node[4])
    return root


def match_trees(left: list, right: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: most nodes that pair up in order, and which children of both roots do."""
    if left[0] != right[0]:
        return 0, []
    rows, columns = left[1], right[1]
    gains = [[match_trees(a, b)[0] for b in columns] for a in rows]
    best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i in range(len(rows)):
        for j in range(len(columns)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gains[i][j])
    pairs, i, j = [], len(rows), len(columns)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1] + 1, pairs[::-1]


def merge_trees(wrapper: list, other: list) -> list:
    """Adds another tree to the wrapper, node by matching node."""
    _, pairs = match_trees(wrapper, other)
    matched = dict((j, i) for i, j in pairs)
    children = list(wrapper[1])
    for j, child in enumerate(other[1]):
        if j in matched:
            merge_trees(children[matched[j]], child)
        else:
            wrapper[1].append(child)
    wrapper[2] += other[2]
    wrapper[3] += other[3]
    if wrapper[4] == other[4]:
        wrapper[5] += other[5]
    elif other[5] > wrapper[5]:
        wrapper[4:] = other[4:]
    return wrapper


def content_paths(wrapper: list) -> set[tuple[str, ...]]:
    """Paths of the nodes whose text varies, in the part of the tree that holds most of it.

    That part is a whole article, or else the whole main element, where the page has one. Headings and
    paragraphs that stand beside the way to it belong to it. Inside an article, copies may share much of
    their text: only what all pages share is template there, and headings never are.
    """

    def tag(node: list) -> str:
        return node[0].partition(" ")[0]

    def varying(node: list, inside: bool) -> int:
        constant = node[2] >= ENOUGH_PAGES and node[5] >= (1 if inside else CONSTANT) * node[2]
        return 0 if constant else node[3]

    def total(node: list, inside: bool) -> int:
        inside = inside or tag(node) == "article"
        return varying(node, inside) + sum(total(child, inside) for child in node[1])

    way = [(wrapper, (), False)]  # node, path, whether it is in an article
    while way[-1][0][1]:
        part, path, inside = way[-1]
        child = max(part[1], key=lambda c: total(c, inside))
        if not child[1] or total(child, inside) < MOST * total(part, inside):
            break
        way.append((child, (*path, child[0]), inside or tag(child) == "article"))
    tags = [tag(node) for node, _, _ in way]
    end = next((tags.index(name) for name in ("article", "main") if name in tags), len(way) - 1)
    below = [way[end]]
    for node, path, inside in way[:end]:
        below += [(child, (*path, child[0]), inside) for child in node[1] if tag(child) in TEXT_BLOCKS]
    found, titles = set(), set()
    while below:
        node, at, inside = below.pop()
        if varying(node, inside):
            found.add(at)
        elif inside and tag(node) in HEADINGS:
            titles.add(at)
        below += [(child, (*at, child[0]), inside or tag(child) == "article") for child in node[1]]
    return found | titles if found else found


def _merge(rows: DataFrame, by: list[str]) -> DataFrame:
    def merge(table: pa.Table) -> pa.Table:
        wrapper = None
        for tree in table["tree"]:
            tree = json.loads(tree.as_py())
            wrapper = tree if wrapper is None else merge_trees(wrapper, tree)
        return table.slice(0, 1).set_column(table.column_names.index("tree"), "tree", pa.array([json.dumps(wrapper)]))

    return rows.groupBy(*by).applyInArrow(merge, rows.schema)


def extract_articles(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Adds `text`, the main text of every page, replacing a column of that name.

    Character references are decoded, white space inside a block is one space, and blocks are joined by
    an empty line in page order. A null page has no text. Pages without host are a host of their own. A
    page that shares no content node with its host's wrapper is judged by its own tree.
    """
    source = F.col(f"`{html_column}`")
    host = canonical_host(F.col(f"`{url_column}`"))

    def wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees: dict[str, list] = {}
            for name, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                tree = page_tree(list(read_blocks(page.as_py() or "")))
                trees[name] = merge_trees(trees[name], tree) if name in trees else tree
            part = [zlib.crc32(json.dumps(tree).encode()) % 256 for tree in trees.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(trees), pa.string()), pa.array(part, pa.int32()), pa.array(list(map(json.dumps, trees.values())), pa.string())], ["_host", "part", "tree"])

    partial = pages.select(host.alias("_host"), source.alias("html")).mapInArrow(wrappers, "_host string, part int, tree string")
    merged = _merge(_merge(partial, ["_host", "part"]), ["_host"]).select("_host", F.col("tree").alias("_tree"))

    known: dict[str, set] = {}

    @F.arrow_udf("string")
    def article(sources: pa.Array, trees: pa.Array) -> pa.Array:
        texts = []
        for page, tree in zip(sources, trees.to_pylist()):
            blocks = list(read_blocks(page.as_py() or ""))
            if tree not in known:
                if len(known) > 10_000:
                    known.clear()
                known[tree] = content_paths(json.loads(tree)) if tree else set()
            chosen = [text for path, text in blocks if path in known[tree]]
            if blocks and not chosen:
                own = content_paths(page_tree(blocks))
                chosen = [text for path, text in blocks if path in own]
            texts.append("\n\n".join(chosen))
        return pa.array(texts, pa.string())

    own, tree = ("_" * (1 + max(map(len, pages.columns))) + name for name in ("host", "tree"))  # names that no column has
    known_hosts = merged.select(F.col("_host").alias(own), F.col("_tree").alias(tree))
    return pages.withColumn(own, host).join(known_hosts, own, "left").withColumn("text", article(source, F.col(tree))).drop(own, tree)
