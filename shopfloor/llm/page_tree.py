"""Web pages as trees of blocks, and the alignment of two such trees."""

from __future__ import annotations

import re
from html import unescape

import xxhash

#: Elements whose content is never text of the page.
_OPAQUE = "script|style|title|textarea|select|button|iframe|noscript|template|svg|object|canvas|audio|video|xmp|noembed"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_OPAQUE})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    | <(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)
    | ([^<]+|<)""",
    re.I | re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""(?<![\w:-])(class|id|role|itemprop|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

#: Elements that start a block of text; all others are part of a line.
_BLOCKS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: An element that these start in ends at the next one of the same kind.
_SIBLINGS = {name: frozenset(group.split()) for group in ("li", "dt dd", "tr", "td th") for name in group.split()}
_CONTAINERS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}
_ASIDE = frozenset("nav aside footer form menu dialog search".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
#: Words that name a part beside the main text if a class or id is one, or starts or ends with one.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments commentlist "
    "consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice outbrain pagination "
    "popup promo promoted promotion related replies respond share sharing sidebar signup skip social sponsor sponsored "
    "subscribe taboola toolbar widget".split()
)
#: Elements nested deeper than this hang on their ancestor at this depth.
_DEPTH = 200


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(text)} if text else {}


def _named_aside(names: list[str]) -> bool:
    for name in names:
        parts = re.split(r"[-_]+", name.lower())
        if parts[0] in _ASIDE_NAMES or parts[-1] in _ASIDE_NAMES:
            return True
    return False


class Page:
    """The blocks of a page in reading order, on a tree of its block elements.

    ``blocks`` holds ``(node, text, link characters)``. Node 0 is the page.
    """

    def __init__(self, html: str):
        self.parent, self.label, self.aside, self.core = [0], ["page"], [False], [0]
        self.blocks: list[tuple[int, str, int]] = []
        self._read(html)

    def _add(self, parent: int, name: str, attributes: str) -> int:
        found, node = _attributes(attributes), len(self.parent)
        role, names = found.get("role", "").lower(), f"{found.get('class', '')} {found.get('id', '')}".split()
        core = 2 if name == "article" or found.get("itemprop", "").lower() == "articlebody" else int(name == "main" or role == "main")
        aside = (
            name in _ASIDE or role in _ASIDE_ROLES or "hidden" in found
            or _named_aside(names[:1] if core == 2 else names)
            or name == "header" and not self._inside(parent, 1)  # that of the page, not of the article
            or name == "article" and self._inside(parent, 2)  # a reader's comment
        )
        self.parent.append(parent)
        self.label.append(f"{name}.{names[0]}" if names else name)
        self.aside.append(aside)
        self.core.append(core)
        if core and not aside and not any(self.core[1:node]):  # what holds the main text is not beside it
            while parent:
                self.aside[parent] = False
                parent = self.parent[parent]
        return node

    def _inside(self, node: int, core: int) -> bool:
        while node:
            if self.core[node] >= core:
                return True
            node = self.parent[node]
        return False

    def _read(self, html: str) -> None:
        stack, opened, pieces, linked, link = [("page", 0)], {}, [], 0, False
        skipped, depth = "", 0  # an inline element beside the text, and how many of its name are open

        def flush() -> None:
            nonlocal linked, link
            text = " ".join("".join(pieces).split())
            if text:
                self.blocks.append((stack[-1][1], text, linked))
            pieces.clear()
            linked, link = 0, False

        def close(name: str) -> None:
            while True:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    return

        for token in _TOKEN.finditer(html):
            text = token[8]
            if text is not None:
                if not skipped:
                    text = unescape(text)
                    pieces.append(text)
                    linked += len(text.strip()) if link else 0
                continue
            name = (token[3] or token[6] or "").lower()
            if not name:
                continue
            ends = bool(token[2] or token[5])
            if name not in _BLOCKS:
                if skipped:
                    depth += (name == skipped) * (-1 if ends else 1)
                    skipped = skipped if depth else ""
                elif name == "br":
                    pieces.append(" ")
                elif name in ("a", "span", "small", "ins"):
                    link = not ends if name == "a" else link
                    found = _attributes(token[4] or token[7])
                    if _named_aside(f"{found.get('class', '')} {found.get('id', '')}".split()):
                        skipped, depth = name, 1
                continue
            skipped = ""
            flush()
            if ends:
                if opened.get(name):
                    close(name)
                continue
            if stack[-1][0] == "p":
                close("p")
            if name in _SIBLINGS:
                for open_name, _ in reversed(stack):
                    if open_name in _SIBLINGS[name]:
                        close(open_name)
                        break
                    if open_name in _CONTAINERS[name] or open_name == "page":
                        break
            if name != "hr":
                node = self._add(stack[-1][1], name, token[4] or token[7]) if len(stack) < _DEPTH else stack[-1][1]
                stack.append((name, node))
                opened[name] = opened.get(name, 0) + 1
        flush()

    def main_blocks(self) -> list[tuple[int, str]]:
        """Blocks that may be main text: those of the article, or else of the main
        part, or else of the whole page without lists of links."""
        cut, core = self.aside[:], self.core[:]
        for node in range(1, len(cut)):  # parents come first
            cut[node] |= cut[self.parent[node]]
            core[node] = max(core[node], core[self.parent[node]])
        kept = [block for block in self.blocks if not cut[block[0]]]
        best = max((core[node] for node, _, _ in kept), default=0)
        return [(node, text) for node, text, linked in kept if core[node] >= best and (best or 2 * linked <= len(text))]

    def shape(self, used: list[int]) -> tuple[str, dict[int, int]]:
        """The tree above the ``used`` nodes, as text, and the place of each of them in it.

        Neighbours of one form are one place: a list has the same shape however
        long it is. Each place is written as its depth and label, parents first.
        """
        live = {0}
        for node in used:
            while node not in live:
                live.add(node)
                node = self.parent[node]
        order = sorted(live)
        below: dict[int, list[int]] = {node: [] for node in order}
        for node in order[1:]:
            below[self.parent[node]].append(node)
        form: dict[int, int] = {}
        for node in reversed(order):
            kinds = [form[child] for child in below[node]]
            kinds = [kind for i, kind in enumerate(kinds) if not i or kind != kinds[i - 1]]
            form[node] = xxhash.xxh3_64_intdigest(f"{self.label[node]} {kinds}")
        places, lines, todo = {}, [], [([0], 0)]
        while todo:  # each entry is a run of nodes of one form
            run, depth = todo.pop()
            places.update(dict.fromkeys(run, len(lines)))
            lines.append(f"{depth} {self.label[run[0]]}")
            groups: list[list[int]] = []
            columns = [self._runs(below[node], form) for node in run]
            for same in zip(*columns):
                groups.append([node for part in same for node in part])
            todo.extend((group, depth + 1) for group in reversed(groups))
        return "\n".join(lines), places

    @staticmethod
    def _runs(nodes: list[int], form: dict[int, int]) -> list[list[int]]:
        runs: list[list[int]] = []
        for node in nodes:
            if runs and form[runs[-1][0]] == form[node]:
                runs[-1].append(node)
            else:
                runs.append([node])
        return runs


def _tree(shape: str) -> tuple[list[str], list[list[int]], list[int]]:
    labels, below, parents, path = [], [], [], []
    for place, line in enumerate(shape.split("\n")):
        depth, label = line.split(" ", 1)
        del path[int(depth) :]
        parents.append(path[-1] if path else -1)
        if path:
            below[path[-1]].append(place)
        path.append(place)
        labels.append(label)
        below.append([])
    return labels, below, parents


def align(shape: str, reference: str) -> list[int]:
    """For each place of ``shape``, a number that equal places of other shapes share.

    Simple tree matching finds the largest set of pairs that keeps labels, parents
    and the order of siblings. A matched place has the number of its partner in
    ``reference``; any other a negative one made from the place above and its label.
    """
    labels, below, parents = _tree(shape)
    others, below_others, _ = _tree(reference)
    tables: dict[tuple[int, int], list[list[int]]] = {}

    def size(a: int, b: int) -> int:
        if labels[a] != others[b]:
            return 0
        if (a, b) not in tables:
            table = [[0] * (len(below_others[b]) + 1)]
            for child in below[a]:
                last, row = table[-1], [0]
                for j, other in enumerate(below_others[b]):
                    row.append(max(last[j + 1], row[j], last[j] + size(child, other)))
                table.append(row)
            tables[a, b] = table
        return tables[a, b][-1][-1] + 1

    partner, todo = {}, [(0, 0)] if size(0, 0) else []
    while todo:
        a, b = todo.pop()
        partner[a] = b
        table, i, j = tables[a, b], len(below[a]), len(below_others[b])
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((below[a][i], below_others[b][j]))
    slots: list[int] = []
    for place, label in enumerate(labels):
        above = slots[parents[place]] if place else 0
        slots.append(partner.get(place, -1 - (xxhash.xxh3_64_intdigest(f"{above} {label}") >> 1)))
    return slots
