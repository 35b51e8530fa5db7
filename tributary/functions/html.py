"""Small HTML readers used inside tasks (standard library parser, one page at a time)."""

from __future__ import annotations

from html.parser import HTMLParser


class _Links(HTMLParser):
    """First link of each ``item`` element inside ``container`` elements."""

    def __init__(self, container: str, item: str):
        super().__init__(convert_charrefs=True)
        self.container, self.item = container, item
        self.depth = 0
        self.in_item = False
        self.taken = False
        self.link: list | None = None
        self.found: list[tuple[str, str | None]] = []

    def handle_starttag(self, tag, attrs):
        if tag == self.container:
            self.depth += 1
        elif self.depth and tag == self.item:
            self.in_item, self.taken = True, False
        elif self.depth and self.in_item and tag == "a" and not self.taken and self.link is None:
            self.link = [dict(attrs).get("href"), []]

    def handle_endtag(self, tag):
        if tag == "a" and self.link is not None:
            self.found.append(("".join(self.link[1]).strip(), self.link[0]))
            self.link, self.taken = None, True
        elif tag == self.item:
            self.in_item = False
        elif tag == self.container and self.depth:
            self.depth -= 1

    def handle_data(self, data):
        if self.link is not None:
            self.link[1].append(data)


def first_links(html: str | None, container: str, item: str) -> list[tuple[str, str | None]]:
    """``(text, href)`` of the first link in each item of each container."""
    if not html:
        return []
    p = _Links(container, item)
    p.feed(html)
    p.close()
    return p.found


class _Text(HTMLParser):
    """Text of the first element matching each (tag, class) target."""

    def __init__(self, targets: dict[str, tuple[str, str | None]]):
        super().__init__(convert_charrefs=True)
        self.targets = targets
        self.open: dict[str, int] = {}
        self.text: dict[str, list[str]] = {}
        self.done: set[str] = set()

    def handle_starttag(self, tag, attrs):
        cls = dict(attrs).get("class")
        for name, (t, c) in self.targets.items():
            if name in self.done:
                continue
            if name in self.open and tag == t:
                self.open[name] += 1
            elif name not in self.open and tag == t and (c is None or (cls and c in cls.split())):
                self.open[name] = 1
                self.text[name] = []

    def handle_endtag(self, tag):
        for name in list(self.open):
            if tag == self.targets[name][0]:
                self.open[name] -= 1
                if self.open[name] == 0:
                    del self.open[name]
                    self.done.add(name)

    def handle_data(self, data):
        for name in self.open:
            self.text[name].append(data)


def field_texts(html: str | None, targets: dict[str, tuple[str, str | None]]) -> dict[str, str | None]:
    """Trimmed text of each named target, or None when the page has no such element."""
    if not html:
        return {k: None for k in targets}
    p = _Text(targets)
    p.feed(html)
    p.close()
    return {k: (" ".join("".join(p.text[k]).split()) if k in p.text else None) for k in targets}
