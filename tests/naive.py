"""Single-document reference implementations of the parsers, built on the standard library."""

import base64
import binascii
import re
from html.parser import HTMLParser
from xml.etree.ElementTree import ParseError, XMLPullParser

RSS_FIELDS = ("link", "guid", "title", "description", "pubDate", "source")


class _VisibleTextParser(HTMLParser):
    HIDDEN = ("script", "style", "ix:hidden", "xbrli:xbrl")

    def __init__(self):
        super().__init__()
        self.pieces, self.hidden = [], 0

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in self.HIDDEN
        self.pieces.append(" ")

    def handle_endtag(self, tag):
        self.hidden -= tag in self.HIDDEN and self.hidden > 0
        self.pieces.append(" ")

    def handle_comment(self, data):
        self.pieces.append(" ")

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        if not self.hidden:
            self.pieces.append(data)


class _ParagraphParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.texts, self.open = [], []

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            self.texts.append("")
            self.open = [name for name in self.open if name != "p"]
        if tag not in ("br", "img", "meta", "hr"):
            self.open.append(tag)

    def handle_endtag(self, tag):
        if tag == "p" and tag in self.open:
            self.open.remove(tag)
        elif tag in self.open:
            while self.open.pop() != tag:
                pass

    def handle_data(self, data):
        if "p" in self.open and self.open[-1] not in ("script", "style"):
            self.texts[-1] += data


class FigureParser(HTMLParser):
    """Extract each numeric inline XBRL fact's concept and value using a stack of open elements."""

    def __init__(self, text):
        super().__init__()
        self.open, self.figures = [], []
        self.feed(text)

    def handle_starttag(self, tag, attrs):
        if tag == "ix:nonfraction":
            self.open.append(dict(attrs, text=""))

    def handle_data(self, data):
        for element in self.open:
            element["text"] += "".join(data.split())

    def handle_endtag(self, tag):
        if tag == "ix:nonfraction" and self.open:
            element = self.open.pop()
            number_format = element.get("format", "")
            text = element["text"]
            text = (
                text.replace(".", "").replace(",", ".")
                if "comma" in number_format
                else text
            )
            text = "0" if "zero" in number_format else text.replace(",", "")
            number = f"{element.get('sign', '')}{text}e{element.get('scale', 0)}"
            is_number = re.fullmatch(r"-?[\d.]+e-?\d+", number)
            self.figures.append(
                (element.get("name"), float(number) + 0 if is_number else None)
            )


def extract_visible_text(raw: str) -> str:
    parser = _VisibleTextParser()
    parser.feed(raw)
    parser.close()
    return " ".join("".join(parser.pieces).split())


def extract_paragraphs(page: str) -> str | None:
    parser = _ParagraphParser()
    parser.feed(page)
    parser.close()
    return "\n".join(filter(None, map(str.strip, parser.texts))) or None


def parse_rss_items(text: str | None) -> list[tuple]:
    """Escape bare ampersands and return each RSS item's fields, stopping at the first XML error."""
    ampersand_pattern = (
        r"(?s)(<!\[CDATA\[.*?\]\]>)|&(?!(?:amp|lt|gt|quot|apos|#\d+|#x[0-9a-fA-F]+);)"
    )
    parser, items = XMLPullParser(), []
    try:
        parser.feed(
            re.sub(ampersand_pattern, lambda match: match[1] or "&amp;", text or "")
        )
        for _, element in parser.read_events():
            if element.tag == "item":
                children = map(element.find, RSS_FIELDS)
                items.append(
                    tuple(c if c is None else "".join(c.itertext()) for c in children)
                )
    except ParseError:
        pass
    return items


def decode_submission_contents(data: bytes) -> list[bytes | None]:
    """Return the decoded body of each document in a submission, with None for malformed ones."""

    def take_until(lines: list[str], terminator: str) -> list[str]:
        return lines[: lines.index(terminator)]

    def decode_body(lines: list[str]) -> bytes | None:
        try:
            body = take_until(lines[lines.index("<TEXT>") + 1 :], "</TEXT>")
            first, *rest = [line for line in body if line.strip()] or [""]
            if first.startswith("begin-base64 "):
                return base64.b64decode(
                    "".join(take_until(rest, "====")), validate=True
                )
            if first.startswith("begin "):
                return b"".join(map(binascii.a2b_uu, take_until(rest, "end")))
            return "".join(f"{line}\n" for line in body).encode()
        except ValueError:
            return None

    documents = re.sub("\r\n?", "\n", data.decode(errors="ignore")).split(
        "\n<DOCUMENT>"
    )[1:]
    return [
        decode_body(document.partition("\n</DOCUMENT>")[0].split("\n"))
        for document in documents
    ]
