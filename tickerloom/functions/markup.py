"""Text extraction from HTML and SGML.

Markup is stripped with regular expressions in the JVM. Python runs on Arrow batches for the two
things regexes cannot do: decoding named HTML entities and tracking open elements.
"""

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, regexp_replace, when

from tickerloom.execution import with_column_once
from tickerloom.functions.text import collapse_whitespace, map_texts

# Matches everything between a tag's name and its '>'. Quoted values may contain '>'. An
# unterminated tag matches to the end of the text, where a scan must stop, not retry each later '<'.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""

# Patterns for each kind of markup, without the leading '<'. Valid in both Java and Python.
_END = r"(?!.)"
_COMMENT = rf"!--.*?(?:-->|{_END})"
_DECLARATION = rf"!\[CDATA\[.*?(?:\]\]>|{_END})|[!?][^>]*+>"
_OPENER = "[!?]|/?[a-z]"
_XBRL_BLOCKS = ("ix:hidden", "xbrli:xbrl")


def _start_tag_pattern(name: str) -> str:
    return rf"(?:{name})(?=[\s/>]){ATTRIBUTES}(?<!/)>"


def _code_element_pattern(name: str) -> str:
    return rf"{_start_tag_pattern(name)}.*?(?:</{name}(?=[\s/>])[^<>]*+>|{_END})"


def _flat_block_pattern(name: str) -> str:
    """Build a pattern for an entire XBRL block that has no nested block of the same name."""
    content = rf"(?:[^<]++|<(?!/?{name}[\s/>])(?:{_NON_CONTENT_MARKUP}|/?[a-z]{ATTRIBUTES}|[!?].*+)?+)*+"
    return rf"{_start_tag_pattern(name)}{content}(?:</{name}{ATTRIBUTES}>?+|{_END})"


COMMENT_OR_CODE = (
    f"{_COMMENT}|{_code_element_pattern('script')}|{_code_element_pattern('style')}"
)

_NON_CONTENT_MARKUP = f"{COMMENT_OR_CODE}|{_DECLARATION}"
_BLOCK_START = _start_tag_pattern("|".join(_XBRL_BLOCKS))
_FLAT_BLOCKS = "|".join(map(_flat_block_pattern, _XBRL_BLOCKS))
_FILING_MARKUP = (
    f"<(?:{_NON_CONTENT_MARKUP}|{_FLAT_BLOCKS}|(?!{_BLOCK_START})/?[a-z]{ATTRIBUTES}>)"
)
# Each match is anchored to the end of the previous one, so matching stops at the first truncated
# tag or nested XBRL block.
_TEXT_THEN_MARKUP = rf"(?is)\G((?:[^<]++|<(?!{_OPENER}))*+){_FILING_MARKUP}"

_FLAGS = re.ASCII | re.IGNORECASE | re.DOTALL
_ANY_BLOCK = re.compile(rf"<(?:{'|'.join(_XBRL_BLOCKS)})[\s/>]", _FLAGS)
_MARKUP = re.compile(
    rf"<(?:{_NON_CONTENT_MARKUP}|(?P<end>/?)(?P<name>[a-z][^\s/<>]*+){ATTRIBUTES}>"
    rf"|(?P<cut_off>{_OPENER}))",
    _FLAGS,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?""", _FLAGS
)

# HTML elements that have no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def with_stripped_markup(df: DataFrame, name: str, raw: Column | str) -> DataFrame:
    """Add a column with a filing's visible text, replacing each markup token with a space.

    Scripts, styles and machine-readable XBRL blocks are removed with their content at any nesting
    depth; unclosed ones extend to the end of the input. A truncated final tag is kept as text.
    Character entities are decoded once. Only text that still contains '&' or '<' after the JVM
    pass is sent to Python.
    """
    return _with_extracted_text(df, name, raw, _strip_remaining_markup, col)


def with_plain_text(df: DataFrame, name: str, raw: Column | str) -> DataFrame:
    """Add the same text column as `with_stripped_markup`, with whitespace collapsed."""
    return _with_extracted_text(
        df,
        name,
        raw,
        lambda text: " ".join(_strip_remaining_markup(text).split()),
        collapse_whitespace,
    )


def has_visible_chars_outside(raw: Column, char_class: str) -> Column:
    """Return true if a filing's visible text definitely has a character outside `char_class`.

    The scan stops at the first such character, which makes it far cheaper than extracting the
    text. Returns false if a character entity or nested XBRL block comes first.
    """
    return raw.rlike(
        rf"(?is)\A(?:[{char_class}]++|{_FILING_MARKUP})*+(?!<{_BLOCK_START})[^&]"
    )


def extract_paragraph_text(page: Column | str) -> Column:
    """Return a page's non-blank paragraphs, trimmed and newline-joined, or null if it has none."""
    return map_texts(_join_paragraphs, page)


def iter_start_tags(page: str, name: str) -> Iterator[dict[str, str]]:
    """Yield each `name` start tag's attributes by lowercase key, skipping comments and scripts."""
    for markup, tag_name, is_end in _scan(page):
        if tag_name == name and not is_end:
            attributes = _ATTRIBUTE.findall(markup[0], len(name) + 1)
            yield {
                key.lower(): value.strip("\"'") for key, value in reversed(attributes)
            }


def _with_extracted_text(
    df: DataFrame,
    name: str,
    raw: Column | str,
    python_transform: Callable[[str], str],
    jvm_transform: Callable[[str], Column],
) -> DataFrame:
    stripped_df = with_column_once(
        df, name, regexp_replace(raw, _TEXT_THEN_MARKUP, "$1 ")
    )
    udf_input = when(
        stripped_df[name].contains("&") | stripped_df[name].contains("<"),
        stripped_df[name],
    )
    extracted_text = coalesce(
        map_texts(python_transform, udf_input), jvm_transform(name)
    )
    return with_column_once(stripped_df, name, extracted_text)


def _strip_remaining_markup(text: str) -> str:
    """Strip markup left by the JVM pass from the first nested XBRL block on; decode entities."""
    if not (first_block := _ANY_BLOCK.search(text)):
        return _unescape(text)
    fragments = []
    position = 0
    block_name = ""
    depth = 0
    for markup, name, is_end in _scan(text, first_block.start()):
        if not depth:
            fragments += [text[position : markup.start()], " "]
            block_name = name if name in _XBRL_BLOCKS and not is_end else None
        if name == block_name:
            depth += -1 if is_end else not markup[0].endswith("/>")
        position = markup.end()
    return _unescape("".join(fragments) + ("" if depth else text[position:]))


def _scan(text: str, start: int = 0) -> Iterator[tuple[re.Match[str], str, bool]]:
    """Yield (match, lowercase tag name or '', is_end) for each markup token."""
    for markup in _MARKUP.finditer(text, start):
        if markup["cut_off"]:
            return
        yield markup, (markup["name"] or "").lower(), bool(markup["end"])


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Eight already exceed the Unicode range.
        return html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))


def _join_paragraphs(page: str) -> str | None:
    paragraphs = (
        "".join(map(_unescape, fragments)).strip()
        for fragments in _iter_paragraphs(page)
    )
    return "\n".join(filter(None, paragraphs)) or None


def _iter_paragraphs(page: str) -> Iterator[list[str]]:
    """Yield the text fragments of each paragraph.

    A paragraph ends at its end tag, at the next paragraph or when an enclosing element closes.
    """
    tag_stack: list[str] = []
    open_counts: Counter[str] = Counter()
    fragments: list[str] | None = None
    depth = position = 0
    for markup, name, is_end in _scan(page):
        if fragments is not None:
            fragments.append(page[position : markup.start()])
        position = markup.end()
        has_content = name not in _VOID_ELEMENTS and not markup[0].endswith("/>")
        if is_end and open_counts[name]:
            while (unclosed_tag := tag_stack.pop()) != name:
                open_counts[unclosed_tag] -= 1
            open_counts[name] -= 1
        elif not is_end and has_content and name not in ("", "p"):
            tag_stack.append(name)
            open_counts[name] += 1
        if fragments is not None and (name == "p" or len(tag_stack) < depth):
            yield fragments
            fragments = None
        if name == "p" and not is_end:
            fragments, depth = [], len(tag_stack)
    if fragments is not None:
        yield [*fragments, page[position:]]
