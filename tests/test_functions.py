"""Test column expressions against hand-written cases and Python reference implementations."""

import re
import sys
from datetime import UTC, date, datetime, timedelta, timezone
from email.utils import format_datetime

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, to_json

from tests import naive
from tests.rows import assert_expression_results, evaluate_expression, frame
from tickerloom.functions import dates, markup, repair, symbols, text
from tickerloom.functions.json_values import parse_json_object, member_types

# Generate a whole batch per example, since Spark job overhead far exceeds the per-row cost.
batch_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
MARKUP = [
    *(
        "<p>",
        "</p>",
        "<P class='a > b'>",
        "<div>",
        "</div>",
        "<b>",
        "</b>",
        "<br>",
        "<hr/>",
    ),
    *(
        "<!-- <p>no</p> -->",
        "<script>a<b '</p>'</script>",
        "<STYLE>p > i {}</STYLE>",
        "<?pi?>",
    ),
    *("<ix:hidden><i>no</i></ix:hidden>", "<!DOCTYPE html>", "<pre>", "</article>"),
    *(
        "<ix:hidden>",
        "<IX:hidden a='>'>",
        "</ix:hidden>",
        "</ix:hidden x>",
        "<ix:hidden/>",
    ),
    *("word", " é ", "1 < 2", "&amp;lt;", "&nbsp;", "&#8221;", "&hearts;", " & ", "\n"),
]


def extract_plain_texts(spark, documents):
    input_df = frame(
        spark, list(enumerate(documents)), "n int, raw string"
    ).repartition(1)
    text_df = markup.with_plain_text(input_df, "text", "raw").drop("raw")
    return text_df.toArrow().sort_by("n")["text"].to_pylist()


def text_batch_strategy(fragments, separator=""):
    texts = st.lists(st.sampled_from(fragments), max_size=10).map(separator.join)
    return st.lists(texts, min_size=150, max_size=150)


@batch_settings
@given(
    text_batch_strategy(
        [*WHITESPACE_CHARS, "a", "é", "\u200b", "\u180e", "\ufeff", "😀"]
    )
)
def test_whitespace_handling_matches_python(spark, texts):
    assert evaluate_expression(spark, text.strip, texts) == [
        value.strip() for value in texts
    ]
    collapsed = [" ".join(value.split()) for value in texts]
    assert evaluate_expression(spark, text.collapse_whitespace, texts) == collapsed


@batch_settings
@given(
    text_batch_strategy(
        [bytes([b]) for b in "aé€\ufffd😀".encode() + b"\xed\xa0\xc0\xf4\x90\xff"], b""
    )
)
def test_decode_utf8_drops_only_invalid_bytes(spark, samples):
    samples = [*samples, b"a\xffb", "\ufffd".encode() + b"\xff"]
    expected = [sample.decode("utf-8", "ignore") for sample in samples]
    assert evaluate_expression(spark, text.decode_utf8, samples, "binary") == expected


@batch_settings
@given(text_batch_strategy(["a", "B", "cd ", " ", "1", "é", "\u212a", "İ", ", "]))
def test_phrases_returns_distinct_ascii_word_ngrams(spark, texts):
    for value, actual in zip(
        texts,
        evaluate_expression(spark, lambda x: text.phrases(x, 2), texts),
        strict=True,
    ):
        words = [word.lower() for word in re.findall("[A-Za-z]+", value)]
        assert sorted(actual) == sorted(
            {" ".join(words[n : n + 2]) for n in range(len(words) - 1)}
        )


@batch_settings
@given(text_batch_strategy(MARKUP))
def test_text_extraction_matches_html_parser(spark, pages):
    assert extract_plain_texts(spark, pages) == list(
        map(naive.extract_visible_text, pages)
    )
    assert evaluate_expression(spark, markup.extract_paragraph_text, pages) == list(
        map(naive.extract_paragraphs, pages)
    )


@batch_settings
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1200, 1, 1), datetime(9000, 1, 1)),
            st.integers(-1080, 1080),
        ),
        min_size=50,
        max_size=50,
    )
)
def test_timestamp_format_and_parse_round_trip(spark, samples):
    naive_times = [ts for ts, _ in samples]
    formatted = evaluate_expression(
        spark, dates.format_iso_timestamp, naive_times, "timestamp_ntz"
    )
    assert formatted == [ts.isoformat() for ts in naive_times]

    tz_aware = [
        ts.replace(microsecond=0, tzinfo=timezone(timedelta(minutes=n)))
        for ts, n in samples
    ]
    utc = [ts.astimezone(UTC).replace(tzinfo=None) for ts in tz_aware]
    texts = [
        *map(datetime.isoformat, tz_aware),
        *map(format_datetime, tz_aware),
        *formatted,
    ]
    assert evaluate_expression(spark, dates.parse_feed_timestamp, texts) == [
        *utc,
        *utc,
        *naive_times,
    ]


def test_parse_date_prefix_keeps_exchange_local_date_and_rejects_invalid_dates(spark):
    invalid = """
        2025-02-29|NaT||2025-3-07 00|2025-03-7 00|2025-03-7T00|2025-03-7|+025-03-07|0000-01-01
        | 2025-03-07|2025/03/07|20250307|2025-03|２０２５-03-07|12025-03-07|2025- 3-07
    """.strip().split("|")
    valid = {
        "2026-04-07 00:00:00+09:00": date(2026, 4, 7),
        "2024-02-299": date(2024, 2, 29),
    }
    assert_expression_results(
        spark, dates.parse_date_prefix, dict.fromkeys(invalid) | valid
    )


def test_article_tags_lists_ticker_then_candidate_symbols_in_title_order(spark):
    cases = {
        "U.S. S&P Q1: BOLT's CEO, acme, SIXCAP, NUT.B, BOLT": "AI U S P Q BOLT NUT B".split(),
        "AI rally": ["AI"],
        "THEM, THE ATe ÉCU": ["AI", "THEM", "CU"],
        None: ["AI"],
    }
    assert_expression_results(
        spark, lambda title: symbols.article_tags(lit("AI"), title), cases
    )


def test_parse_json_object_accepts_only_well_formed_objects(spark):
    def member_types_as_json(column):
        return to_json(member_types(parse_json_object(column)))

    invalid = [
        "",
        "[]",
        "1",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
        None,
    ]
    invalid += ['{"symbol":"A"},"end of payload"', '{"symbol":"A"},"end of payload"]']
    valid = {
        " {} ": "{}",
        '{"a":1,"a":"x","A":{"b":1,"b":2}}': '{"A":"object","a":"string"}',
        '{"a":null,"b":true,"c":1e400,"d":[]}': (
            '{"a":"null","b":"boolean","c":"number","d":"array"}'
        ),
    }
    assert_expression_results(
        spark, member_types_as_json, dict.fromkeys(invalid) | valid
    )


def test_paragraph_boundaries(spark):
    cases = {
        "<p> a<b>b</b> </p><p> </p><p>c &amp; d</p>": "ab\nc & d",
        "<p>a<p>b</p>c": "a\nb",
        "<section><p>in<section> too</section></section>out": "in too",
        "<p>a</i>b<br>c</br>d": "abcd",
        "<p>cut <script>off": "cut",
        "<p>&am<b>p;": "&amp;",
        "<picture>x</picture>": None,
    }
    assert_expression_results(spark, markup.extract_paragraph_text, cases)


def test_filing_markup_edge_cases(spark):
    cases = {
        "<b>Con</b>tinued": "Con tinued",
        "a<IX:HIDDEN x='1'>h<!-- </ix:hidden> -->h</ix:Hidden >b": "a b",
        "a<ix:hidden>h<ix:hidden>h</ix:hidden>h</ix:hidden>b": "a b",
        "a<xbrli:xbrl>never closed <p>at all": "a",
        "a<script src='x'/>b<scripture>c": "a b c",
        "<td title=it's>a</td> it's &lt;b&gt;": "a it's <b>",
        "x <y": "x <y",
        "a"
        + "<ix:hidden>h" * 10
        + "h</ix:hidden>" * 10
        + "b<i>c &amp; <d": "a b c & <d",
        "a<xbrli:xbrl><ix:hidden><xbrli:xbrl></xbrli:xbrl>h</xbrli:xbrl>b": "a b",
        "a<ix:hidden><ix:hidden></ix:hidden>h": "a",
        "a<ix:hidden>h</ix:hidden x>b": "a b",
        "a<![CDATA[ x > y ]]>b": "a b",
        "a&#" + "9" * 5000 + ";b&#" + "0" * 5000 + "65;": "a\ufffdbA",
    }
    assert extract_plain_texts(spark, cases) == list(cases.values())


def test_sanitise_html_keeps_formatting_and_strips_active_content(spark):
    # Synthetic XSS payloads.
    cases = {
        '<P onclick="x()">a <b>b</b></P>': "<p>a <b>b</b></p>",
        "<a class=k HREF='https://a.example/?x=1' onfocus=x>a</a>": (
            '<a href="https://a.example/?x=1">a</a>'
        ),
        '<a href="javascript:x()">a</a>': "<a>a</a>",
        "a<script>x()</script><img src=x onerror=x()>b<iframe>c": "ab",
        "<scr<script></script>ipt>x()": "x()",
        "1 < 2 <img src=x onerror=x()": "1 &lt; 2 &lt;img src=x onerror=x()",
    }
    assert_expression_results(spark, repair.sanitise_html, cases)


def test_repair_encoding_fixes_mojibake_and_preserves_valid_text(spark):
    valid = ["Börse “up” 5 €", "naïve café…", "„Fuß“", "SÃO", "“CAFÉ”", "日本"]
    mojibake = {
        "Börse – 5 €".encode().decode(codec): "Börse – 5 €"
        for codec in ("cp1252", "latin-1")
    }
    assert_expression_results(
        spark, repair.repair_encoding, {value: value for value in valid} | mojibake
    )
