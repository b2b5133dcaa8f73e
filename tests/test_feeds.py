"""Test raw feed parsing. The documents are synthetic, and some are intentionally malformed."""

from tests import naive, rows
from tests.compare import assert_rows_equal, run_sql
from tests.rows import values
from tickerloom.ingest import rss_source, run_source
from tickerloom.operators.lenient_feeds import parse_feed_entries
from tickerloom.plans.news.steps import any_format_feed_parse, rss_entries_parse

FIELDS = ("link", "guid", "title", "summary", "published", "source_title")

ATOM = """<feed xmlns="http://www.w3.org/2005/Atom"><title>Feed</title><entry>
  <source><id>urn:feed</id><title>Outlet</title></source>
  <link rel="enclosure" href="https://a.example/sound"/><link href="https://a.example/?a&amp;b"/>
  <id>urn:1</id><title type="html">AAA &lt;b&gt;up&lt;/b&gt; &amp;amp; away</title>
  <updated>2025-06-03T00:00:00Z</updated><published>2025-06-02T00:00:00Z</published>
  <content type="xhtml"><div><p onclick="x()">1 &lt; 2</p><script>x()</script></div></content>
</entry></feed>"""
RDF = """<rdf:RDF><channel><items><rdf:Seq><rdf:li/></rdf:Seq></items></channel>
<item rdf:about="urn:2"><title>BÃ¶rse</title><link> https://r.example </link>
<dc:date>2025-06-02</dc:date><content:encoded><![CDATA[<i>a</i><img src=x>]]></content:encoded>
</item></rdf:RDF>"""
MALFORMED_RSS = """<RSS><ITEM><image><title>Logo</title></image><Title>One<link>l1</link>
<item><title><b>Two</title></b><GUID>g2</guid></item>
<item><title>Three</title><link>https://cut.exam"""


def parse_reference_entries(landing) -> list[dict]:
    documents = run_sql(landing, "SELECT DISTINCT * FROM feed_documents").to_pylist()
    return [
        {**document, "entry_pos": position, **dict(zip(FIELDS, item, strict=True))}
        for document in documents
        for position, item in enumerate(naive.parse_rss_items(document.pop("rss_text")))
    ]


def test_rss_entries_match_reference_xml_parser(spark, sample):
    entries_df = rss_entries_parse(spark, sample)
    expected = [
        tuple(map(entry.get, entries_df.columns))
        for entry in parse_reference_entries(sample)
    ]
    assert len(expected) > 500
    assert_rows_equal(values(entries_df), expected)


def test_parses_only_complete_items_outside_comments_and_cdata(spark, make_lake):
    text = """<rss><!-- <item><title>no</title></item> --><![CDATA[<item></item>]]><items/>
        <item a="1>2"><title><![CDATA[</title></item>]]></title></item >
        <item/><Item><title>case</title></Item><x:item><title>prefix</title></x:item>
        <item><title>never closed</title><item><title>last</title></item>
        <item><title>cut</title></it"""
    documents = [rows.document(1, text)] * 2 + [
        rows.document(2, None),
        rows.document(3, ""),
    ]
    entries_df = rss_entries_parse(spark, make_lake(feed_documents=documents))
    assert values(entries_df, "entry_pos", "title") == [
        (0, "</title></item>"),
        (1, None),
        (2, "last"),
    ]


def test_field_extraction_handles_entities_cdata_and_nested_tags(spark, make_lake):
    cases = {
        "<title/><title>second</title>": "",
        "<m:title>a</m:title><image><title>b</title></image><titles/><title x='/'> c </title>": (
            " c "
        ),
        "<title>R&D &amp;lt; &nbsp; &AMP; &#39;&#x1F600;&#0065;</title>": (
            "R&D &lt; &nbsp; &AMP; '😀A"
        ),
        "<title>&#0; &#xD800; &#99999999999; &#x; &#65</title>": (
            "&#0; &#xD800; &#99999999999; &#x; &#65"
        ),
        "<title>a<![CDATA[&amp;<!--]]>b<!-- c -->&lt;i&gt;</title>": "a&amp;<!--b<i>",
        "<title>a <b>b</b> < c</title>": "a b < c",
        "<br><title>&#xFEFF;&quot;&apos;</title>": "\ufeff\"'",
        "<!-- <title>no</title> --><Title>no</Title>": None,
        "<title>" + "long &amp; " * 50_000 + "</title>": "long & " * 50_000,
    }
    text = "".join(f"<item>{case}</item>" for case in cases)
    entries_df = rss_entries_parse(
        spark, make_lake(feed_documents=[rows.document(1, text)])
    )
    assert [row.title for row in entries_df.orderBy("entry_pos").collect()] == list(
        cases.values()
    )


def test_lenient_parser_handles_atom_rdf_and_malformed_nesting(spark, make_lake):
    documents = [
        rows.document(n, text)
        for n, text in enumerate([ATOM, RDF, MALFORMED_RSS, "<html>"])
    ]
    lake = make_lake(watchlist=rows.watchlist("AAA"), feed_documents=documents)
    atom_fields = (
        "https://a.example/?a&b",
        "urn:1",
        "AAA up & away",
        "<p>1 &lt; 2</p>",
    )
    assert values(
        any_format_feed_parse(spark, lake), "feed_format", "entry_pos", *FIELDS
    ) == [
        ("atom", 0, *atom_fields, "2025-06-02T00:00:00Z", "Outlet"),
        (
            "rdf",
            0,
            "https://r.example",
            "urn:2",
            "Börse",
            "<i>a</i>",
            "2025-06-02",
            None,
        ),
        ("rss", 0, "l1", None, "One", None, None, None),
        ("rss", 1, None, "g2", "Two", None, None, None),
        ("rss", 2, None, None, "Three", None, None, None),
    ]
    run_source(lake, rss_source(parse=parse_feed_entries))
    assert values(lake.news(), "url", "source_name") == [(atom_fields[0], "Outlet")]


def test_lenient_parser_returns_superset_of_strict_parser_entries(spark, sample):
    key_exprs = (
        "fetch_id",
        "entry_pos",
        "nullif(trim(link), '')",
        "nullif(trim(guid), '')",
    )
    strict_df = rss_entries_parse(spark, sample).selectExpr(*key_exprs)
    lenient_df = any_format_feed_parse(spark, sample).selectExpr(*key_exprs)
    assert set(values(strict_df)) < set(values(lenient_df))


def test_lenient_parser_strips_markup_only_from_html_titles(spark, make_lake):
    cases = {
        "<title>Why x&lt;y and y&gt;z matters</title>": "Why x<y and y>z matters",
        "<title><![CDATA[<b>Up</b> &amp; away]]></title>": "Up & away",
        "<title>R&amp;amp;D</title>": "R&D",
        "<title type='html'>a&lt;wbr&gt;b</title>": "a b",
        "<title type='text'>&lt;b&gt;&amp;lt;&lt;/b&gt;</title>": "<b>&lt;</b>",
    }
    text = "".join(f"<item>{case}</item>" for case in cases)
    entries_df = any_format_feed_parse(
        spark, make_lake(feed_documents=[rows.document(1, text)])
    )
    assert [row.title for row in entries_df.orderBy("entry_pos").collect()] == list(
        cases.values()
    )
