"""Test text extraction from article pages and filings. The corrupt filings are synthetic."""

import base64
import binascii

from tests import naive, rows
from tests.compare import run_sql
from tests.rows import values
from tickerloom.operators.filing_text import TRUNCATION_MARKER
from tickerloom.plans.catalog import build_standalone_sql
from tickerloom.plans.filings.extraction import (
    content_truncate,
    corrupt_filing_recovery,
    filing_header_fields,
    filing_noise_filter,
    filing_plain_text,
)
from tickerloom.plans.filings.structure import filing_sections
from tickerloom.plans.news.steps import article_paragraph_text


def make_filing_lake(make_lake, bodies):
    files = [
        rows.file(n, "AAA/8-K/x/a.txt", body, size_bytes=0)
        for n, body in enumerate(bodies)
    ]
    return make_lake(filing_files=files)


def collect_in_file_order(df, *columns):
    return [tuple(row) for row in df.orderBy("file_id").select(*columns).collect()]


def test_article_text_matches_reference_html_parser(spark, sample):
    pages = run_sql(sample, build_standalone_sql("article_pages_scan")).to_pylist()
    expected = {page["url"]: naive.extract_paragraphs(page["html"]) for page in pages}
    assert (
        dict(values(article_paragraph_text(spark, sample), "url", "content"))
        == expected
    )


def test_filing_text_matches_reference_html_parser(spark, sample):
    expected = {
        file["file_id"]: naive.extract_visible_text(
            file["file_bytes"].decode("utf-8", "ignore")
        )
        for file in run_sql(sample, "FROM filing_files").to_pylist()
        if file["file_path"].endswith((".htm", ".html", ".txt"))
    }
    assert (
        dict(values(filing_plain_text(spark, sample), "file_id", "content")) == expected
    )


def test_fast_noise_filter_matches_full_extraction(spark, make_lake):
    noise = [
        "",
        "<p>1,200 (5%)</p>",
        "&#49;&nbsp;٣",
        "<!-- word",
        "<a b='>word'>$",
        "1\x1c<style>x",
        "<ix:hidden><ix:hidden></ix:hidden>word</ix:hidden>1",
    ]
    prose = [
        "<p>Sales</p><p>1,200</p>",
        "1 < 2",
        "1 & 2",
        "&#65;",
        "1&nbsp;" * 5000 + "x",
        "1 <b",
    ]
    lake = make_filing_lake(make_lake, noise + prose)
    noise_flags = collect_in_file_order(filing_plain_text(spark, lake), "is_noise")
    assert noise_flags == [(True,)] * len(noise) + [(False,)] * len(prose)
    retained_ids = collect_in_file_order(filing_noise_filter(spark, lake), "file_id")
    assert retained_ids == [(len(noise) + n,) for n in range(len(prose))]


def test_header_fields_use_first_match_in_raw_text(spark, make_lake):
    cases = {
        "<filed-as-of-date>202510319": ("AAA", "20251031"),
        "FILED AS OF DATE: 20251031": ("AAA", ""),
        "FILED-AS-OF-DATE:%d " * 3 % (1, 99999999, 20250101): ("AAA", "99999999"),
        "<COMPANY-CONFORMED-NAME>\r\nNext: line\xa0\rmore": ("Next: line", ""),
        "COMPANY-CONFORMED-NAME: <b>": ("AAA", ""),
        "COMPANY-CONFORMED-NAME::<b>": (":", ""),
    }
    headers_df = filing_header_fields(spark, make_filing_lake(make_lake, cases))
    assert collect_in_file_order(headers_df, "company_name", "filed_date") == list(
        cases.values()
    )


def test_recovery_repairs_and_classifies_corruption(spark, make_lake):
    blob = bytes(range(256)) * 3
    uuencoded = b"".join(
        binascii.b2a_uu(blob[n : n + 45]) for n in range(0, len(blob), 45)
    )
    cases = {
        b"<p>Before</p>\nbegin 644 logo.jpg\n"
        + uuencoded
        + b"`\nend\n<p>after": "uuencoded_file",
        b"<p>Before</p>" + base64.encodebytes(blob[:-1]) + b"<p>after": "base64_data",
        b"Before\x00\x01\x02after": "binary_data",
        b"Bef\xffore after": "invalid_bytes",
        b"Before<!-- <p>after<!-- sound -->": "unclosed_comment",
        b"Before<script>var x;<p>after<script>sound</script>": "unclosed_block",
        b"Before after<div cla": "cut_off_tag",
    }
    unrecoverable = b"<script>" + b"x;" * 10_000
    intact = b"<p>Sound<!-- a - b --><STYLE>a<b</STYLE><script src='x'/></p>"
    recovered_df = corrupt_filing_recovery(
        spark, make_filing_lake(make_lake, [*cases, unrecoverable, intact, b""])
    )
    assert collect_in_file_order(recovered_df, "outcome", "damage", "content") == [
        *(
            ("repaired", [corruption_type], "Before after")
            for corruption_type in cases.values()
        ),
        ("raw_excerpt", ["unclosed_block"], unrecoverable[:10_000].decode()),
        ("intact", [], "Sound"),
        ("intact", [], ""),
    ]


def test_recovery_distinguishes_long_sequences_from_encoded_files(spark, make_lake):
    # Synthetic gene sequences, serial numbers and an image.
    sequences = ["ACGT" * 250, "\n".join(["ACGT" * 15] * 20), "7" * 1000, "aB3" * 300]
    image = base64.b64encode(b"\x89PNG\r\n\x1a\n" + bytes(range(256))).decode()
    texts = [f"Sequence {body} is claimed" for body in (*sequences, image)]
    recovered_df = corrupt_filing_recovery(spark, make_filing_lake(make_lake, texts))
    assert collect_in_file_order(recovered_df, "outcome", "content") == [
        *(("intact", text.replace("\n", " ")) for text in texts[:-1]),
        ("repaired", "Sequence is claimed"),
    ]


def test_recovery_preserves_text_between_control_bytes(spark, make_lake):
    lake = make_filing_lake(
        make_lake, ["Net loss\x01 was 5 million dollars \x02this year"]
    )
    assert values(corrupt_filing_recovery(spark, lake), "outcome", "content") == [
        ("repaired", "Net loss was 5 million dollars this year")
    ]


def test_content_is_truncated_only_above_max_characters(spark, make_lake):
    texts = ["😀bcd", "😀bcde", "😀bcdef", "12345 words"]
    expected = [("😀bcd", False), ("😀bcde", False)]
    expected += [
        ("😀bcde" + TRUNCATION_MARKER, True),
        ("12345" + TRUNCATION_MARKER, True),
    ]
    extracted_df = filing_plain_text(
        spark, make_filing_lake(make_lake, texts), max_characters=5
    )
    assert collect_in_file_order(extracted_df, "content", "truncated") == expected
    assert extracted_df.where("is_noise").isEmpty()
    lake = make_lake(
        stored_filings=[rows.filing(text, "A", content=text) for text in texts]
    )
    truncated_df = content_truncate(spark, lake, max_characters=5)
    assert values(truncated_df, "content", "truncated") == sorted(expected, key=repr)


def test_sections_skip_cross_references_and_the_table_of_contents(spark, make_lake):
    sections = {
        None: "Contents Item 1. Business 3 Item 1A. Risk Factors ... 9 Item 8. Data 40 Notice.",
        "1": "Item 1. Business We dig; see Item 1A. Risk Factors and Part II, Item 7. Results.",
        "1A": "Item 1A. Risk Factors Ore runs out.",
        "6": "Item 6. [Reserved]",
        "7": "Item 7: Results They are described in Item 8. Statements below.",
        "8": "Item 8 - Statements",
    }
    filings = [rows.filing("a", "AAA", content=" ".join(sections.values()))]
    sections_df = filing_sections(spark, make_lake(stored_filings=filings))
    assert values(sections_df, "section_pos", "item", "text") == [
        (n, *section) for n, section in enumerate(sections.items())
    ]


def test_sections_start_at_item_headings_only(spark, make_lake):
    parts = [
        "Cover",
        "Item 1A. Risks, see Item 7. below or Item 2 Above",
        "ITEM 8.01 Other",
    ]
    filings = [
        rows.filing("a", "AAA", content=" ".join(parts)),
        rows.filing("b", "B", content=""),
    ]
    sections_df = filing_sections(spark, make_lake(stored_filings=filings))
    assert values(sections_df, "accession_number", "section_pos", "item", "text") == [
        ("a", 0, None, parts[0]),
        ("a", 1, "1A", parts[1]),
        ("a", 2, "8.01", parts[2]),
        ("b", 0, None, ""),
    ]


def test_concatenated_sections_match_original_content(spark, sample):
    sections_pdf = filing_sections(spark, sample).toPandas().sort_values("section_pos")
    filings_pdf = (
        run_sql(sample, "FROM stored_filings").to_pandas().set_index("accession_number")
    )
    assert dict(sections_pdf.groupby("accession_number").text.agg(" ".join)) == dict(
        filings_pdf.content
    )
    assert {"1", "1A", "8.01"} <= set(sections_pdf["item"])
