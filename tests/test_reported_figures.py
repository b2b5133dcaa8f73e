"""Tests for inline XBRL and submission files. All reports, including corrupt ones, are synthetic."""

import base64
import binascii
import hashlib
from datetime import date

from tests import naive, rows
from tests.compare import assert_rows_equal, run_sql
from tests.rows import at, values
from tickerloom.plans.filings.financials import (
    financial_statements_load,
    point_in_time_fundamentals,
)
from tickerloom.plans.filings.structure import (
    SUBMISSION_DOCUMENTS,
    filing_xbrl_facts,
    submission_unpack,
)

QUARTER = (date(2025, 1, 1), date(2025, 3, 14))
END = date(2025, 3, 14)
XBRL_RESOURCES = """
    <xbrli:context id='q'><xbrli:startdate> 2025-01-01
      </xbrli:startdate><xbrli:endDate>2025-03-14</xbrli:endDate></xbrli:context>
    <XBRLI:CONTEXT id="q"><xbrli:instant>1999-01-01</xbrli:instant></XBRLI:CONTEXT>
    <xbrli:context id="end"><xbrli:instant>2025-03-14</xbrli:instant></xbrli:context>
    <xbrli:context id="old"><xbrli:instant>2024-12-31</xbrli:instant></xbrli:context>
    <xbrli:context id="bad"><xbrli:instant>2025-02-30</xbrli:instant></xbrli:context>
    <xbrli:context id="part"><xbrli:segment>x</xbrli:segment>
      <xbrli:instant>2025-03-14</xbrli:instant></xbrli:context>
    <xbrli:unit id="usd"><xbrli:measure>USD</xbrli:measure></xbrli:unit>
    <xbrli:unit id="eps"><xbrli:divide>
      <xbrli:unitNumerator><xbrli:measure>USD</xbrli:measure></xbrli:unitNumerator>
      <xbrli:unitDenominator><xbrli:measure>shares</xbrli:measure></xbrli:unitDenominator>
    </xbrli:divide></xbrli:unit>
"""


def fact(attributes, content):
    return f"<ix:nonFraction {attributes}>{content}</ix:nonFraction>"


def make_report_file(
    file_id, filed_date, *facts, path="AAA/10-Q/r{}/a.htm", **overrides
):
    elements = (
        fact(f"name='fin:{c}' contextRef='{ctx}' unitRef='usd'", v)
        for c, ctx, v in facts
    )
    body = f"FILED-AS-OF-DATE: {filed_date}\n{''.join(elements)}{XBRL_RESOURCES}"
    return rows.file(
        file_id, path.format(file_id), body, **{"listing_seq": file_id, **overrides}
    )


def get_size_and_digest(data):
    return (
        (None, None) if data is None else (len(data), hashlib.sha256(data).hexdigest())
    )


def test_xbrl_facts_apply_scale_and_sign(spark, make_lake):
    body = [
        fact('name="Sales" scale="6"', " <b>1,234.5</b><!-- 9 -->"),
        f"<!-- {fact('name=Draft', 1)} --><script>{fact('', 1)}</script>",
        "<ix:nonFraction name='Nil'/><p>9</p>",
        fact(
            "name='Loss' sign='-' format='ixt:num-comma-decimal' scale='-2'", "1.234,5"
        ).upper(),
        fact(
            "title='a > b name=\"no\"' name = 'Outer' scale='3'",
            fact("name='Inner'", "7"),
        ),
        fact('name="Spaced"', "1&#160;200&nbsp;000 000"),
        fact('name="Zero" format="ixt:fixed-zero" sign="-"', "&#8212;"),
        fact('name="Words"', "none"),
        fact('scale="thousands"', "5"),
        '<ix:nonFraction name="Cut">12',
    ]
    lake = make_lake(filing_files=[rows.file(1, "AAA/8-K/x/a.txt", "".join(body))])
    actual = values(filing_xbrl_facts(spark, lake), "fact_pos", "concept", "value")
    assert [row[1:] for row in actual] == [
        *[
            ("Sales", 1234.5e6),
            ("Nil", None),
            ("LOSS", -12.345),
            ("Outer", 7000),
            ("Inner", 7),
        ],
        *[("Spaced", 1_200_000_000), ("Zero", 0), ("Words", None), (None, None)],
    ]


def test_contexts_and_units_are_resolved(spark, make_lake):
    references = [("q", "usd"), ("part", "eps"), ("bad", "none"), ("Q", "usd")]
    body = (
        "".join(fact(f"contextRef='{c}' unitRef='{u}'", 1) for c, u in references)
        + XBRL_RESOURCES
    )
    actual = filing_xbrl_facts(
        spark, make_lake(xbrl_files=[rows.file(1, "a.htm", body)])
    )
    assert values(
        actual, "fact_pos", "unit", "period_start", "period_end", "has_segment"
    ) == [
        (0, "USD", *QUARTER, False),
        (1, "USD/shares", None, END, True),
        (2, None, None, None, False),
        (3, "USD", None, None, None),
    ]


def test_generated_xbrl_facts_match_reference_html_parser(spark, sample):
    files = run_sql(
        sample, "FROM xbrl_files WHERE regexp_matches(file_path, '[.](html?|txt)$')"
    )
    expected = [
        (file["file_id"], *parsed_fact)
        for file in files.to_pylist()
        for parsed_fact in naive.FigureParser(
            file["file_bytes"].decode(errors="ignore")
        ).figures
    ]
    actual = filing_xbrl_facts(spark, sample).filter("origin = 'xbrl_files'")
    assert len(expected) > 1000
    assert_rows_equal(values(actual, "file_id", "concept", "value"), expected)


def test_latest_fact_is_kept_and_restatements_are_flagged(spark, make_lake):
    reports = [
        make_report_file(
            1,
            20250401,
            ("Revenues", "q", 10),
            ("Equity", "end", 5),
            ("Equity", "part", 1),
        ),
        make_report_file(
            2,
            20251399,
            ("Revenues", "q", 11),
            ("Revenues", "q", 12),
            ("Equity", "bad", 1),
        ),
        make_report_file(3, 20250402, ("Equity", "end", 5), path="AAA/10-K/r1/b.htm"),
        make_report_file(4, 20250403, ("Revenues", "q", 99), path="AAA/8-K/r4/a.htm"),
    ]
    lake = make_lake(xbrl_files=reports)
    for _ in range(2):
        assert values(financial_statements_load(spark, lake)) == [
            (
                "AAA",
                "fin:Equity",
                "USD",
                END,
                END,
                5,
                "r1",
                date(2025, 4, 2),
                5,
                1,
                False,
            ),
            (
                "AAA",
                "fin:Revenues",
                "USD",
                *QUARTER,
                12,
                "r2",
                at().date(),
                10,
                2,
                True,
            ),
        ]


def test_fundamentals_are_available_only_after_filing_date(spark, make_lake):
    reports = [
        make_report_file(1, 20250402, ("Revenues", "q", 10), ("Equity", "end", 5)),
        make_report_file(
            2,
            20250404,
            ("Revenues", "q", 12),
            ("Equity", "old", 99),
            ("NetIncome", "q", 1),
        ),
    ]
    bars = [rows.bar(1, "AAA", f"2025-04-0{day}") for day in (2, 3, 4, 9)]
    bars += [rows.bar(1, "AAA", "2025-04-05", 0.0), rows.bar(2, "BBB", "2025-04-09")]
    actual = point_in_time_fundamentals(
        spark, make_lake(xbrl_files=reports, price_bars=bars)
    )
    first_report_values = (50, None, 5, END, date(2025, 4, 2))
    assert [(ticker, day.day, *rest) for ticker, day, _, *rest in values(actual)] == [
        ("AAA", 2, *[None] * 5),
        ("AAA", 3, *first_report_values),
        ("AAA", 4, *first_report_values),
        ("AAA", 9, 60, 5, 5, END, date(2025, 4, 4)),
        ("BBB", 9, *[None] * 5),
    ]


def test_submissions_are_split_and_decoded(spark, make_lake):
    blob = bytes(range(256)) + bytes(50)
    chunks = [blob[n : n + 45] for n in range(0, len(blob) + 45, 45)]
    uu_backticks = "".join(
        binascii.b2a_uu(chunk, backtick=True).decode() for chunk in chunks
    )
    uu_trimmed = "".join(
        binascii.b2a_uu(chunk).decode().rstrip() + "\n" for chunk in chunks
    )
    expected_by_body = {
        "é <DOCUMENT>\nbegin later\n": ("text", "é <DOCUMENT>\nbegin later\n".encode()),
        "beginning\n": ("text", b"beginning\n"),
        "": ("text", b""),
        f" \nbegin 644 a b.zip\n{uu_backticks}end\nmore\n": ("uuencode", blob),
        f"begin 644 a\n{uu_trimmed}end\n": ("uuencode", blob),
        f"begin-base64 644 a\n{base64.encodebytes(blob).decode()}====\n": (
            "base64",
            blob,
        ),
        f"begin 644 a\n{uu_backticks}": ("damaged", None),
        "begin 644 a\n#8é)C\nend\n": ("damaged", None),
        "begin-base64 644 a\nYW*j\n====\n": ("damaged", None),
    }
    text = "".join(
        f"<DOCUMENT>\n<TYPE> EX \n<TEXT>\n{b}</TEXT>\n</DOCUMENT>\n"
        for b in expected_by_body
    )
    text += "<DOCUMENT>\n<FILENAME>a b\n<DOCUMENT>\n<TYPE>\n<TEXT>\ncut off"
    files = [
        rows.file(1, "A/full-submission.txt", text.replace("\n", "\r\n"), size_bytes=0)
    ]
    lake = make_lake(xbrl_files=files, filing_files=[rows.file(1, "A/a.txt", text)])

    actual = submission_unpack(spark, lake).orderBy("doc_pos").collect()
    assert [tuple(row[3:]) for row in actual] == [
        *(
            ("EX", None, encoding, *get_size_and_digest(data))
            for encoding, data in expected_by_body.values()
        ),
        (None, "a b", "damaged", None, None),
        ("", None, "damaged", None, None),
    ]
    written = lake.table(SUBMISSION_DOCUMENTS).read().filter("doc_pos = 3")
    assert values(written, "origin", "file_path", "content") == [
        ("xbrl_files", "A/full-submission.txt", blob)
    ]


def test_generated_submissions_match_reference_line_parser(spark, sample):
    query = "FROM xbrl_files WHERE file_path LIKE '%/full-submission.txt'"
    expected = [
        (file["file_id"], position, *get_size_and_digest(content))
        for file in run_sql(sample, query).to_pylist()
        for position, content in enumerate(
            naive.decode_submission_contents(file["file_bytes"])
        )
    ]
    actual = submission_unpack(spark, sample).filter("origin = 'xbrl_files'")
    assert_rows_equal(
        values(actual, "file_id", "doc_pos", "size_bytes", "sha256"), expected
    )
    assert actual.select("encoding").distinct().count() == 4
