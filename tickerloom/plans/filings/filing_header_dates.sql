-- Each document's header dates.
SELECT file_id, filed_date, period_of_report FROM filing_header_fields
