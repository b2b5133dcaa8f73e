-- Each document's company name.
SELECT file_id, company_name FROM filing_header_fields
