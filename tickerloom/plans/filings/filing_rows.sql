-- The row that each wanted filing would offer in each run, with its place in the order of offers.
SELECT accession_number, ticker, company_name, filing_type, filed_date, period_of_report, content,
       url, fetched_at, file_id,
       (run_day, ticker_ord, list_position(['10-K', '10-Q', '8-K'], filing_type)) AS offer_order
FROM filing_primary_file
SEMI JOIN filing_form_filter USING (file_id)
JOIN watched_symbols USING (ticker)
JOIN filing_citation_url USING (ticker, accession_number)
JOIN filing_files USING (file_id)
JOIN filing_plain_text USING (file_id)
JOIN filing_header_fields USING (file_id)
WHERE NOT is_noise
