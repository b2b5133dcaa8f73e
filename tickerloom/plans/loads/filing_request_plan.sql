-- Each form of each well-formed symbol that is no index, under its first listed spelling.
SELECT replace(ticker, '.', '-') AS filer_symbol, filing_type, min_by(ticker, ticker_ord) AS ticker
FROM watched_symbols, unnest(['10-K', '10-Q', '8-K']) AS forms(filing_type)
WHERE regexp_full_match(ticker, '[A-Z0-9]+([.-][A-Z0-9]+)*')
GROUP BY ALL
