-- Every offered article with what saving it does.
SELECT doc_key AS url, ticker_ord, fetched_at, action
FROM merge_preview
WHERE source = 'RSS News'
