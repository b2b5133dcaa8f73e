-- The news table after the first offer of each unseen URL has been inserted.
SELECT * FROM stored_news
UNION ALL BY NAME
SELECT * FROM offered_articles ANTI JOIN stored_news USING (url)
