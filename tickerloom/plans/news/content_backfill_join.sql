-- The text of each matched URL.
SELECT url, content FROM offered_articles
