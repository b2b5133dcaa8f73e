-- Each stored article once per watched ticker that it mentions.
SELECT * FROM article_tags SEMI JOIN watched_symbols USING (ticker)
