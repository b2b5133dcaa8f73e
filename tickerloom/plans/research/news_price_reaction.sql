-- The closes around each article, for each watched ticker that it mentions.
SELECT url, t.ticker, news_day,
       if(news_day - earlier.trade_date <= 7, earlier.close, NULL) AS close_before,
       if(later.trade_date - news_day <= 7, later.close, NULL) AS close_after,
       if(later.trade_date - news_day <= 7, later.trade_date, NULL) AS reaction_date,
       close_after / close_before - 1 AS reaction
FROM watched_tags t
ASOF LEFT JOIN daily_closes earlier ON t.ticker = earlier.ticker AND news_day > earlier.trade_date
ASOF LEFT JOIN daily_closes later ON t.ticker = later.ticker AND news_day <= later.trade_date
