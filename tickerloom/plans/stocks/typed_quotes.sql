-- The valid payloads as typed fields. The company name is null where the payload gives none.
WITH mapping (json_key, field, preference, is_text) AS (VALUES
    ('shortName', 'company_name', 1, true), ('longName', 'company_name', 2, true),
    ('sector', 'sector', 3, true), ('industry', 'industry', 3, true),
    ('longBusinessSummary', 'business_summary', 3, true),
    ('recommendationKey', 'recommendation', 3, true),
    ('currentPrice', 'current_price', 1, false), ('previousClose', 'current_price', 3, false),
    ('fiftyTwoWeekHigh', 'fifty_two_week_high', 3, false),
    ('fiftyTwoWeekLow', 'fifty_two_week_low', 3, false),
    ('marketCap', 'market_cap', 3, false), ('trailingPE', 'trailing_pe', 3, false),
    ('forwardPE', 'forward_pe', 3, false), ('revenueGrowth', 'revenue_growth', 3, false),
    ('earningsGrowth', 'earnings_growth', 3, false), ('profitMargins', 'profit_margins', 3, false),
    ('returnOnEquity', 'return_on_equity', 3, false), ('debtToEquity', 'debt_to_equity', 3, false),
    ('freeCashflow', 'free_cashflow', 3, false), ('totalRevenue', 'total_revenue', 3, false),
    ('beta', 'beta', 3, false), ('dividendYield', 'dividend_yield', 3, false),
    ('targetMeanPrice', 'target_mean_price', 3, false),
    ('numberOfAnalystOpinions', 'analyst_count', 3, false)
), chosen AS (
    -- A key of preference 3 is the last choice and is taken even if it is empty or 0.
    SELECT fetch_id, field, text, TRY_CAST(text AS DOUBLE) AS number,
           CASE WHEN json_type = 'null' THEN true
                WHEN is_text THEN json_type = 'string'
                WHEN NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity')
                    THEN false
                ELSE field != 'analyst_count' OR (number = floor(number) AND abs(number) < 2 ** 63)
           END AS is_sound
    FROM payload_members JOIN mapping USING (json_key)
    WHERE preference = 3
       OR CASE json_type WHEN 'string' THEN text != ''
                         WHEN 'number' THEN TRY_CAST(text AS DOUBLE) != 0
                         ELSE text NOT IN ('false', '[]', '{}') END
    QUALIFY preference = min(preference) OVER (PARTITION BY fetch_id, field)
), gathered AS (
    SELECT fetch_id, bool_and(is_sound) AS is_sound,
           map_from_entries(list((field, text))) AS t, map_from_entries(list((field, number))) AS n
    FROM chosen GROUP BY fetch_id
)
SELECT fetch_id, ticker, fetched_at, t['company_name'] AS company_name, t['sector'] AS sector,
       t['industry'] AS industry, t['business_summary'] AS business_summary,
       n['current_price'] AS current_price, n['fifty_two_week_high'] AS fifty_two_week_high,
       n['fifty_two_week_low'] AS fifty_two_week_low, n['market_cap'] AS market_cap,
       n['trailing_pe'] AS trailing_pe, n['forward_pe'] AS forward_pe,
       n['revenue_growth'] AS revenue_growth, n['earnings_growth'] AS earnings_growth,
       n['profit_margins'] AS profit_margins, n['return_on_equity'] AS return_on_equity,
       n['debt_to_equity'] AS debt_to_equity, n['free_cashflow'] AS free_cashflow,
       n['total_revenue'] AS total_revenue, n['beta'] AS beta,
       n['dividend_yield'] AS dividend_yield, t['recommendation'] AS recommendation,
       n['target_mean_price'] AS target_mean_price,
       TRY_CAST(t['analyst_count'] AS BIGINT) AS analyst_count
FROM quote_validity_filter LEFT JOIN gathered USING (fetch_id)
WHERE is_sound IS NOT false
