-- The words and probable symbols of every headline.
SELECT fetch_id, entry_pos, tokens,
       list_filter(tokens, lambda token, place:
           place = list_position(tokens, token) AND regexp_full_match(token, '[A-Z]{1,5}')
           AND NOT list_contains(string_split(
               'A AI AN AND ARE AS AT BE BUT BY CEO CFO COO CPI DO ETF EU FED FOR GDP GO HAS HE '
               || 'IF IN IPO IS IT ME MY NO NOT OF ON OR PC SO THE TO TV UK UP US WAS WE', ' '),
               token)) AS symbols
FROM resolved_entries
