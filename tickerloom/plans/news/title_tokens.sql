-- The words of every headline.
SELECT fetch_id, entry_pos, (generate_subscripts(tokens, 1) - 1)::INT AS token_pos,
       unnest(tokens) AS token
FROM resolved_entries
