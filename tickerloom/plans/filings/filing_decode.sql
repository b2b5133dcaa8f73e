-- Each document as text. Where bytes are invalid, the well-formed sequences are picked out in hex.
WITH decoded AS (
    SELECT file_id, coalesce(try(decode(file_bytes)), decode(unhex(array_to_string(
        regexp_extract_all(hex(file_bytes),
            '((?:[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)[89AB].'
            || '|(?:F0[9AB].|F[123][89AB].|F48.)[89AB].[89AB].)+)|..', 1), '')))) AS text
    FROM filing_files
    WHERE regexp_matches(file_path, '\.(htm|html|txt)$')
)
SELECT file_id, regexp_replace(text, '\r\n?', chr(10), 'g') AS raw_text FROM decoded
