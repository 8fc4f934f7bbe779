-- The landed lines that are not empty or all white space.
FROM landing_lines WHERE regexp_matches(line_text, '[^\s\x0B\x{85}\p{Z}]')
