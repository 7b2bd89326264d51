-- Every export line as it is, and whether it holds only white space.
SELECT file_name, line_no, line, regexp_full_match(line, '[ \t\r\n]*') AS is_blank
FROM invoice_jsonl
