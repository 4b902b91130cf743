-- The lines of each archived file that are not empty.
SELECT file_id, received_at,
    [line FOR line IN regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') IF line != ''] AS lines
FROM fill_files
